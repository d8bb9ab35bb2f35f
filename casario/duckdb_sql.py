"""DuckDB SQL reference implementations of the archive queries, used to verify the Spark plans.

Each package keeps `sql/<query name>.sql` next to its code. The statements favour readability over
speed. They run on views named after the archive's tables, and on those in `shared_tables.sql`.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_shared_tables(query: str) -> str:
    """Prepend the definitions in `shared_tables.sql` to a query."""
    shared_sql = (_PACKAGE / "plans" / "shared_tables.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"


def duckdb_statements() -> dict[str, str]:
    """Return a self-contained statement for each query with a SQL file, keyed by query name."""
    return {
        file.stem: with_shared_tables(file.read_text(encoding="utf-8"))
        for file in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }

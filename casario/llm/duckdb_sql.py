"""The queries that SQL can state, restated for DuckDB as an independent check of the plans."""

from importlib.resources import files

QUALITY_VERDICTS_SQL = files(__package__).joinpath("quality_verdicts.sql").read_text()
BEST_MATCHING_VECTORS_SQL = (
    files(__package__).joinpath("best_matching_vectors.sql").read_text()
)

"""Test data and helpers for small document tables. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casario.llm.documents import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document host line words kept ids row position fingerprint first guess score draw place "
    "removed_lines n_words n_tokens start _input_0 _salt a.b"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "aeioustrnl") -> str:
    """Generate random words from `alphabet`, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "Two  spaces,   three.\tA tab, and a trailing one ",
    "  It's 12,345.60; they'll say \"no\"...\r\nNext line\n\n\nlast",
    "ÀÉÎ straße İstanbul ΟΔΟΣ, e\u0301 ﬁ ① 漢字かな 😀🫨 a\u00a0 b\u3000 c\u2003\n d",
    "marks ▁ in▁the ▁▁text <s> </s> <unk> <0x41>",
    "a <|endoftext|> b\n <|endoftext|>c <|startoftext|>. <|ENDOFTEXT|>",
    "nul \x00 \x00 and \x1c \x7f controls\x00",
    "x" * 9_000,
    random_text(0, 12_000),
]
# Edge-case texts, then a duplicate row, the same text under another id, a reused id and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, random_text(1, 70)),
    (50, random_text(1, 70)),
    (-7, random_text(1, 70)),
    (50, random_text(2, 70)),
    (None, random_text(3, 70)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, lang[, source]]) rows, adding conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    fields = [
        (name, arrow_types[dtype]) for name, dtype in map(str.split, SCHEMA.split(", "))
    ]
    columns = [[row[i] for row in padded_rows] for i in range(len(fields))]
    df = spark.createDataFrame(pa.table(columns, pa.schema(fields)))
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: str) -> list[tuple]:
    """Return (doc_id, text) for each document in a sample dataset."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def decode_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def run_reference_sql(sql: str, data_dir: str, table_name: str) -> Counter:
    """Run one of the package's DuckDB reference queries and return its rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return to_multiset(connection.sql(sql).fetchall())

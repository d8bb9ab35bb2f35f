"""Column expressions and helpers shared by all document operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs and sorts by ID, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), doc_id(), xxhash64("text").alias("text_hash")
    ).alias("document")


def explode_lines(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per non-blank `line`, with its `document` key and zero-based `line_number`."""
    lines = posexplode(split("text", "\n")).alias("line_number", "line")
    keyed = documents.select(document_key(), *extra_columns, sanitized_text())
    return keyed.select("*", lines).drop("text").filter(col("line").rlike(WORD))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers` from the text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda variable via a one-element array, so it is split only once.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(size(line_numbers) > 0, filtered_text).otherwise(text)


def stash_input_columns(
    documents: DataFrame, *working_columns: Column | str
) -> DataFrame:
    """Select `working_columns`, followed by all input columns renamed to avoid collisions."""
    stashed_names = [f"_input_{i}" for i in range(len(documents.columns))]
    return documents.select(*working_columns, "*").toDF(
        *documents.select(*working_columns).columns, *stashed_names
    )


def restore_input_columns(
    df: DataFrame, documents: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo `stash_input_columns`: select only the columns of `documents`, applying `overrides`."""
    columns = [
        (overrides or {}).get(name, col(f"_input_{i}")).alias(name)
        for i, name in enumerate(documents.columns)
    ]
    return df.select(columns)


def restore_with_text(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Restore the input columns using the working `text`, and recompute `n_chars` if present."""
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    return restore_input_columns(df, documents, overrides)

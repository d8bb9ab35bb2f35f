"""Quality rules that remove per-host boilerplate lines and filter out low-quality documents.

Boilerplate such as menus, footers and notices appears in many documents from the same host. Lines
are normalised and hashed, distinct documents are counted per host and hash, and lines above the
thresholds are removed. A document is rejected if this removes too many of its words, or if the
original text is too short or too repetitive.

Only built-in expressions are used. Counting shuffles only hashes; text is shuffled once, and only
if the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from casario.llm.documents import (
    WORD,
    document_key,
    explode_lines,
    restore_with_text,
    stash_input_columns,
    sanitized_text,
    remove_lines,
)
from casario.operators.hot_keys import salted_lookup_join
from casario.operators.lookup import lookup_join
from casario.operators.parsing import with_columns_no_pushdown
from casario.sinks.scratch import materialize

# Characters that are common in markup and spam, but rare in prose.
SYMBOLS = "[#*$%&|<>]"

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for per-host boilerplate detection and document rejection."""

    # A line is removed if it appears in more than this many of a host's documents,
    max_documents: int = 50
    # or in more than this percentage of the host's non-blank documents,
    max_host_percent: int = 1
    # though the percentage only applies to lines that appear in more than this many documents.
    harmless_documents: int = 4
    # A document is rejected if more than this percentage of its words are boilerplate,
    max_removed_percent: int = 50
    # or it has fewer than this many words before boilerplate removal,
    min_words: int = 50
    # or more than this percentage of its words are in repeated trigrams.
    max_repeated_percent: int = 50


DEFAULT_LIMITS = QualityLimits()


def evaluate_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `kept` flag and `text` without boilerplate.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters in words, and `SYMBOLS`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line in the document;
    - `n_repeat_words`: number of words covered by trigrams that are repeated in the document;
    - `base_failed`: whether the original text is too short or too repetitive;
    - `removed_lines`, `n_removed_words`: zero-based boilerplate line numbers and their word count.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace; blank lines
    are always kept. A count exactly at a threshold passes. A null or empty text has no words and is
    rejected, and long texts are not truncated. Rows with a null host are grouped as one host.
    Duplicate rows count once towards the thresholds, but are all returned. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed_df = documents.select(document_key(), col(host_col).alias("host"), "text")
    return _apply_quality_rules(keyed_df, documents, host_col, limits).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_lines",
        "n_removed_words",
        "text",
    )


def filter_by_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with cleaned text and all other columns."""
    keyed_df = stash_input_columns(
        documents, document_key(), col(host_col).alias("host"), "text"
    )
    return restore_with_text(
        _apply_quality_rules(keyed_df, documents, host_col, limits).filter("kept"),
        documents,
    )


def _apply_quality_rules(
    keyed_df: DataFrame, documents: DataFrame, host_col: str, limits: QualityLimits
) -> DataFrame:
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeated_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_words > limits.max_removed_percent * n_words
    boilerplate = _find_boilerplate(documents, host_col, limits)
    return lookup_join(
        _with_quality_metrics(keyed_df), boilerplate, ["document", "host"], "left"
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_removal_limit,
            "n_removed_words": n_removed_words,
            "removed_lines": coalesce("removed_lines", array()),
            "text": remove_lines(col("text"), col("removed_lines")),
        }
    )


def _find_boilerplate(
    documents: DataFrame, host_col: str, limits: QualityLimits
) -> DataFrame:
    """Return `removed_lines` and `n_removed_words` for each (document, host) with boilerplate."""
    normalised = regexp_replace(lower("line"), "[0-9]+", "0")
    lines = materialize(
        explode_lines(documents, col(host_col).alias("host"))
        .withColumn("words", regexp_extract_all(normalised, lit(WORD), 0))
        .withColumns({"line_hash": xxhash64("words"), "n_words": size("words")})
        .drop("line", "words")
    )
    document_count = count_distinct("document")
    candidate_lines = materialize(
        lines.groupBy("host", "line_hash")
        .agg(document_count.alias("documents"))
        .filter(col("documents") > min(limits.harmless_documents, limits.max_documents))
    )
    host_counts = lines.groupBy("host").agg(document_count.alias("of_host"))
    is_common_on_host = 100 * col("documents") > limits.max_host_percent * col(
        "of_host"
    )
    boilerplate_hashes = (
        salted_lookup_join(candidate_lines, host_counts, ["host"], ["line_hash"])
        .filter((col("documents") > limits.max_documents) | is_common_on_host)
        .select("host", "line_hash")
    )
    removed_lines = sort_array(collect_set(struct("line_number", "n_words")))
    return (
        salted_lookup_join(
            lines, boilerplate_hashes, ["host", "line_hash"], ["document"]
        )
        .groupBy("document", "host")
        .agg(removed_lines.alias("removed"))
        .select(
            "document",
            "host",
            col("removed.line_number").alias("removed_lines"),
            _array_sum(col("removed.n_words")).alias("n_removed_words"),
        )
    )


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    """Add quality metric columns. Each array has its own projection so it is computed only once."""
    text = sanitized_text()
    words = col("words")
    lines = col("lines")
    ngrams = col("windows")

    def build_ngram(_: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("run"), start.alias("start"))

    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ngrams, index - 1)
        next_ngram = get(ngrams, index + 1)
        return (ngram["run"] == prev_ngram["run"]) | (ngram["run"] == next_ngram["run"])

    def count_covered_words(start: Column, next_start: Column) -> Column:
        return least(lit(_WINDOW_WORDS), next_start - start)

    ngram_last_words = F.slice(words, _WINDOW_WORDS, size(words))
    repeat_starts = col("repeated")
    covered_counts = zip_with(
        repeat_starts,
        F.slice(repeat_starts, 2, size(repeat_starts)),
        count_covered_words,
    )
    arrays_df = (
        df.withColumn("words", regexp_extract_all(text, lit(WORD), 0))
        .withColumn("windows", sort_array(transform(ngram_last_words, build_ngram)))
        .withColumn("repeated", sort_array(F.filter(ngrams, is_repeated)["start"]))
    )
    counts = {
        "n_words": size(words).cast("long"),
        "word_chars": length(concat_ws("", words)).cast("long"),
        "n_repeat_words": _array_sum(covered_counts),
    }
    n_symbols = octet_length(text) - octet_length(regexp_replace(text, SYMBOLS, ""))
    return (
        with_columns_no_pushdown(arrays_df, counts)
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn(
            "n_dup_lines", (size(lines) - size(array_distinct(lines))).cast("long")
        )
        .withColumn("n_symbols", n_symbols.cast("long"))
        .drop("words", "windows", "repeated", "lines")
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)

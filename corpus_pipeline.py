"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Stage outputs are materialized as Parquet on shared storage,
so losing an executor does not cause earlier stages to be recomputed. Every stage accepts an empty
DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from casario.llm.language import filter_by_language_score, train_language_model
from casario.llm.line_dedup import remove_duplicate_lines
from casario.llm.quality import filter_by_quality
from casario.llm.queries import pack_for_training, read_documents
from casario.llm.simhash import drop_near_duplicates
from casario.sinks.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines; drop mostly boilerplate, short or repetitive documents.

    Null and empty texts are dropped. Null sources form one group; duplicate rows share a verdict.
    """
    return filter_by_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `lang` labels and drop documents that match no known language.

    Texts that are null or have no letters are dropped. Rows with a null `lang` are scored as usual.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one character edit or one word edit of an earlier line in the corpus.

    All rows are kept, even if their text becomes empty, and duplicate rows keep the same lines.
    """
    return remove_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents within SimHash Hamming distance 3 and keep one lowest-id row per cluster.

    Duplicate rows fall into the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces and their ids, packed into 1,024-token sequences in Hilbert order.

    Every row is packed; a null or empty text produces only the EOS token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in `sf_dir` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

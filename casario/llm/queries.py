"""Queries that run the operators with production parameters on a directory of Parquet tables.

`documents.parquet` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `embeddings.parquet` has
`vec_id` and `embedding`. For operators that output token ids, the query returns digests of the ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    element_at,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from casario.llm.language import identify_languages, train_language_model
from casario.llm.line_dedup import find_duplicate_lines
from casario.llm.packing import pack_documents
from casario.llm.pieces import encode_pieces
from casario.llm.quality import evaluate_quality
from casario.llm.simhash import find_near_duplicate_groups
from casario.llm.token_counts import count_tokens
from casario.llm.token_records import read_token_records, write_token_records
from casario.llm.top_k import quantize, top_inner_products
from casario.llm.vocabularies import get_tokenizer_path
from casario.operators.parsing import repartition_to_cores
from casario.sinks.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
RECORD_TOKENIZER = "word_bpe_49k.json"
RECORD_END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of its ids, source spans and decoded text."""
    documents = repartition_to_cores(read_documents(spark, data_dir))
    return encode_pieces(
        documents, get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("ends", -1) - element_at("begins", 1))
        .cast("long")
        .alias("spanned_bytes"),
        xxhash64("begins", "ends").alias("spans_hash"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each segment."""
    return pack_for_training(
        repartition_to_cores(read_documents(spark, data_dir))
    ).drop("ids")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack the given documents and return each segment with its `ids` and their checksum."""
    return pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_to_cores(read_documents(spark, data_dir))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records, read them back, and return positions and checksums."""
    folder = create_scratch_folder(spark, "token-records")
    documents = read_documents(spark, data_dir)
    write_token_records(
        documents, folder, get_tokenizer_path(RECORD_TOKENIZER), RECORD_END_ID
    )
    records = read_token_records(spark, folder)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context window."""
    return count_tokens(
        repartition_to_cores(read_documents(spark, data_dir)),
        get_tokenizer_path(PIECE_MODEL),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines, and keep/drop decision."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within one character or one word of any earlier line."""
    return find_duplicate_lines(read_documents(spark, data_dir))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, return the top 10 other vectors by integer inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(documents.filter(~is_held_out))
    predictions = identify_languages(repartition_to_cores(documents), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

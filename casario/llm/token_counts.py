"""Exact token counts, for sizing a corpus and finding documents that exceed a context window.

An Arrow UDF encodes the texts and returns only the counts, so token ids never reach the JVM. Its
memory use doesn't depend on the distribution of text lengths: long texts are split at boundaries
that don't affect tokenization, and the chunks are encoded in batches balanced by byte size. No
shuffle is required.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor

from casario.llm.batches import split_balanced_batches, byte_lengths
from casario.llm.documents import doc_id, sanitized_text
from casario.llm.vocabularies import (
    PieceModel,
    split_at_word_boundaries,
    infer_word_rules,
)
from casario.llm.word_encoder import load_tokenizer

BATCH_BYTES = 2**18
CHUNK_CHARACTERS = 2**12


class _TokenCounter(Protocol):
    def parts(self, text: str, chunk_size: int) -> list[str]:
        """Split a text into chunks of about `chunk_size` characters, preserving its token count."""

    def count(self, chunks: list[str]) -> list[int]:
        """Encode the chunks as one batch and return the number of tokens in each."""


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, limit: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`).

    Null and empty texts have zero bytes and zero tokens. Each row is counted independently and in
    full, regardless of id or length. Other columns are ignored, and empty input returns no rows.
    """
    counts = documents.select(doc_id(), sanitized_text()).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count(col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_count(
    text: Column,
    tokenizer_path: str | Path,
    batch_bytes: int = BATCH_BYTES,
    part_characters: int = CHUNK_CHARACTERS,
) -> Column:
    """Count the tokens in a text without adding special tokens. Null counts as 0.

    `tokenizer_path` points to a SentencePiece `.model` or a `tokenizers` `.json`. Texts are chunked
    only if that is known to be safe for the tokenizer. A span with no safe boundary is never split.
    """
    create_counter = _counter_factory(Path(tokenizer_path))

    def count_batch_tokens(texts: pa.Array, counter: _TokenCounter) -> np.ndarray:
        chunks_by_text = [
            counter.parts(text or "", part_characters) for text in texts.to_pylist()
        ]
        text_idx = np.repeat(
            np.arange(len(chunks_by_text)), [len(chunks) for chunks in chunks_by_text]
        )
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        totals = np.zeros(len(chunks_by_text), np.int64)
        for batch_slice in split_balanced_batches(
            np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
        ):
            np.add.at(totals, text_idx[batch_slice], counter.count(chunks[batch_slice]))
        return totals

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = create_counter()
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for batch_slice in split_balanced_batches(byte_lengths(texts), batch_bytes):
                totals[batch_slice] = count_batch_tokens(texts[batch_slice], counter)
            yield pa.array(totals)

    return count_tokens_udf(text)


class _SentencePieceCounter:
    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._segmenter = SentencePieceProcessor(model_proto=model.without_normalizer())

    def parts(self, text: str, chunk_size: int) -> list[str]:
        return list(self._model.cut_between_pieces(self._normalize(text), chunk_size))

    def count(self, chunks: list[str]) -> list[int]:
        return [
            len(ids) for ids in self._segmenter.encode_as_numpy(chunks, num_threads=1)
        ]


class _HuggingFaceCounter:
    def __init__(self, tokenizer_json: str):
        self._encode = load_tokenizer(tokenizer_json).encode_batch_fast
        self._may_cut = infer_word_rules(tokenizer_json) is not None

    def parts(self, text: str, chunk_size: int) -> list[str]:
        return (
            list(split_at_word_boundaries(text, chunk_size))
            if self._may_cut
            else [text]
        )

    def count(self, chunks: list[str]) -> list[int]:
        return [
            len(tokens) for tokens in self._encode(chunks, add_special_tokens=False)
        ]


def _counter_factory(path: Path) -> Callable[[], _TokenCounter]:
    """Read the file eagerly and return a factory that each task calls to build its tokenizer."""
    if path.suffix == ".model":
        return partial(_SentencePieceCounter, PieceModel.read(path))
    return partial(_HuggingFaceCounter, path.read_text(encoding="utf-8"))

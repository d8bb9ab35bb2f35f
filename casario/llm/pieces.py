"""SentencePiece encoding and decoding, with an offset mapping from pieces to the original text.

Text is normalised with the model's compiled character map while tracking each byte's source offset.
The normalised text is then segmented, and piece boundaries are mapped back through those offsets.
This lets labels, redactions and citations on the raw text be aligned with tokens. Both encoding and
decoding run in the scan stage, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from casario.llm.batches import rebatch_by_bytes, to_int_list_array, lengths_to_offsets
from casario.llm.documents import doc_id, sanitized_text
from casario.llm.normalization import Normalizer
from casario.llm.vocabularies import PieceModel

_BATCH_BYTES = 2**20
# Segmentation uses about 100 bytes of memory per character, so long texts are processed in chunks.
_CHUNK_CHARACTERS = 2**12


def encode_pieces(
    documents: DataFrame,
    model_path: str | Path,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, and their UTF-8 byte spans in `begins` and `ends`.

    The ids match the sentencepiece library's output. Spans are half-open and contiguous. When one
    character produces several pieces, the last gets its span and the others get empty spans. The
    EOS token also has an empty span. With `round_trip`, a `decoded` column holds the text decoded
    from the ids.

    A null or empty text yields only the EOS token. Each row is encoded independently and without
    truncation, regardless of its id or length. Other columns are ignored, and empty input returns
    no rows.
    """
    model = PieceModel.read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _SpanEncoder(model, add_end)
        decoder = SentencePieceProcessor(model_proto=model.serialized)
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            ids, boundaries = zip(*map(encoder.encode, texts), strict=True)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_int_list_array(ids),
                "begins": to_int_list_array([offsets[:-1] for offsets in boundaries]),
                "ends": to_int_list_array([offsets[1:] for offsets in boundaries]),
            }
            if round_trip:
                columns["decoded"] = _decode_batch(decoder, ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>"
    texts = documents.select(doc_id(), sanitized_text())
    return texts.mapInArrow(
        encode, f"{schema}, decoded string" if round_trip else schema
    )


def decode_pieces(ids: Column, model_path: str | Path) -> Column:
    """Decode an array of token ids. Control tokens produce no text; a null array returns null."""
    serialized = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=serialized)
        for rows in batches:
            id_arrays = [
                row.values.drop_null().to_numpy() if row.is_valid else None
                for row in rows
            ]
            yield _decode_batch(decoder, id_arrays)

    return decode(ids.cast("array<int>"))


def _decode_batch(
    decoder: SentencePieceProcessor, rows: Sequence[np.ndarray | None]
) -> pa.Array:
    def decode_ids(ids: np.ndarray) -> str:
        return decoder.decode(ids) if len(ids) else ""

    return pa.array(
        [None if ids is None else decode_ids(ids) for ids in rows], pa.string()
    )


class _SpanEncoder:
    def __init__(self, model: PieceModel, add_end: bool):
        self._model = model
        self._normalizer = Normalizer(model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=model.without_normalizer()
        )
        vocab_ids = list(range(segmenter.piece_size()))
        sizes = [len(piece.encode()) for piece in segmenter.id_to_piece(vocab_ids)]
        self._piece_bytes = np.where(segmenter.is_byte(vocab_ids), 1, sizes)
        self._piece_bytes[segmenter.is_control(vocab_ids)] = 0
        self._unknown_id = segmenter.unk_id()
        self._end = np.array([segmenter.eos_id()] if add_end else [], np.int32)

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the source offsets of all `len(ids) + 1` token boundaries."""
        normalized, source_offsets = self._normalizer.normalize(source)
        chunks = list(
            self._model.cut_between_pieces(normalized.decode(), _CHUNK_CHARACTERS)
        )
        ids = np.concatenate([*map(self._segmenter.encode_as_numpy, chunks), self._end])
        sizes = self._piece_bytes[ids]
        if self._unknown_id in ids:
            # The unknown token can cover text of any length, so get sizes from the piece strings.
            pieces = [
                piece
                for chunk in chunks
                for piece in self._segmenter.encode_as_pieces(chunk)
            ]
            sizes[: len(pieces)] = [len(piece.encode()) for piece in pieces]
        return ids, source_offsets[lengths_to_offsets(sizes)]

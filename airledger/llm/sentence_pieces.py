"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A small document is encoded as a single chunk, without a shuffle. A large one is split at fixed offsets, even within
a word. Each chunk yields a transfer matrix of weights between the pieces that could cross its two boundaries. A
max-plus scan over these small matrices resolves the pieces at all boundaries, and each chunk is then backtracked
independently. The ids match those of the `sentencepiece` library for the whole text; see `piece_lattice`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airledger.functions.columns import array_literal
from airledger.llm.frames import ROW_KEY_TYPE, row_key, settle, make_text_udf
from airledger.llm.piece_lattice import (
    WORD_MARK,
    Chunk,
    Lattice,
    Vocabulary,
    best_exit_states,
    piece_bytes,
)
from airledger.llm.words import WordCache
from airledger.operators.skew import with_sort_merge_hint

_CHUNK_FIELDS = f"key {ROW_KEY_TYPE}, number int, content binary, start int, end int"
_CHUNKS_PER_BATCH = 1000
_PROBE_TEXT = "  Unbelievably, 12 ﬁne ｗide\tcafés reopened \U0001f9ff\n"


def _load_vocabulary(model_file: str) -> Vocabulary:
    vocabulary = Vocabulary(Path(model_file).read_bytes())
    expected = SentencePieceProcessor(model_proto=vocabulary.model_proto).encode(
        _PROBE_TEXT
    )
    if Lattice(vocabulary).encode(pa.array([" " + _PROBE_TEXT])).to_pylist() != [
        expected
    ]:
        raise ValueError(
            "Only byte-pair models with byte fallback that leave the text unnormalised are supported."
        )
    return vocabulary


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    lattice = Lattice(vocabulary)
    return partial(
        WordCache().encode, borders=lattice.breaks, encode_words=lattice.encode
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], size: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Split each document into chunks of `size` bytes. The last chunk also includes the remainder."""
    for batch in batches:
        for row, content in enumerate(batch["content"].to_pylist()):
            bounds = np.append(
                np.arange(max(len(content) // size, 1)) * size, len(content)
            ).astype(np.int32)
            for batch_start in range(0, len(bounds) - 1, _CHUNKS_PER_BATCH):
                chunk_idx = np.arange(
                    batch_start,
                    min(batch_start + _CHUNKS_PER_BATCH, len(bounds) - 1),
                    dtype=np.int32,
                )
                starts, ends = bounds[chunk_idx], bounds[chunk_idx + 1]
                context_starts = np.maximum(starts - margin, 0)
                contents = pa.array(
                    [
                        content[start : end + margin]
                        for start, end in zip(context_starts, ends)
                    ],
                    pa.binary(),
                )
                key_columns = {
                    "key": batch["key"].take(np.full(len(chunk_idx), row)),
                    "number": chunk_idx,
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "content": contents,
                        "start": starts - context_starts,
                        "end": ends - context_starts,
                    }
                )


def _add_transfer_matrices(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    lattice = None
    for batch in batches:
        lattice = lattice or Lattice(vocabulary)
        matrices, exit_offsets = zip(
            *lattice.transfers(
                [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]
            )
        )
        weights = pa.array([matrix.ravel() for matrix in matrices])
        yield batch.append_column("weights", weights).append_column(
            "reaches", pa.array(exit_offsets)
        )


def _resolve_chunk_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the shifts that align each chunk's start and end with piece boundaries on the best path."""
    for batch in batches:
        for row, transfers in enumerate(batch["transfers"]):
            exit_offsets = transfers.values.field("reaches").to_pylist()
            weights = (
                matrix.values.to_numpy() for matrix in transfers.values.field("weights")
            )
            exit_states = best_exit_states(
                [
                    matrix.reshape(-1, len(offsets))
                    for matrix, offsets in zip(weights, exit_offsets)
                ]
            )
            shifts = np.array(
                [
                    0,
                    *(
                        offsets[state]
                        for offsets, state in zip(exit_offsets, exit_states)
                    ),
                ],
                dtype=np.int32,
            )
            key_columns = {
                "key": batch["key"].take(np.full(len(exit_states), row)),
                "number": transfers.values.field("number"),
            }
            yield pa.record_batch(
                {**key_columns, "start_shift": shifts[:-1], "end_shift": shifts[1:]}
            )


def _collect_in_order(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("number", *fields)))


def _build_aligned_chunks(
    large_docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return `key`, `number` and `content` of chunks aligned with piece boundaries on the best path."""
    margin = vocabulary.longest
    raw_chunks = large_docs.mapInArrow(
        partial(_split_into_chunks, size=max(chunk_bytes, 2 * margin), margin=margin),
        _CHUNK_FIELDS,
    )
    schema = f"{_CHUNK_FIELDS}, weights array<double>, reaches array<long>"
    chunks = settle(
        raw_chunks.distinct().mapInArrow(
            partial(_add_transfer_matrices, vocabulary=vocabulary), schema
        )
    )
    transfers_by_doc = chunks.groupBy("key").agg(
        _collect_in_order("weights", "reaches").alias("transfers")
    )
    shifts = transfers_by_doc.mapInArrow(
        _resolve_chunk_boundaries,
        f"key {ROW_KEY_TYPE}, number int, start_shift int, end_shift int",
    )
    start = F.col("start") + F.col("start_shift")
    end = F.col("end") + F.col("end_shift")
    content = F.substring("content", start + 1, end - start).alias("content")
    return chunks.join(with_sort_merge_hint(shifts), ["key", "number"]).select(
        "key", "number", content
    )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    giant_bytes: int = 32 << 10,
    chunk_bytes: int = 8 << 10,
) -> DataFrame:
    """Return `doc_id`, `text` and `token_ids` for each row. Texts larger than `giant_bytes` are encoded in chunks.

    Null or empty text produces no tokens. Rows with null or duplicate ids, and fully duplicate rows, each get their
    own result. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = _load_vocabulary(model_file)
    encode = make_text_udf(
        docs.sparkSession,
        partial(_make_encoder, vocabulary),
        "array<int>",
        slice_bytes=3 << 20,
    )
    text = F.col("text")
    content = F.when(
        text != "", F.concat(F.lit(" "), F.replace(text, F.lit(WORD_MARK), F.lit(" ")))
    ).cast("binary")
    is_large = F.coalesce(F.octet_length(text), F.lit(0)) > giant_bytes

    encoded_small_docs = docs.filter(~is_large).select(
        "doc_id", "text", encode(content).alias("token_ids")
    )
    large_docs = docs.filter(is_large).select(
        "doc_id", "text", row_key(docs).alias("key")
    )
    chunks = _build_aligned_chunks(
        large_docs.select("key", content.alias("content")), vocabulary, chunk_bytes
    )
    encoded_chunks = chunks.select("key", "number", encode("content").alias("ids"))
    tokens_by_doc = encoded_chunks.groupBy("key").agg(
        F.flatten(_collect_in_order("ids")["ids"]).alias("token_ids")
    )
    return encoded_small_docs.unionByName(
        large_docs.join(with_sort_merge_hint(tokens_by_doc), "key").drop("key")
    )


def decode_pieces(token_ids: Column | str, model_file: str) -> Column:
    """Decode a column of token ids to text.

    The result is the original text, except that the word boundary marker U+2581 becomes a space. Null and empty
    arrays decode to an empty string. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    surfaces = piece_bytes(SentencePieceProcessor(model_file=model_file))
    hex_lookup = array_literal([surface.hex() for surface in surfaces], "string")
    hex_text = F.concat_ws(
        "", F.transform(token_ids, lambda token_id: F.get(hex_lookup, token_id))
    )
    return F.make_valid_utf8(
        F.unhex(F.regexp_replace(hex_text, f"^{b' '.hex()}", "")).cast("string")
    )


def encode_and_verify(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and `round_trip` (whether decoding reproduces the text)."""
    decoded = decode_pieces("token_ids", model_file)
    return encode_pieces(docs, model_file).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )

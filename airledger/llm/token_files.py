"""Store token ids in compact binary files, in document order.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent tokens take one byte and very few
take more than two. An output folder contains:

- `tokens-*.svb`: `MAGIC`, the number of documents as a 64-bit integer, an `INDEX_ENTRY` per document, all control
  bytes, and all data bytes; see `varbyte`. Everything is little-endian.
- `ranks/`: Parquet with the `token_id` and `count` of each `rank`.
- `manifest/`: Parquet with each `file`, its `n_tokens` and its `start` offset in the global token stream. Spark
  commits the manifest, so an orphan file from a failed task is never listed or read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airledger.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from airledger.llm.frames import make_text_udf
from airledger.llm.varbyte import CODED_FIELDS, decode, encode
from airledger.llm.words import SPACE, WordCache
from airledger.sources import files
from airledger.sources.scratch import get_checkpoint_folder, staged

MAGIC = b"SVBTOK1\n"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_data_bytes", "<u4"), ("lacks_id", "?")]
)

# A byte-level tokenizer never merges these characters with the preceding letters.
_WORD_DELIMITERS = " .,\n"
_WORDS_PER_TEXT = 64


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether words can be encoded independently, each with its leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    crosses_boundaries = any(
        token.lstrip or token.rstrip or set(_WORD_DELIMITERS) & set(token.content)
        for token in added_tokens
    )
    covers_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    return (
        splits_words
        and covers_all_bytes
        and not crosses_boundaries
        and tokenizer.normalizer is None
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces next to a visible ASCII character and delimiters after a lowercase ASCII letter."""
    is_visible = (data > SPACE) & (data < 0x7F)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_delimiter = np.logical_or.reduce(
        [data == ord(delimiter) for delimiter in _WORD_DELIMITERS]
    )
    return (data == SPACE) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    ) | is_delimiter & np.roll(is_letter, 1)


class _TextEncoder:
    """Converts texts to VByte-encoded token ids. Tokenizes only distinct words when that gives the same ids."""

    def __init__(self, tokenizer_json: Broadcast, end_id: int) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json.value)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache() if _supports_per_word_encoding(self._tokenizer) else None
        )
        token_strings = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._n_bytes = np.array(
            [len(token_string or "") for token_string in token_strings]
        )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._n_bytes[token_id] = len(token.content.encode())

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        tokenize = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            tokenize([text or ""])[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize plain words in concatenated chunks to halve the cost, then split the tokens by byte length."""
        data, offsets = flat_bytes(words)
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), r"^[ \n]\S*\pL$"
        ).to_numpy(zero_copy_only=False)
        is_chunk_start = ~(is_plain & np.roll(is_plain, 1))
        is_chunk_start[::_WORDS_PER_TEXT] = True
        ids = self._tokenize(
            to_binary_array(data, offsets[np.append(is_chunk_start, True)])
        ).flatten()
        return to_list_array(
            ids, lengths_to_offsets(self._n_bytes[ids.to_numpy()]).searchsorted(offsets)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            id_lists = self._cache.encode(texts, _word_boundaries, self._tokenize_words)
        else:
            id_lists = self._tokenize(texts)
        ids, offsets = flatten_lists(id_lists)
        ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], self._end_id)
        return pa.record_batch(
            encode(ids_with_eos, np.diff(offsets) + 1)
        ).to_struct_array()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for _, ids in decode(batch):
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
    yield pa.record_batch(
        {"token_id": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _rank_table(encoded: DataFrame) -> pa.Table:
    """Return the observed token ids by descending frequency. The result is bounded by the vocabulary size."""
    counts = encoded.drop("doc_id").mapInArrow(_count_ids, "token_id long, count long")
    totals = counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    ranked = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.append_column("rank", pa.array(np.arange(len(ranked))))


def _resolve_path(folder: str) -> tuple[FileSystem, str]:
    """Convert an absolute Hadoop path to an Arrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _pack(rows: pa.RecordBatch) -> list[bytes | np.ndarray]:
    """Serialize documents into the sections of a token file."""
    data, data_offsets = flat_bytes(rows["data"])
    index = np.zeros(len(rows), dtype=INDEX_ENTRY)
    index["doc_id"], index["lacks_id"] = (
        rows["doc_id"].fill_null(0),
        rows["doc_id"].is_null(),
    )
    index["n_tokens"], index["n_data_bytes"] = rows["n_tokens"], np.diff(data_offsets)
    return [
        MAGIC,
        len(rows).to_bytes(8, "little"),
        index.tobytes(),
        flat_bytes(rows["control"])[0],
        data,
    ]


def _unpack(content: bytes) -> pa.RecordBatch:
    """Parse a token file into documents without decoding their tokens."""
    if not content.startswith(MAGIC):
        raise ValueError("This is not a token file.")
    header_size = len(MAGIC) + 8
    index = np.frombuffer(
        content,
        INDEX_ENTRY,
        int.from_bytes(content[len(MAGIC) : header_size], "little"),
        header_size,
    )
    counts = index["n_tokens"].astype(np.int64)
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(index["n_data_bytes"])
    control, data = np.split(
        np.frombuffer(content, np.uint8, offset=header_size + index.nbytes),
        control_offsets[-1:],
    )
    if len(data) != data_offsets[-1]:
        raise ValueError("The token file's length does not match its index.")
    return pa.record_batch(
        {
            "doc_id": pa.array(index["doc_id"].copy(), mask=index["lacks_id"].copy()),
            "n_tokens": counts,
            "control": to_binary_array(control, control_offsets),
            "data": to_binary_array(data, data_offsets),
        }
    )


def _reencode_by_rank(
    batches: Iterator[pa.RecordBatch], rank_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, ids in decode(batch):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **encode(rank_of.take(ids), rows["n_tokens"].to_numpy()),
                }
            )


def _batch_by_file_size(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending = [*pending, batch]
        pending_bytes = pending_bytes + batch.nbytes
        if pending_bytes >= file_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    (file_system, path), partition_id, offset = (
        _resolve_path(folder),
        TaskContext.get().partitionId(),
        0,
    )
    for file_index, rows in enumerate(_batch_by_file_size(batches, file_bytes)):
        name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex[:8]}.svb"
        n_tokens = rows["n_tokens"].sum().as_py()
        with file_system.open_output_stream(f"{path}/{name}") as file:
            file.writelines(_pack(rows))
        yield pa.record_batch(
            {
                "file": [name],
                "part": [partition_id],
                "offset": [offset],
                "n_tokens": [n_tokens],
            }
        )
        offset += n_tokens


def _build_manifest(written_files: DataFrame) -> DataFrame:
    """Convert each file's partition-local token offset to a global one. The window has only one row per partition."""
    partition_sizes = written_files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_starts = partition_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"),
    )
    return written_files.join(partition_starts, "part").selectExpr(
        "file", "first + offset AS start", "n_tokens"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = 32 << 20,
) -> None:
    """Encode each full text with a `tokenizers` file, append `end_id`, and write the ids by ascending `doc_id`.

    A null or empty text produces only `end_id`. Rows with a null `doc_id` come first, and rows with duplicate ids are
    all written, ordered deterministically by content. Other columns are ignored, and empty input produces an empty
    manifest. Fails if the folder already contains token files.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    encode_udf = make_text_udf(
        spark,
        partial(_TextEncoder, tokenizer_json, end_id),
        CODED_FIELDS,
        slice_bytes=5 << 20,
    )
    tokenized = docs.select(
        docs["doc_id"].cast("long"), encode_udf("text").alias("coded")
    ).select("doc_id", "coded.*")

    with staged(tokenized, get_checkpoint_folder(spark)) as encoded:
        ranks = _rank_table(encoded)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        token_ids = ranks["token_id"].to_numpy()
        id_to_rank = np.zeros(token_ids.max(initial=0) + 1, dtype=np.uint32)
        id_to_rank[token_ids] = ranks["rank"].to_numpy()

        sort_keys = ["doc_id", F.xxhash64("control", "data")]
        write = partial(
            _write_partition,
            folder=files.qualify_path(spark, folder),
            file_bytes=file_bytes,
        )
        rank_encoded = encoded.mapInArrow(
            partial(_reencode_by_rank, rank_of=id_to_rank), encoded.schema
        )
        sorted_docs = rank_encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        file_metadata = sorted_docs.mapInArrow(
            write, "file string, part long, offset long, n_tokens long"
        )
        with staged(file_metadata, get_checkpoint_folder(spark)) as written_files:
            _build_manifest(written_files).write.parquet(f"{folder}/manifest")


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_path(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_stream(f"{path}/{entry['file']}") as file:
            documents, start = _unpack(file.read()), entry["start"]
        for rows, ranks in decode(documents):
            offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())
            doc_spans = {
                "doc_id": rows["doc_id"],
                "start": start + offsets[:-1],
                "n_tokens": rows["n_tokens"],
            }
            yield pa.record_batch(
                {**doc_spans, "ids": to_binary_array(id_of.take(ranks), offsets)}
            )
            start += offsets[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its `doc_id`, `start` offset, `n_tokens` and `ids` as little-endian uint32."""
    rank_to_id = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    manifest = spark.read.parquet(f"{folder}/manifest")
    read = partial(
        _read_files, folder=files.qualify_path(spark, folder), id_of=rank_to_id
    )
    file_per_task = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return file_per_task.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )

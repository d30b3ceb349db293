"""Tests that token files round-trip the exact tokenizer output for each full document."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from airledger.llm import inputs, queries, varbyte
from airledger.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import documents, read_input_texts, random_text
from tests.support import collect_sorted_rows

BYTE_BPE_FILE = inputs.tokenizer_file(inputs.BYTE_PAIR_TOKENIZER)
WORD_BPE_FILE = inputs.tokenizer_file("word_bpe_49k.json")


def expected_rows(rows: list[tuple], tokenizer_file: str) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets, token_arrays)
    ]


def test_varbyte_uses_minimum_bytes_per_value():
    encoded = varbyte.encode(np.array([255, 256, 65536, 2**32 - 1, 7]), np.array([5]))
    assert encoded["control"].to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert encoded["data"].to_pylist() == [
        bytes.fromhex("ff 0001 000001 ffffffff 07 00 00 00")
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), max_size=6))
def test_varbyte_round_trip(sequences):
    values = [value for sequence in sequences for value in sequence]
    encoded = varbyte.encode(
        np.array(values, np.uint32), np.array(list(map(len, sequences)), np.int64)
    )
    assert [
        value
        for _, chunk in varbyte.decode(pa.record_batch(encoded))
        for value in chunk
    ] == values


@pytest.mark.parametrize(
    "tokenizer_file", [BYTE_BPE_FILE, WORD_BPE_FILE], ids=["bytes", "words"]
)
def test_edge_case_texts_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer_file
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    fragments = [
        " ",
        " ",
        "a",
        "the",
        "'s",
        ".",
        ",",
        "\n",
        " ",
        "é",
        "12",
        "<|endoftext|>",
        "\t",
        "語",
        "\x00",
    ]
    rows = [(3 * n, "".join(rng.choices(fragments, k=n % 25))) for n in range(400)]
    rows = [
        (None, "no id"),
        (-9, None),
        (-8, "twice"),
        (-8, "twice"),
        *rows,
        (2**40, random_text("long", 50_000)),
    ]

    shuffled_df = documents(session, rng.sample(rows, len(rows))).coalesce(2)
    write_token_files(shuffled_df, str(tmp_path), tokenizer_file, file_bytes=1)
    (tmp_path / "tokens-000000-0000-orphaned.svb").write_bytes(b"left by a lost task")
    assert collect_sorted_rows(
        read_token_files(session, str(tmp_path))
    ) == expected_rows(rows, tokenizer_file)
    assert len(list(tmp_path.glob("*.svb"))) > 10


def test_ranks_tokens_by_frequency_and_detects_file_corruption(spark, tmp_path):
    rows = [(1, " the" * 1000 + " of" * 10 + " zebra")]
    write_token_files(documents(spark, rows), str(tmp_path), BYTE_BPE_FILE)
    token_counts = Counter(
        np.frombuffer(expected_rows(rows, BYTE_BPE_FILE)[0][-1], "<u4").tolist()
    )
    ranked_tokens = sorted(
        token_counts.items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/ranks"), "rank", "token_id", "count"
        )
    ] == ranked_tokens
    (token_file,) = tmp_path.glob("*.svb")
    assert token_file.stat().st_size < 1.3 * token_counts.total()

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), str(tmp_path), BYTE_BPE_FILE)
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="does not match its index"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_index_query_reports_checksum_per_document(spark, small_dir):
    expected = expected_rows(list(read_input_texts(small_dir).items()), BYTE_BPE_FILE)
    assert collect_sorted_rows(queries.token_file_index(spark, small_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]

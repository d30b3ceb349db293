"""Readers for the corpus tables in a data directory, and tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources.inputs import read_input

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"
PAGES = "pages"
CONVERSATIONS = "conversations"

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full documents table from a data directory."""
    return read_input(spark, data_dir, DOCUMENTS)


def is_held_out() -> Column:
    """Return a predicate for the test split: a deterministic third of `doc_id`s that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test split."""
    return read_input(spark, data_dir, LABELS).filter(~is_held_out())

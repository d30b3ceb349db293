"""Named corpus queries. Each applies one operator, with default settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import inputs
from airledger.llm.decontamination import find_quotes
from airledger.llm.inputs import read_documents
from airledger.llm.licenses import scan_licenses
from airledger.llm.main_text import extract_main_text
from airledger.llm.near_duplicates import find_near_duplicates
from airledger.llm.quality import COUNTS, evaluate_quality
from airledger.llm.repeated_passages import find_repeats
from airledger.llm.sentence_pieces import encode_and_verify
from airledger.llm.token_files import read_token_files, write_token_files
from airledger.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from airledger.sources.inputs import read_input
from airledger.sources.scratch import scratch_path

LONG_PASSAGE_WORDS = 51


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicates(read_documents(spark, data_dir))


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that quote a benchmark item, with the matched item and the amount of overlap."""
    return find_quotes(
        read_documents(spark, data_dir), read_input(spark, data_dir, inputs.BENCHMARK)
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        inputs.tokenizer_file(inputs.BYTE_PAIR_TOKENIZER),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by long duplicate passages, and a hash of the remaining bytes.

    Only repeats of at least 400 bytes are removed. `n_repeated_words` counts the words in repeats of more than 50
    words, regardless of byte length, and `has_repeats` flags documents with either kind of repeat.
    """
    return find_repeats(
        read_documents(spark, data_dir), run_words=LONG_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
        ((F.size("spans") > 0) | (F.col("n_repeated_words") > 0)).alias("has_repeats"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *COUNTS, "base_failed", "kept", "failed_rules")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, learn_lexicon(docs, inputs.read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_and_verify(
        read_documents(spark, data_dir),
        inputs.tokenizer_file(inputs.SENTENCEPIECE_MODEL),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    return extract_main_text(read_input(spark, data_dir, inputs.PAGES))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license statements found in documents, with their positions."""
    return scan_licenses(read_documents(spark, data_dir))

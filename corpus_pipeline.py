"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the previous stage's output, and the data folder. Its result is materialized in the
session's shared folder, so losing an executor only requires recomputing work from one stage.

Rows with a null id, text, language or source pass through unless a stage rejects their text. Extra columns are
preserved until the last stage regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import inputs
from airledger.llm.decontamination import drop_contaminated
from airledger.llm.near_duplicates import drop_near_duplicates
from airledger.llm.repeated_passages import RepeatSearchConfig, remove_repeats
from airledger.llm.sentence_pieces import encode_and_verify
from airledger.llm.toxicity import drop_toxic, learn_lexicon
from airledger.session import build_session
from airledger.sources.inputs import read_input
from airledger.sources.scratch import materialize

MIN_REPEAT_BYTES = 256
# Remove repeated passages of over fifty words even if they are below the byte threshold.
MIN_REPEAT_WORDS = 51


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the data folder's training labels."""
    return drop_toxic(
        docs, learn_lexicon(docs, inputs.read_training_labels(spark, sf_dir))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and drop documents that consist only of such passages."""
    return remove_repeats(
        docs, RepeatSearchConfig(min_bytes=MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    )


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the data folder's benchmark."""
    return drop_contaminated(docs, read_input(spark, sf_dir, inputs.BENCHMARK))


def as_sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, verified by decoding. Null or empty text yields no tokens."""
    return encode_and_verify(docs, inputs.tokenizer_file(inputs.SENTENCEPIECE_MODEL))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_quotes),
    ("sentence_pieces", as_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final output."""
    docs = inputs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and tokenize the documents of a data folder."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

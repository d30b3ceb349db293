"""Helpers for building and reading test documents. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally. They are added to every test DataFrame to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "content",
    "score",
    "matches",
    "words",
    "kept",
    "place",
    "carried",
    "_added",
    "a.b",
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def random_text(seed: object, n_words: int) -> str:
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def edited(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}at{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text and optionally language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def collect_filtered_docs(docs_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a filtered `documents` DataFrame in ID order, asserting that the extra columns are intact."""
    table = docs_df.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    assert table.column_names == [
        *_DOCUMENT_SCHEMA.names,
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return list(zip(*(table[name].to_pylist() for name in columns)))


def read_input_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Read a table in `data_dir` into an ID-to-text mapping, sorted by ascending ID."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))
    )

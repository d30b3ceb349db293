"""Helpers for referencing columns and building literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def built_once_per_name(
    build: Callable[[ColumnOrName], Column],
) -> Callable[[ColumnOrName], Column]:
    """Cache expressions per SparkContext and column name, since building one takes several JVM calls per node."""
    cached_build = lru_cache(lambda _context, name: build(name))

    @wraps(build)
    def wrapper(column: ColumnOrName) -> Column:
        return (
            cached_build(get_active_spark_context(), column)
            if isinstance(column, str)
            else build(column)
        )

    return wrapper


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. Names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Return the top-level column named exactly `name`."""
    return F.col(quote_identifier(name))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")

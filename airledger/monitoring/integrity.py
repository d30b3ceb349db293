"""Consistency checks between the two stored silver tables, for example after a restore or a manual fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.domain import LOAD_TIME, READING_KEY, SORT_KEY


def find_inconsistent_keys(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys that violate an integrity rule, with the rule names in `faults`. Consistent tables have none.

    `broken_chain`: a version does not end exactly where the next one starts, or the last one is not open.
    `not_one_current_row`: the key is missing from the current table, or is duplicated in it.
    `current_differs`: the current row does not match the open version in the history table.
    """
    state = F.struct(LOAD_TIME, "value_double")
    versions = history.select(
        *SORT_KEY,
        "valid_from",
        "valid_to",
        F.when(F.isnull("valid_to"), state).alias("open"),
    )
    combined = versions.unionByName(
        current.select(*SORT_KEY, state.alias("current")), allowMissingColumns=True
    )

    # Current rows have a null `valid_from`. Sorted last, they end the version chain and share the history's shuffle.
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*SORT_KEY).orderBy(F.asc_nulls_last("valid_from"))
    )
    rules = {
        "broken_chain": ~F.bool_and("is_linked"),
        "not_one_current_row": F.count("current") != 1,
        "current_differs": ~F.max("current").eqNullSafe(F.max("open")),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    by_key = combined.withColumn(
        "is_linked", F.col("valid_to").eqNullSafe(next_valid_from)
    ).groupBy(*SORT_KEY)
    return (
        by_key.agg(violations.alias("faults"))
        .filter(F.size("faults") > 0)
        .select(*READING_KEY, "faults")
    )

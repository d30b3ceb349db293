"""Named data quality rules for filtering valid rows, quarantining invalid rows and counting both."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each rule name to its SQL condition. A condition that evaluates to null counts as a failure.
Rules = Mapping[str, str]


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _meets_all(rules: Rules) -> Column:
    return reduce(and_, map(F.expr, rules.values()), F.lit(True))


def fails_any(rules: Rules) -> Column:
    """Return whether a row fails at least one rule; never null."""
    return _fails(_meets_all(rules))


def passing_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(_meets_all(rules))


def failing_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail at least one rule, with the names of those rules in `failed_rules`."""
    failed_names = [
        F.when(_fails(F.expr(condition)), name) for name, condition in rules.items()
    ]
    return df.filter(fails_any(rules)).withColumn(
        "failed_rules", F.array_compact(F.array(*failed_names))
    )


def rule_counts(df: DataFrame, rules: Rules, group_cols: Sequence[str]) -> DataFrame:
    """Count passes and failures per group and rule in a single scan. `n_dropped` counts rows failing any rule."""
    failure_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(_fails(F.expr(condition))).alias("n_failed"),
        )
        for name, condition in rules.items()
    ]
    totals = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(fails_any(rules)).alias("n_dropped"),
        F.array(*failure_counts).alias("failures"),
    )
    return totals.select("*", F.inline("failures")).select(
        *group_cols,
        "rule_name",
        (F.col("n_rows") - F.col("n_failed")).alias("n_passed"),
        "n_failed",
        "n_dropped",
    )

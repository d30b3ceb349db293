"""Two-way fixed effects regression, `value = unit effect + period effect`, on an unbalanced panel.

A unit's effect is its mean value minus the mean effect of its periods. Substituting that into the normal
equations leaves a linear system in the period effects alone, which is solved by conjugate gradient. The solver is
matrix-free: each matrix-vector product is one aggregation over the units, pre-grouped by their set of periods.
Only vectors with one element per period are collected, so driver memory does not limit the number of units.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.columns import array_literal
from airledger.operators.ranking import number_rows
from airledger.sources.scratch import materialize


def _sum_per_period(unit_groups: DataFrame, term: Column) -> np.ndarray:
    exploded = unit_groups.select("slots", term.alias("term")).select(
        "term", F.explode("slots").alias("slot")
    )
    return np.array(
        [
            total
            for _, total in sorted(
                exploded.groupBy("slot").agg(F.sum("term")).collect()
            )
        ]
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, preconditioned by `diagonal`, until every scaled residual is within `tolerance`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = scaled_residual = residual / diagonal
    for _ in range(10 * len(rhs) + 1):
        if np.abs(scaled_residual).max(initial=0.0) <= tolerance:
            return solution
        product = matvec(direction)
        rho = residual @ scaled_residual
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        scaled_residual = residual / diagonal
        direction = scaled_residual + (residual @ scaled_residual) / rho * direction
    raise ArithmeticError("The period effects did not converge.")


def _period_effects(
    indexed_panel: DataFrame, unit_col: str, tolerance: float
) -> np.ndarray:
    period_stats = indexed_panel.groupBy("slot").agg(
        F.count("*"), F.sum("value"), F.avg(F.abs("value"))
    )
    _, counts, sums, magnitudes = (
        np.array(sorted(period_stats.collect()), dtype=float).reshape(-1, 4).T
    )
    unit_periods = F.sort_array(F.collect_list("slot"))
    unit_stats = indexed_panel.groupBy(unit_col).agg(
        unit_periods.alias("slots"), F.avg("value").alias("mean")
    )
    unit_groups = materialize(
        unit_stats.groupBy("slots").agg(
            F.count("*").alias("n"), F.sum("mean").alias("sum_of_means")
        )
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        effects_array = array_literal(effects.tolist(), "double")
        total = F.aggregate(
            "slots", F.lit(0.0), lambda acc, index: acc + effects_array[index]
        )
        return counts * effects - _sum_per_period(
            unit_groups, F.col("n") * total / F.size("slots")
        )

    rhs = sums - _sum_per_period(unit_groups, F.col("sum_of_means"))
    return _conjugate_gradients(
        matvec, rhs, counts, tolerance * magnitudes.max(initial=0.0)
    )


def with_two_way_fit(
    panel: DataFrame, unit_col: str, period_col: str, tolerance: float = 1e-11
) -> DataFrame:
    """Add the fitted value of a two-way fixed effects model as `expected_value`.

    `panel` must be materialized, with a finite `value` and at most one row per unit and period. The fit converges
    when every period's mean residual is within `tolerance`, relative to the magnitude of the values.
    """
    period_index = number_rows(
        panel.select(period_col).distinct(), [period_col], "slot"
    )
    indexed_panel = panel.join(
        period_index.withColumn("slot", (F.col("slot") - 1).cast("int")), period_col
    )
    period_effect = array_literal(
        _period_effects(indexed_panel, unit_col, tolerance).tolist(), "double"
    )[F.col("slot")]
    unit_effect = F.avg(F.col("value") - period_effect).over(
        Window.partitionBy(unit_col)
    )
    return indexed_panel.select(
        *panel.columns, (unit_effect + period_effect).alias("expected_value")
    )

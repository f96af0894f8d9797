"""Estimate each premise's relative price level, controlling for the items and months it reports.

The model is ``log(price) = a[item, month] + b[premise]``, fitted by least squares with an L2 penalty on ``b``.
For given ``a``, each ``b`` is a shrunken mean. Substituting that leaves a positive definite system in ``a`` alone,
whose size is independent of the number of premises. It is solved by a matrix-free conjugate gradient method:
each matrix-vector product takes one pass over the premises.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfmark.analytics.items import ITEM_MONTH, filter_positive_prices
from shelfmark.operators.joins import skew_safe_join
from shelfmark.storage.scratch import Scratch, materialize

PENALTY = 1.0
TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000


def premise_price_levels(stored: DataFrame) -> DataFrame:
    """Return each premise's ``price_level``, above 1 if it charges more than others for the same items and months."""
    with Scratch(stored.sparkSession, "price_levels") as scratch:
        by_cell = filter_positive_prices(stored).groupBy("premise_code", *ITEM_MONTH)
        cells = scratch.table(
            by_cell.agg(
                F.count("*").alias("rows"), F.sum(F.log("price")).alias("total")
            )
        )
        equations = scratch.table(_build_equations(cells))
        # A premise has at most one cell per item and month. Lost partitions are recomputed from the materialized cells.
        indexed_cells = skew_safe_join(
            cells, equations.select(*ITEM_MONTH, "effect"), ITEM_MONTH
        ).drop(*ITEM_MONTH)
        indexed_cells = (
            indexed_cells.repartition("premise_code")
            .sortWithinPartitions("premise_code")
            .persist()
        )
        try:
            fitted_df = skew_safe_join(
                indexed_cells,
                _solve_conjugate_gradient(
                    equations.drop(*ITEM_MONTH), indexed_cells, scratch
                ),
                ["effect"],
            )
            price_level = F.exp(
                F.sum(F.col("total") - F.col("rows") * F.col("solution"))
                / (F.sum("rows") + PENALTY)
            )
            by_premise = fitted_df.groupBy("premise_code")
            return materialize(
                by_premise.agg(
                    F.sum("rows").alias("observations"),
                    price_level.alias("price_level"),
                )
            )
        finally:
            indexed_cells.unpersist()


def _build_equations(cells: DataFrame) -> DataFrame:
    """Return the ``effect`` id, matrix ``diagonal`` and right-hand side (``target``) for each item and month."""
    row_count = F.col("rows")
    terms = {
        "diagonal": row_count * (1 - row_count / _premise_weight()),
        "target": F.col("total") - row_count * _premise_shrunken_mean(F.col("total")),
    }
    equations = (
        cells.withColumns(terms)
        .groupBy(ITEM_MONTH)
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    return equations.withColumn("effect", F.monotonically_increasing_id())


def _solve_conjugate_gradient(
    equations: DataFrame, indexed_cells: DataFrame, scratch: Scratch
) -> DataFrame:
    """Solve the system with the conjugate gradient variant of Chronopoulos and Gear (1989).

    This variant computes both inner products at the same point, so each iteration is a single Spark action that
    replaces the previous iteration's vectors and collects the inner products as observed metrics.
    """
    solution, residual, direction, direction_product = map(
        F.col, ("solution", "residual", "direction", "image")
    )
    scaled_residual = F.col("guess")
    product = F.col("product")
    zeros = dict.fromkeys(("solution", "direction", "image"), F.lit(0.0))
    state = checkpoint = scratch.table(
        equations.withColumnRenamed("target", "residual").withColumns(zeros)
    )
    if state.isEmpty():
        return state
    initial_error, error, alpha = None, math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        metrics = Observation()
        state = _with_matrix_product(
            state.withColumn("guess", residual / F.col("diagonal")), indexed_cells
        )
        state = state.observe(
            metrics,
            F.sum(scaled_residual * residual).alias("error"),
            F.sum(scaled_residual * product).alias("curvature"),
        )
        checkpoint = scratch.replace(checkpoint, state)
        beta = metrics.get["error"] / error
        error = metrics.get["error"]
        initial_error = initial_error or error
        if error <= TOLERANCE**2 * initial_error:
            return checkpoint.select("effect", "solution")
        alpha = error / (metrics.get["curvature"] - beta * error / alpha)
        state = checkpoint.withColumns(
            {
                "direction": scaled_residual + beta * direction,
                "image": product + beta * direction_product,
            }
        )
        state = state.withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
        )
    raise ArithmeticError(
        f"the price levels did not converge in {MAX_ITERATIONS} steps"
    )


def _with_matrix_product(state: DataFrame, indexed_cells: DataFrame) -> DataFrame:
    """Multiply ``guess`` by the matrix. The cells are not shuffled as long as Spark can broadcast the vector."""
    weighted = F.col("rows") * F.col("guess")
    terms = skew_safe_join(indexed_cells, state.select("effect", "guess"), ["effect"])
    terms = terms.withColumn(
        "term", weighted - F.col("rows") * _premise_shrunken_mean(weighted)
    )
    return state.drop("product").join(
        terms.groupBy("effect").agg(F.sum("term").alias("product")), "effect"
    )


def _premise_weight() -> Column:
    return F.sum("rows").over(Window.partitionBy("premise_code")) + PENALTY


def _premise_shrunken_mean(total: Column) -> Column:
    """Return the mean per observation across a premise's cells, shrunk towards zero."""
    return F.sum(total).over(Window.partitionBy("premise_code")) / _premise_weight()

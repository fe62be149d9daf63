"""Least squares regression with multiple, possibly high-cardinality, fixed effects.

By the Frisch-Waugh-Lovell theorem, a coefficient can be computed after residualizing the numeric
variables on the factor indicators. Rows are first aggregated into *cells*, one per combination of
factor levels. The first factor is absorbed by demeaning, regardless of its cardinality. If the
other factors have few levels, their normal equations are aggregated in Spark and solved directly.
Otherwise, conjugate gradient runs on the cells and only a few sums are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import get_top_k_rows
from forecourt.scratch import observe, checkpoint_with_metrics, materialize_parquet

MAX_DIRECT_LEVELS = 2048
MAX_ITERATIONS = 2000

# Tolerances relative to a variable's raw sum of squares: the first for treating its residual
# as zero, the second for conjugate gradient convergence.
ZERO_TOLERANCE = 1e-11
CONVERGENCE_TOLERANCE = 1e-15

Factor = Sequence[str]


@dataclass(frozen=True)
class FitResult:
    """Regression result. ``coefficient`` is None if the treatment is perfectly collinear."""

    rows: int
    treatment_sum: float
    coefficient: float | None


def fit_treatment_coefficient(
    df: DataFrame,
    outcome: str,
    treatment: str,
    covariates: Sequence[str],
    factors: Sequence[Factor],
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> FitResult:
    """Regress the outcome on the treatment, numeric covariates and factors, without regularization.

    Each factor is a list of columns; pass the highest-cardinality factor first. Null is a level.
    """
    variables = [*covariates, treatment, outcome]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    # The JSON encoding includes column names, so levels of different factors cannot collide.
    levels = [
        F.to_json(F.struct(*factor), {"ignoreNullFields": "false"}).alias(f"f{i}")
        for i, factor in enumerate(factors)
    ]
    cells = df.groupBy(*(column for factor in factors for column in factor)).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"v{i}") for i, name in enumerate(variables)),
        *(F.covar_pop(variables[i], variables[j]).alias(f"c{i}_{j}") for i, j in pairs),
    )
    cells, sums = checkpoint_with_metrics(
        cells.select(*levels, cells.colRegex(r"`n|v\d+|c\d+_\d+`")),
        rows=F.sum("n"),
        treatment=_weighted_sum(F.col(f"v{len(covariates)}")),
        **{f"within{i}_{j}": _weighted_sum(F.col(f"c{i}_{j}")) for i, j in pairs},
        **_cross_products("v", len(variables)),
    )
    if not sums["rows"]:
        return FitResult(0, 0.0, None)

    within = _build_symmetric_matrix(sums, "within", len(variables))
    scale = np.diag(within + _build_symmetric_matrix(sums, "v", len(variables)))
    factor_cols = [f"f{i}" for i in range(len(factors))]
    levels, n_levels = _get_factor_levels(cells, factor_cols[1:])
    if n_levels > max_direct_levels:
        cells = _drop_singleton_cells(cells, factor_cols)
        levels, n_levels = _get_factor_levels(cells, factor_cols[1:])
    if n_levels > max_direct_levels:
        between = _residualize_iterative(cells, factor_cols, scale)
    else:
        between = _residualize_direct(
            cells, factor_cols, len(variables), levels, n_levels
        )
    return FitResult(
        sums["rows"],
        sums["treatment"],
        _solve_treatment_coefficient(within + between, scale),
    )


def _get_factor_levels(cells: DataFrame, factors: list[str]) -> tuple[DataFrame, int]:
    """Return the distinct levels of the given factors and their count."""
    level = F.explode(F.array(*factors).cast("array<string>")).alias("level")
    levels, metrics = checkpoint_with_metrics(
        cells.select(level).distinct(), n=F.count("*")
    )
    return levels, metrics["n"]


def _drop_singleton_cells(cells: DataFrame, factors: list[str]) -> DataFrame:
    """Drop cells with a unique level (e.g. a typo): they fit exactly and affect no other cell."""
    for factor in factors:
        shared_levels = (
            cells.groupBy(factor).count().filter(F.col("count") > 1).select(factor)
        )
        cells = LookupTable(shared_levels, [factor]).attach(cells, "left_semi")
    return materialize_parquet(cells)


def _residualize_direct(
    cells: DataFrame, factors: list[str], n_vars: int, levels: DataFrame, n_levels: int
) -> np.ndarray:
    """Compute residual cross products of the cell means from bounded-size normal equations."""
    size = n_vars + n_levels
    level_index = (F.col("place") + n_vars - 1).alias("slot")
    index_lookup = LookupTable(
        get_top_k_rows(levels, n_levels, ["level"]).select("level", level_index),
        ["level"],
    )
    for factor in factors[1:]:
        cells = index_lookup.attach(cells.withColumnRenamed(factor, "level"))
        cells = cells.drop("level").withColumnRenamed("slot", factor)

    def make_entry(index: Column, value: Column) -> Column:
        return F.struct(index.alias("slot"), value.alias("value"))

    numeric_entries = [make_entry(F.lit(i), F.col(f"v{i}")) for i in range(n_vars)]
    indicators = [make_entry(F.col(factor), F.lit(1.0)) for factor in factors[1:]]
    design = cells.select(
        factors[0], "n", F.array(*numeric_entries, *indicators).alias("entries")
    )
    # Absorb the first factor by subtracting products of group sums, weighted by 1 / group size.
    group_sums = (
        design.select(factors[0], "n", F.inline("entries"))
        .groupBy(factors[0], "slot")
        .agg(_weighted_sum(F.col("value")).alias("value"), F.sum("n").alias("n"))
        .groupBy(factors[0])
        .agg(
            (-1 / F.max("n")).alias("n"),
            F.collect_list(F.struct("slot", "value")).alias("entries"),
        )
    )
    # This pairs the regressors within each row (at most ``size``); it never cross-joins rows.
    products = (
        design.unionByName(group_sums)
        .select("n", "entries", F.explode("entries").alias("a"))
        .select("n", "a", F.explode("entries").alias("b"))
        .filter(F.col("a.slot") <= F.col("b.slot"))
        .groupBy(F.col("a.slot").alias("row"), F.col("b.slot").alias("column"))
        .agg(_weighted_sum(F.col("a.value") * F.col("b.value")).alias("product"))
    )
    row, column, product = (values.to_numpy() for values in products.toArrow().columns)
    gram = np.zeros((size, size))
    gram[row, column] = gram[column, row] = product

    # Collinear indicators make the Gram matrix rank-deficient, so skip near-zero eigenvalues.
    eigenvalues, eigenvectors = np.linalg.eigh(gram[n_vars:, n_vars:])
    is_nonzero = eigenvalues > max(1e-7, 1e-13 * eigenvalues.max(initial=0))
    projected = eigenvectors[:, is_nonzero].T @ gram[n_vars:, :n_vars]
    return gram[:n_vars, :n_vars] - projected.T @ (
        projected / eigenvalues[is_nonzero, None]
    )


def _residualize_iterative(
    cells: DataFrame, factors: list[str], scale: np.ndarray
) -> np.ndarray:
    """Compute residual cross products by conjugate gradient, preconditioned with level means.

    Each cell stores a residual ``v`` and a search direction ``d`` per variable.
    """
    var_indices = range(len(scale))
    state = cells.select(*factors, "n", *(f"v{i}" for i in var_indices))
    state = state.withColumns({f"d{i}": F.lit(0.0) for i in var_indices})

    def compute_level_means() -> LookupTable:
        """Compute the mean residuals for every factor level in a single aggregation."""
        means = [
            (_weighted_sum(F.col(f"v{i}")) / F.sum("n")).alias(f"v{i}")
            for i in var_indices
        ]
        means_df = (
            state.withColumn("level", F.explode(F.array(*factors)))
            .groupBy("level")
            .agg(F.struct(F.sum("n").alias("n"), *means).alias("mean"))
        )
        explained = {
            f"e{i}": F.sum(F.col("mean.n") * F.col(f"mean.v{i}") ** 2)
            for i in var_indices
        }
        return LookupTable(means_df, ["level"], **explained)

    prev_gradient = np.zeros(len(scale))
    for _ in range(MAX_ITERATIONS):
        means = compute_level_means()
        gradient = np.array([means.figures[f"e{i}"] for i in var_indices])
        gradient[gradient <= CONVERGENCE_TOLERANCE * scale] = 0
        if not gradient.any():
            products = _cross_products("v", len(scale))
            sums = state.agg(
                *(product.alias(name) for name, product in products.items())
            ).first()
            return _build_symmetric_matrix(sums, "v", len(scale))

        momentum, prev_gradient = _safe_divide(gradient, prev_gradient), gradient
        next_state = state
        for factor in factors:
            next_state = means.attach(next_state.withColumn("level", F.col(factor)))
            next_state = next_state.withColumnRenamed("mean", f"mean_{factor}")
        directions = {
            f"d{i}": sum(F.col(f"mean_{f}.v{i}") for f in factors)
            + momentum[i] * F.col(f"d{i}")
            for i in var_indices
        }
        next_state = next_state.withColumns(directions).select(*state.columns)
        next_state, observation = observe(
            next_state, **_cross_products("d", len(scale))
        )
        # Unlike a checkpoint, Parquet resets the plan's size estimate, which these joins inflate.
        next_state = materialize_parquet(next_state)
        step = _safe_divide(
            gradient, np.diag(_build_symmetric_matrix(observation.get, "d", len(scale)))
        )
        residuals = {
            f"v{i}": F.col(f"v{i}") - step[i] * F.col(f"d{i}") for i in var_indices
        }
        state = next_state.withColumns(residuals)
    raise ArithmeticError(f"least squares did not converge in {MAX_ITERATIONS} sweeps")


def _solve_treatment_coefficient(
    products: np.ndarray, scale: np.ndarray
) -> float | None:
    """Partial out the covariates and solve; the last two variables are treatment and outcome."""
    for covariate in range(len(scale) - 2):
        pivot = products[covariate, covariate]
        if pivot > ZERO_TOLERANCE * scale[covariate]:
            products = (
                products - np.outer(products[covariate], products[covariate]) / pivot
            )
    if products[-2, -2] <= ZERO_TOLERANCE * scale[-2]:
        return None
    return float(products[-2, -1] / products[-2, -2])


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("n") * value)


def _cross_products(prefix: str, size: int) -> dict[str, Column]:
    return {
        f"{prefix}{i}_{j}": _weighted_sum(F.col(f"{prefix}{i}") * F.col(f"{prefix}{j}"))
        for i, j in combinations_with_replacement(range(size), 2)
    }


def _build_symmetric_matrix(sums, prefix: str, size: int) -> np.ndarray:
    indices = range(size)
    return np.array(
        [[sums[f"{prefix}{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices]
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> list[float]:
    return [float(a / b) if b else 0.0 for a, b in zip(numerators, denominators)]

"""Exact per-group statistics, built on aggregates that support map-side partial aggregation."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative tolerance for equality, since mathematically equal means can differ by rounding error.
_EPSILON = 1e-12

# Predictors whose correlation matrix has a determinant below this have no unique fit.
_SINGULARITY_TOLERANCE = 1e-12


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's exact median to a histogram whose ``count`` holds each row's frequency.

    The window covers only a group's distinct values, regardless of the underlying row count.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lower = F.min(F.when(F.col("_past_middle") >= 0, value)).over(full_window)
    upper = F.min(F.when(F.col("_past_middle") > 0, value)).over(full_window)
    return (
        histogram.withColumn(
            "_past_middle", 2 * running_count - F.sum("count").over(full_window)
        )
        .withColumn(output_col, lower / 2 + upper / 2)
        .drop("_past_middle")
    )


def varies(column: str) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point noise."""
    scale = F.greatest(F.max(F.abs(column)), F.lit(1.0))
    return F.max(column) - F.min(column) > _EPSILON * scale


def correlation(x_col: str, y_col: str, min_rows: int) -> Column:
    """Return a Pearson correlation aggregate, null for too few rows or a constant column."""
    is_defined = (F.count("*") >= min_rows) & varies(x_col) & varies(y_col)
    stddev_product = F.stddev_pop(x_col) * F.stddev_pop(y_col)
    return F.when(is_defined, F.try_divide(F.covar_pop(x_col, y_col), stddev_product))


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    coefficients: Mapping[str, str],
    min_rows: int,
) -> DataFrame:
    """Fit ordinary least squares per group; return ``row_count``, ``intercept`` and coefficients.

    ``coefficients`` maps each predictor to its output column name; use only a few predictors. The
    fit is null if there are fewer than ``min_rows`` rows or no unique solution. One aggregation
    computes every group's covariances, and Cramer's rule solves the normal equations as column
    expressions.
    """
    predictors = list(coefficients)
    columns = [*predictors, outcome]
    indices = range(len(predictors))
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.array(*map(varies, predictors)).alias("_varies"),
        *(F.avg(name).alias(f"_mean_{i}") for i, name in enumerate(columns)),
        *(
            F.covar_pop(columns[i], columns[j]).alias(f"_cov_{i}_{j}")
            for i, j in itertools.combinations_with_replacement(range(len(columns)), 2)
        ),
    )

    def build_covariance_matrix(outcome_index: int | None = None) -> list[list[Column]]:
        column_indices = [len(predictors) if j == outcome_index else j for j in indices]
        return [
            [F.col(f"_cov_{min(i, j)}_{max(i, j)}") for j in column_indices]
            for i in indices
        ]

    determinant = _determinant(build_covariance_matrix())
    threshold = F.lit(_SINGULARITY_TOLERANCE)
    for i in indices:
        threshold *= F.col(f"_cov_{i}_{i}")
    has_unique_fit = (
        (F.col("row_count") >= min_rows)
        & F.array_min("_varies")
        & (determinant > threshold)
    )
    slopes = {
        name: F.when(
            has_unique_fit,
            F.try_divide(_determinant(build_covariance_matrix(i)), determinant),
        )
        for i, name in enumerate(coefficients.values())
    }
    mean_contribution = sum(
        F.col(name) * F.col(f"_mean_{i}") for i, name in enumerate(slopes)
    )
    intercept = F.col(f"_mean_{len(predictors)}") - mean_contribution
    return moments.withColumns(slopes).select(
        *keys, "row_count", intercept.alias("intercept"), *slopes
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    return sum(
        (-1) ** j * entry * _determinant([row[:j] + row[j + 1 :] for row in other_rows])
        for j, entry in enumerate(first_row)
    )

"""Tests for ranking, profiling and statistical operators against brute-force results."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewind.operators.describing import profile_columns, roll_up_counts
from spokewind.operators.margins import Margin, fit_margins
from spokewind.operators.ranking import (
    first_per,
    last_per,
    top_n_per_key,
    with_prefix_sum,
)
from spokewind.operators.statistics import correlation, fit_least_squares, with_median
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.samples import on


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "keyless"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value string")
    assert collect_sorted_rows(last_per(df, ["key"], ["time", "id"])) == [
        rows[2],
        rows[3],
    ]
    assert collect_sorted_rows(first_per(df, ["key"], ["time", "id"])) == [
        rows[0],
        rows[3],
    ]


def test_top_n_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(9).withColumn("key", F.col("id") > 0), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert collect_sorted_rows(top_df) == [(0, False, 1), (7, True, 2), (8, True, 1)]


def test_prefix_sum_carries_across_buckets(spark):
    df = spark.range(50).withColumns(
        {"key": F.col("id") % 2, "amount": F.col("id") % 7}
    )
    result_df = with_prefix_sum(df, ["key"], F.floor(F.col("id") / 9), ["id"], "amount")
    expected = [
        (n, sum(prev_id % 7 for prev_id in range(n % 2, n, 2))) for n in range(50)
    ]
    assert collect_sorted_rows(result_df.select("id", "total_before")) == expected


def test_roll_up_counts_keeps_null_groups(spark):
    counts_df = spark.createDataFrame(
        [("x", 1, 2), ("x", None, 3), (None, 1, 4)], ["a", "b", "count"]
    )
    assert collect_sorted_rows(roll_up_counts(counts_df, [["a"], ["b"]])) == [
        (1, "x", None, 5),
        (1, None, None, 4),
        (2, None, 1, 6),
        (2, None, None, 3),
    ]


@pytest.mark.parametrize("related", [[], [["text", "real"], ["count", "day", "blank"]]])
def test_column_profile(spark, related):
    day = on("2016-08-01")
    rows = [
        ("b", 2**62, 0.0, day, None),
        ("", 2**62 + 1, -0.0, day, None),
        ("b", None, 1.5, day, None),
        ("", 1, None, None, None),
    ]
    schema = "text string, count long, real double, day date, blank string"
    assert collect_sorted_rows(
        profile_columns(spark.createDataFrame(rows, schema), related)
    ) == [
        ("blank", 4, 4, 0, 0, None),
        ("count", 4, 1, 3, 1, None),
        ("day", 4, 1, 1, 3, None),
        ("real", 4, 1, 2, 2, None),
        ("text", 4, 0, 2, 2, ""),
    ]


def test_histogram_median(spark):
    rng = random.Random(5)
    groups = {size: rng.choices(range(-3, 6), k=size) for size in range(1, 30)}
    value_counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(value_counts, ["key", "value", "count"])
    result_df = with_median(histogram_df, ["key"], F.col("value"), "median").select(
        "key", "median"
    )
    assert set(collect_sorted_rows(result_df)) == {
        (key, statistics.median(values)) for key, values in groups.items()
    }


def test_correlation_is_null_for_too_few_rows_or_constant_columns(spark):
    groups = {
        "constant": [(0.3, 1.0), (0.1 + 0.2, 2.0), (0.3, 5.0)],
        "few": [(1.0, 1.0), (2.0, 3.0)],
        "sound": [(1.0, 1.0), (2.0, 3.0), (4.0, 2.0)],
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    df = spark.createDataFrame(rows, ["key", "x", "y"])
    result_df = df.groupBy("key").agg(correlation("x", "y", 3))
    expected = pytest.approx(statistics.correlation(*zip(*groups["sound"])))
    assert collect_sorted_rows(result_df) == [
        ("constant", None),
        ("few", None),
        ("sound", expected),
    ]


def test_least_squares_fits_only_groups_with_unique_solution(spark):
    samples = np.random.default_rng(6).normal([290, 0.5, 3], [5, 0.1, 1], size=(12, 3))
    groups = {
        "collinear": np.c_[samples[:, 0], 2 * samples[:, 0] + 1, samples[:, 2]],
        "constant": np.c_[samples[:, 0], np.full(12, 0.7), samples[:, 2]],
        "few": samples[:7],
        "sound": samples,
    }
    rows = [(key, *row) for key, matrix in groups.items() for row in matrix.tolist()]
    df = spark.createDataFrame(rows, ["key", "a", "b", "y"])
    *unfitted, fitted = collect_sorted_rows(
        fit_least_squares(df, ["key"], "y", {"a": "by_a", "b": "by_b"}, 8)
    )
    assert [row[2:] for row in unfitted] == [(None, None, None)] * 3
    design_matrix = np.c_[np.ones(12), samples[:, :2]]
    assert fitted[2:] == pytest.approx(np.linalg.lstsq(design_matrix, samples[:, 2])[0])


def test_fit_margins_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(7)
    matrix = rng.uniform(0.1, 1, (5, 4)) * ~np.eye(5, 4, dtype=bool)
    row_totals = rng.uniform(1, 9, 5)
    col_totals = rng.uniform(1, 9, 4)
    indices = [(i, j) for i, j in itertools.product(range(5), range(4)) if matrix[i, j]]
    cells_df = spark.createDataFrame(
        [
            (i, j, *map(float, (matrix[i, j], row_totals[i], col_totals[j])))
            for i, j in indices
        ],
        ["i", "j", "value", "sent", "received"],
    )
    for _ in range(3):
        matrix *= (row_totals / matrix.sum(axis=1))[:, None]
        matrix *= col_totals / matrix.sum(axis=0)
    fitted_df = fit_margins(
        cells_df, "value", Margin(["i"], "sent"), Margin(["j"], "received"), 3
    )
    assert [row[2] for row in collect_sorted_rows(fitted_df)] == pytest.approx(
        [matrix[index] for index in indices]
    )

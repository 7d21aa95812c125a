"""Tests for exact statistics, outliers, scaling and binning against NumPy and hand-computed values."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbstone.operators import outliers, scaling
from kerbstone.operators.statistics import (
    FittedStatistics,
    summarize_histogram,
    histogram,
    percentiles,
)
from tests.comparing import rows
from tests.made_up import INFINITY, NAN, frame


def collect_column(df, column="x"):
    return [value for (value,) in rows(df.select(column))]


def make_grouped_df(spark, groups, value_type):
    values = [(key, value) for key, group in enumerate(groups) for value in group]
    return frame(spark, f"key INT, x {value_type}", *values)


def test_summary_statistics_match_numpy(spark, any_size):
    rng = random.Random(0)
    groups = [
        [round(rng.gauss(5e5, 9), 1) for _ in range(size)] for size in (2, 3, 11, 900)
    ]
    df = make_grouped_df(
        spark, [[*group, NAN, INFINITY, None] for group in groups], "DOUBLE"
    )
    summaries = rows(
        summarize_histogram(
            histogram(df, ["x"], ["key"]), percentiles(10, 50, 75), ["key"]
        )
    )
    for group, (_, _, *stats) in zip(groups, summaries, strict=True):
        moments = [len(group), np.mean(group), np.std(group, ddof=1)]
        quantiles = np.percentile(group, [0, 10, 50, 75, 100])
        assert stats == pytest.approx([*moments, *quantiles], rel=1e-9)


def test_stddev_is_null_for_single_value_and_zero_for_constant_values(spark):
    df = make_grouped_df(spark, [[0.1], [0.1] * 3], "DOUBLE")
    summary_df = summarize_histogram(histogram(df, ["x"], ["key"]), {}, ["key"])
    assert rows(summary_df.select("key", "mean", "deviation")) == [
        (0, 0.1, None),
        (1, 0.1, 0.0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = frame(spark, "x INT", 1, 2, 3, 10, None).withColumn("id", F.col("x"))
    assert rows(outliers.find_iqr_outliers(df, ["id"], ["x"])) == [
        (10, "x", 10, "high", 9.25)
    ]
    assert rows(outliers.find_iqr_outliers(df, ["id"], ["x"], ranges=1.75)) == []


def apply_outlier_treatment(spark, treatment, *values):
    df = frame(spark, "x INT", *values)
    return collect_column(
        treatment(
            df,
            "x",
            FittedStatistics.fit(df, ["x"], outliers.OUTLIER_TREATMENT_QUANTILES),
        )
    )


def test_only_upper_tail_sigma_outliers_are_replaced(spark):
    assert (
        apply_outlier_treatment(spark, outliers.replace_sigma_outliers, *[1] * 20, 100)
        == [1.0] * 21
    )
    assert apply_outlier_treatment(
        spark, outliers.replace_sigma_outliers, 1, *[100] * 20
    ) == [1.0, *[100.0] * 20]


def test_winsorize_preserves_nulls(spark):
    winsorized = apply_outlier_treatment(spark, outliers.winsorize, None, 1, 2, 3, 10)
    assert winsorized == pytest.approx([None, 1.3, 2, 3, 7.9])


def brute_force_clip(values):
    inliers, iterations = values, 0
    while len(inliers) > 1:
        cutoff = statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        if max(inliers) <= cutoff:
            return (
                iterations,
                len(inliers),
                len(values) - len(inliers),
                statistics.mean(inliers),
                cutoff,
            )
        inliers, iterations = [
            value for value in inliers if value <= cutoff
        ], iterations + 1
    return iterations, 1, 0, inliers[0], None


def test_iterative_sigma_clip_matches_brute_force(spark, any_size):
    at_cutoff = [0] * 9 + [1, 10]
    near_int_max = [2**31 - 9] * 30 + [2**31 - 8, 2**31 - 1]
    masked_outliers = [-1, 1, 2] * 20 + [10**n for n in range(5)]
    groups = [[5], [2] * 7, at_cutoff, near_int_max, masked_outliers]
    summaries = rows(
        outliers.iterative_sigma_clip(
            make_grouped_df(spark, groups, "INT"), "x", ["key"]
        )
    )
    for group, (_, *stats) in zip(groups, summaries, strict=True):
        for actual, expected in zip(stats, brute_force_clip(group), strict=True):
            assert actual == expected or actual == pytest.approx(expected, rel=1e-12)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=2, unique=True))
def test_minmax_scale_preserves_order_and_spans_zero_to_one(spark, numbers):
    df = frame(spark, "raw INT, x INT", *zip(numbers, numbers))
    scaled = [value for _, value in rows(scaling.minmax_scale(df, ["x"]))]
    assert scaled == sorted(set(scaled))
    assert (scaled[0], scaled[-1]) == (0, 1)


def test_constant_column_scales_to_zero(spark):
    assert collect_column(
        scaling.minmax_scale(frame(spark, "x INT", 5, 5, None), ["x"])
    ) == [None, 0, 0]


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    # In floating point 0.7 * 90 is just below 63, which would put 63 into the bin above.
    df = frame(spark, "x INT", None, *range(91))
    binned_df = scaling.with_quantile_bin(
        df, "x", scaling.fit_bin_edges(df, "x", 10), "bin"
    )
    expected_bins = [max(x - 1, 0) // 9 for x in range(91)]
    assert rows(binned_df) == [
        (None,) * 4,
        *((x, b, 9 * b, 9 * b + 9) for x, b in enumerate(expected_bins)),
    ]


def test_duplicate_bin_edges_raise(spark):
    edges = scaling.fit_bin_edges(frame(spark, "x INT", 1, 1, 1, 2), "x", 2)
    with pytest.raises(scaling.DuplicateBinEdgesError, match="edges are equal"):
        scaling.validate_distinct_edges(edges, "bin")

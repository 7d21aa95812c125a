"""Tests that approximate aggregates match exact results within their error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from kerbstone.plans import estimates
from kerbstone.plans.shared_sql import ACCIDENT_DATE_SQL
from kerbstone.sources.tables import table_path
from tests.comparing import rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def accidents(data_dir):
    return pd.read_parquet(table_path(data_dir, "accidents"))


def assert_rank_within_tolerance(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, accidents):
    actual = rows(estimates.approx_numeric_quantiles(spark, data_dir))
    assert len(actual) == 25
    for column, percentile, count, estimate in actual:
        values = accidents[column][np.isfinite(accidents[column])]
        assert count == len(values)
        assert_rank_within_tolerance(values, estimate, percentile / 100)


def test_approx_date_deciles_are_within_rank_tolerance(spark, data_dir):
    dates = (
        run_sql(f"SELECT {ACCIDENT_DATE_SQL} AS day FROM accidents", data_dir)
        .to_pandas()["day"]
        .dropna()
    )
    actual = rows(estimates.approx_date_deciles(spark, data_dir))
    assert [row[0] for row in actual] == list(range(1, 10))
    for decile, count, edge, cumulative_count in actual:
        assert (count, cumulative_count) == (len(dates), (dates <= edge).sum())
        assert_rank_within_tolerance(dates, edge, decile / 10)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, accidents):
    actual = rows(estimates.approx_distinct_by_force(spark, data_dir))
    assert len(actual) == 4 * (accidents["police_force"].nunique() + 1)
    for level, force, column, non_null_count, estimate in actual:
        values = accidents[column][
            (accidents["police_force"] == force) | (level == "total")
        ]
        assert non_null_count == values.count()
        assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=0.5)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(
    spark, sample_dir, tmp_path
):
    df = spark.read.parquet(table_path(sample_dir, "accidents"))
    df.union(df).repartition(5).write.parquet(table_path(str(tmp_path), "accidents"))
    original, with_duplicates = (
        rows(estimates.approx_distinct_by_force(spark, input_dir).drop("non_null"))
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert with_duplicates == original


def test_approx_frequent_areas_match_exact_counts(spark, data_dir, accidents):
    areas = accidents["lsoa_of_accident_location"].dropna()
    counts = Counter(area for area in areas if area != "-1" and "missing" not in area)
    valid_count = counts.total()
    expected = sorted(item for item in counts.items() if 1000 * item[1] >= valid_count)
    assert rows(estimates.approx_frequent_areas(spark, data_dir)) == expected

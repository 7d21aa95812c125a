"""Tests that every job with a reference SQL query matches it and uses a scalable physical plan."""

from __future__ import annotations

import re
import threading
from functools import partial

import pytest

from kerbstone.jobs import get_all_jobs
from kerbstone.operators.scaling import DuplicateBinEdgesError
from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    event_log,
    get_physical_plan,
    get_job_sql,
)

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    modules = {
        job.__module__ for name, job in JOBS.items() if name not in JOBS_WITH_SQL
    }
    assert all("learning" in module or "estimates" in module for module in modules)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name != "date_deciles"]
)
def test_matches_sql_on_edge_cases_with_scalable_plan(spark, odd_dir, tmp_path, name):
    with event_log(spark, tmp_path) as log:
        assert_matches_sql(JOBS[name](spark, odd_dir), JOBS[name], odd_dir)
    plan_nodes = set(re.findall(r'"nodeName":"(\w+)', "".join(log)))
    assert "Scan" in plan_nodes
    assert not plan_nodes & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


def test_date_deciles_raise_on_duplicate_edges_from_skewed_dates(spark, odd_dir):
    with pytest.raises(DuplicateBinEdgesError, match="date decile edges are equal"):
        JOBS["date_deciles"](spark, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "accident_hotspots",
        "date_deciles",
        "suggest_district_aliases",
    ],
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fill_group_modes",
        "iqr_fences_by_district",
        "label_drift_by_year",
        "refresh_district_totals",
        "stream_outlier_alerts",
        "validate_accidents",
    ],
)
def test_matches_sql_with_large_table_plans(spark, odd_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), JOBS[name], odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "append_prepared_reports",
        "force_district_rollup",
        "numeric_summary",
        "profile_columns",
        "stream_dashboard_totals",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = made_up.write_tables(tmp_path)
    assert_matches_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)


@pytest.mark.parametrize("name", ["accident_hotspots"])
def test_matches_sql_despite_executor_shuffle_output_loss(
    spark, sample_dir, as_if_large, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    drop_shuffle_output = partial(
        spark_env.mapOutputTracker().removeOutputsOnExecutor, spark_env.executorId()
    )
    # Spark allows four attempts per stage, so the job must recover from three shuffle output losses.
    timers = [
        threading.Timer(seconds, drop_shuffle_output) for seconds in (0.7, 1.4, 2.1)
    ]
    for timer in timers:
        timer.start()
    try:
        assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)
    finally:
        for timer in timers:
            timer.join()


@pytest.mark.parametrize(
    "name", ["decode_labels", "join_population_exact", "treat_outliers"]
)
def test_applying_fitted_values_does_not_shuffle(spark, odd_dir, name):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        JOBS[name](spark, odd_dir)
    )

"""Tests that tables with few output partitions are written without a sort."""

from __future__ import annotations

from kerbstone.sources.tables import (
    UNSORTED_WRITE_SETTINGS,
    store,
    write_with_quarantine,
)
from kerbstone.workspace import preferred_settings
from tests.comparing import event_log, get_metric_accumulator_ids, rows

(SETTING,) = UNSORTED_WRITE_SETTINGS


def test_write_with_quarantine_avoids_sort(spark, folder, tmp_path):
    df = spark.range(100).selectExpr("id", "if(id % 10 = 0, 'round', NULL) AS reason")
    with event_log(spark, tmp_path) as log:
        result = write_with_quarantine(df, folder)
    assert not get_metric_accumulator_ids(log, "Sort", "spill size")
    assert rows(result.accepted) == [(n,) for n in range(100) if n % 10]
    assert rows(result.quarantined) == [(n, "round") for n in range(0, 100, 10)]


def test_preserves_all_rows_when_partitions_exceed_open_file_limit(spark, folder):
    df = spark.range(200, numPartitions=1).selectExpr("id", "id % 40 AS part")
    assert rows(store(df, folder, ("part",))) == rows(df)


def test_preferred_settings_persist_across_overlapping_contexts_and_respect_user_config(
    spark, configure
):
    first_context, second_context = (
        preferred_settings(spark, {SETTING: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SETTING) == "5"
    assert spark.conf.get(SETTING, None) is None
    configure(SETTING, "2")
    with preferred_settings(spark, {SETTING: "5"}):
        assert spark.conf.get(SETTING) == "2"
    assert spark.conf.get(SETTING) == "2"

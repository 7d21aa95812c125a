"""Tests that CSV exports are partitioned by year without a sort."""

from __future__ import annotations

from kerbstone.sources.csv_files import read_csv, write_csv_partitions_if_absent
from tests.comparing import event_log, get_metric_accumulator_ids, rows


def test_export_partitioned_by_year_avoids_sort(spark, folder, tmp_path):
    df = spark.range(100).selectExpr("id", "2000 + id % 3 AS year")
    years = [2000, 2001, 2002]
    with event_log(spark, tmp_path) as log:
        assert write_csv_partitions_if_absent(df, folder, "year", years) == years
    assert not get_metric_accumulator_ids(log, "Sort", "spill size")
    assert rows(read_csv(folder, df.schema)) == rows(df)

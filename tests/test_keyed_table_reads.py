"""Tests that the shuffle size of a keyed table read scales with the size of its changes."""

from __future__ import annotations

from kerbstone.sources.keyed_table import KeyedTable
from tests.comparing import event_log, rows, count_shuffled_bytes


def test_unchanged_rows_are_not_shuffled(spark, folder, tmp_path, as_if_large):
    base_df = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS text")
    changes_df = spark.range(19_990, 20_010).selectExpr("id", "'new' AS text")
    table = KeyedTable(folder, ["id"], base_df.schema)
    table.update(base_df)
    table.update(changes_df)
    with event_log(spark, tmp_path) as log:
        actual = rows(table.read())
    assert actual == rows(base_df)[:19_990] + rows(changes_df)
    assert count_shuffled_bytes(log) < 20_000 * 128 / 4

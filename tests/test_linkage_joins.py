"""Tests that record linkage does not collect records or their blocks to the driver."""

from __future__ import annotations

from pyspark.sql import functions as F
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.side_tables import (
    BROADCAST_BYTES_SETTING,
    materialize_side_table,
)
from kerbstone.sources.tables import read_table
from tests.comparing import event_log, get_max_broadcast_rows, rows
from tests.made_up import record, write_tables


def test_subtotals_are_broadcast_only_for_groups_spanning_partitions(
    spark, tmp_path, configure
):
    configure(BROADCAST_BYTES_SETTING, "50000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = materialize_side_table(
        spark.range(5000).selectExpr("id", "least(id div 3, 1000) AS block")
    )
    with event_log(spark, tmp_path) as log:
        totals_df = with_running_totals(table, ["block"], ["id"], {"n": F.lit(1)})
        actual = rows(totals_df.select("id", "n_so_far", "n_total"))
    assert actual == [
        (n, n % 3 + 1, 3) if n < 3000 else (n, n - 2999, 2000) for n in range(5000)
    ]
    assert get_max_broadcast_rows(log) <= 16

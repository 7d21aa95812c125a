"""Tests that deduplication shuffles only candidate duplicate rows."""

from __future__ import annotations

import pytest

from kerbstone.operators.duplicates import keep_first, keep_last
from kerbstone.operators.key_filter import FILTER_BYTES_SETTING
from tests.comparing import event_log, rows, count_shuffled_bytes
from tests.made_up import frame


@pytest.mark.parametrize(("keep", "first_id"), [(keep_first, 0), (keep_last, 10)])
def test_unique_rows_are_not_shuffled(spark, tmp_path, keep, first_id):
    df = spark.range(20_000).selectExpr("id", "sha2(string(id % 19990), 512) AS text")
    with event_log(spark, tmp_path) as log:
        deduplicated = rows(keep(df, ["text"], ["id"]))
    assert [row[0] for row in deduplicated] == list(range(first_id, first_id + 19_990))
    assert count_shuffled_bytes(log) < 20_000 * 128 / 4


@pytest.mark.parametrize("filter_bytes", ["0", "1024"])
def test_deduplication_compares_values_not_hashes(spark, configure, filter_bytes):
    configure(FILTER_BYTES_SETTING, filter_bytes)
    # Hashing skips nulls, so the keys of the first two rows collide.
    input_rows = [
        (1, None, 1.0),
        (2, 1.0, None),
        (3, -0.0, 2.0),
        (4, 0.0, 2.0),
        (5, -0.0, 3.0),
    ]
    df = frame(spark, "id INT, a DOUBLE, b DOUBLE", *input_rows, input_rows[0])
    expected = [(1, None, 1.0), (2, 1.0, None), (3, 0.0, 2.0), (5, 0.0, 3.0)]
    assert repr(rows(keep_first(df, ["a", "b"], ["id"]))) == repr(expected)

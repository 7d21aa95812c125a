"""Synthetic records with long random keys, so that shuffling them is visible in shuffle byte metrics."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.places import NameAliases
from kerbstone.sources.tables import read_table
from tests.made_up import record, write_tables

RECORD_COUNT = 400
KEY_BYTES = 10_000


def make_large_records(
    spark: SparkSession, folder: Path
) -> tuple[DataFrame, NameAliases]:
    """Create ``RECORD_COUNT`` distinct records over two years, plus a duplicate of the first.

    Records are numbered from 0.
    """
    records = [
        record(
            source_ref=n,
            accident_index=random.Random(n).randbytes(KEY_BYTES // 2).hex(),
            accident_year=2000 + n % 2,
            accident_date=str(date(2000, 1, 1) + timedelta(days=n % RECORD_COUNT)),
        )
        for n in range(RECORD_COUNT + 1)
    ]
    data_dir = write_tables(folder, accidents=records)
    return read_table(spark, data_dir, "accidents"), NameAliases.read(spark, data_dir)

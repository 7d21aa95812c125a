"""A Parquet table that supports overwriting individual partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import read_stored_table, store


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by an integer column."""

    folder: Folder
    column: str
    schema: StructType

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Existing files are kept until the new ones are fully written.
        """
        self.folder.create()
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).parquet(self.folder.path)

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, which may be empty."""
        in_partition = F.col(self.column).eqNullSafe(value)
        total, matching = df.agg(F.count("*"), F.count_if(in_partition)).first()
        if matching < total:
            raise ValueError(
                f"{total - matching} rows do not have {self.column} = {value}"
            )
        if total:
            self.replace_partitions(df)
        else:
            store(df.drop(self.column).limit(0), self.folder / f"{self.column}={value}")

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column benefit from partition pruning."""
        return read_stored_table(self.folder, self.schema).select(*self.schema.names)

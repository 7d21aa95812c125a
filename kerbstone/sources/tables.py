"""Read and write Parquet tables: inputs, persisted results, and tables with quarantined rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.schema import enforce_schema
from kerbstone.sources.folders import Folder
from kerbstone.workspace import checkpoint, preferred_settings

REASON = "reason"
STATUS = "status"

# By default, each task sorts (and spills) all of its rows by output partition before writing. With
# concurrent writers, it sorts only the rows that remain once 32 partition files are open.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_others: bool = False
) -> DataFrame:
    """Read an input table and validate its schema. ``keep_others`` retains undeclared columns."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), name, keep_others
    )


def ensure_parallelism(df: DataFrame, key: str, materialize: bool = False) -> DataFrame:
    """Repartition ``df`` by ``key`` across all cores if it has too few partitions for heavy work.

    Set ``materialize`` when the result is reused, to checkpoint it so the shuffle runs only once.
    A DataFrame with enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    repartitioned_df = df.repartition(cores, key)
    return checkpoint(repartitioned_df) if materialize else repartitioned_df


def read_stored_table(
    folder: Folder, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. With an explicit schema, this works even if it has no data files."""
    reader = folder.spark.read
    return (reader if schema is None else reader.schema(schema)).parquet(folder.path)


def files_signature(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return a hash that changes when any file under ``paths`` is added, removed or modified."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return (
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        or 0
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def store(
    df: DataFrame, folder: Folder, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return it read back from storage."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with preferred_settings(
        df.sparkSession, UNSORTED_WRITE_SETTINGS if partition_by else {}
    ):
        writer.partitionBy(*partition_by).parquet(folder.path)
    return read_stored_table(folder, df.schema)


def load_or_compute(
    compute: Callable[[], DataFrame], folder: Folder, force: bool = False
) -> DataFrame:
    """Read a table, first computing and storing it if missing, incomplete or ``force`` is set."""
    if force or not folder.has("_SUCCESS"):
        return store(compute(), folder)
    return read_stored_table(folder)


@dataclass(frozen=True)
class ValidatedTable:
    """A stored table partitioned into ``status=accepted`` and ``status=quarantined``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.col(STATUS) == "accepted").drop(STATUS, REASON)

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where(F.col(STATUS) == "quarantined").drop(STATUS)


def with_validation_status(df: DataFrame) -> DataFrame:
    """Mark rows with a non-null ``reason`` as quarantined and all others as accepted."""
    status = F.when(F.col(REASON).isNull(), "accepted").otherwise("quarantined")
    return df.withColumn(STATUS, status)


def write_with_quarantine(df: DataFrame, folder: Folder) -> ValidatedTable:
    """Write accepted and quarantined rows to separate partitions in a single pass over ``df``."""
    return ValidatedTable(
        store(with_validation_status(df), folder, partition_by=(STATUS,))
    )

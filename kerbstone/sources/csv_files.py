"""Read and write well-formed CSV: exports that round-trip exactly, and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.functions.columns import as_column
from kerbstone.operators.cleaning import nan_to_null
from kerbstone.operators.side_tables import SideTable
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import UNSORTED_WRITE_SETTINGS
from kerbstone.sources.write_once import write_once
from kerbstone.workspace import preferred_settings

# RFC 4180 quoting. By default Spark treats backslashes and NUL characters as escape characters.
QUOTING = {"encoding": "UTF-8", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Dialect for our own exports. By default Spark also trims values and normalizes their line breaks.
DIALECT = QUOTING | {
    "header": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file is read by a single task. Cap the file size.
ROWS_PER_FILE = 1_000_000

# Labels are highly repetitive, so the fastest compression level gives most of the size reduction.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}

# A write-once export stores its schema here, since a later request may use a different schema.
_SCHEMA_FILE = "_schema.json"


def write_csv(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV files with headers, overwriting any previous export.

    Null, NaN and empty strings are all written as empty fields. ``compression`` is a Spark codec
    name, such as ``gzip``, which ``read_csv`` detects from the file extension.
    """
    writer = nan_to_null(df).write.mode("overwrite").partitionBy(*partition_by)
    writer.options(
        **DIALECT, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with preferred_settings(
        df.sparkSession, UNSORTED_WRITE_SETTINGS if partition_by else {}
    ):
        writer.options(**_FAST_GZIP).csv(folder.path, compression=compression)


def write_csv_if_absent(df: DataFrame, folder: Folder) -> bool:
    """Write the export and return True, or False if another run has written or is writing it."""

    def write_export(names: Sequence[str], staging_folder: Folder) -> None:
        write_csv(df, staging_folder / names[0])
        (staging_folder / names[0]).add_json(_SCHEMA_FILE, df.schema.jsonValue())

    return bool(write_once(folder.parent, [folder.name], write_export))


def write_csv_partitions_if_absent(
    df: DataFrame, folder: Folder, column: str, values: Sequence[int]
) -> list[int]:
    """Write each ``<column>=<value>`` partition unless another run has written or is writing it.

    All partitions claimed by this run are written in a single scan. Returns their values.
    """
    values_by_partition = {f"{column}={value}": value for value in values}

    def write_partitions(names: Sequence[str], staging_folder: Folder) -> None:
        filtered_df = df.where(
            as_column(column).isin([values_by_partition[name] for name in names])
        )
        write_csv(filtered_df, staging_folder, [column])

    folder.create()
    return [
        values_by_partition[name]
        for name in write_once(folder, list(values_by_partition), write_partitions)
    ]


def read_export_schema(folder: Folder) -> StructType:
    """Read the schema of an export written by ``write_csv_if_absent``."""
    return StructType.fromJson(folder.read_json(_SCHEMA_FILE))


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a ``write_csv`` export, failing fast on any value that does not match the schema."""
    reader = folder.spark.read.schema(schema).options(
        **DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder.path)


def write_lookups(lookup: SideTable, folder: Folder, scope: Sequence[str] = ()) -> None:
    """Write one lookup CSV per column: codes under an empty header, labels under the column name.

    The output is partitioned as ``column_name=<column>``. Headers differ between partitions, so
    they are written as leading data rows, which takes one Spark job instead of one per column.
    """
    num_files = 1 + lookup.row_count // ROWS_PER_FILE
    partition_columns = ["column_name", *scope]
    is_first_row = (
        F.row_number().over(
            Window.partitionBy(*partition_columns, "_file").orderBy("code")
        )
        == 1
    )
    output_df = (
        lookup.frame.withColumn("_file", F.pmod(F.hash("code"), num_files))
        .repartitionById(num_files, "_file")
        .withColumn("_first", is_first_row)
        .selectExpr(
            *partition_columns,
            "_first",
            "stack(2, NULL, column_name, code, label) AS (code, label)",
        )
        .where("_first OR code IS NOT NULL")
        .drop("_first")
        .sortWithinPartitions(*partition_columns, "code")
    )
    writer = output_df.write.mode("overwrite").partitionBy(*partition_columns)
    writer.options(**DIALECT, partitionOverwriteMode="static").csv(
        folder.path, header=False
    )


def read_lookups(folder: Folder) -> DataFrame:
    """Read the output of ``write_lookups`` as a single ``(column_name, code, label)`` table."""
    lookup_df = read_csv(folder, "code BIGINT, label STRING, column_name STRING")
    return lookup_df.select("column_name", "code", "label")

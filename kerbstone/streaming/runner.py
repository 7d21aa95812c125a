"""Sources, sinks and triggers shared by the streaming jobs.

Jobs process their input in micro-batches of bounded size. Offsets and state are checkpointed to
``progress`` in the job's output folder, so a restart on the same folder resumes where the previous
run stopped, whether it exited cleanly or failed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from kerbstone.schema import TABLE_SCHEMAS
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import (
    STATUS,
    ValidatedTable,
    read_stored_table,
    table_path,
    with_validation_status,
)
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import changed_settings, ship_library

BATCH_BYTES_SETTING = "spark.kerbstone.stream.batchBytes"
INTERVAL_SETTING = "spark.kerbstone.stream.interval"

# By default, a micro-batch reads about one full input split per core.
_BATCH_BYTES_PER_CORE = 128 << 20

# By default, Spark skips new files that are over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"

# State grows with the number of messages or accidents, so keep it on disk in RocksDB unless the
# session configures another state store.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keys are hashed into one group per _BYTES_PER_GROUP of the micro-batch size limit. A single file
# can exceed that limit, so there is also a minimum number of groups per shuffle partition.
_BYTES_PER_GROUP = 16 << 20
_MIN_GROUPS_PER_PARTITION = 8

# Task-local property holding the micro-batch ID. A batch replayed after a restart keeps its ID.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def _get_batch_bytes(spark: SparkSession) -> int:
    default = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or default)


def create_file_stream_reader(
    spark: SparkSession, at_most_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with size-limited micro-batches of at least one file each."""
    batch_bytes = _get_batch_bytes(spark)
    return spark.readStream.options(
        maxBytesPerTrigger=min(batch_bytes, at_most_bytes or batch_bytes),
        maxFileAge=_UNLIMITED_FILE_AGE,
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accident messages from new files in the table, using its declared schema."""
    # File streams require a directory or a glob. The braces make this a glob, so the table can also
    # be a single file.
    path_glob = table_path(data_dir, "{accident_updates}")
    return (
        create_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["accident_updates"])
        .parquet(path_glob)
    )


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] = ("update_id",)
) -> DataFrame:
    """Deduplicate a stream by key, without a watermark because duplicates can be arbitrarily late.

    Streaming deduplication has no partial aggregation, so it would shuffle every duplicate of a
    message to the same task. A stateless map-side pass reduces the duplicates first.
    """
    return _deduplicate_locally(stream, key_columns, key_columns).dropDuplicates(
        list(key_columns)
    )


def get_latest_per_batch(
    stream: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in each micro-batch, by ``order_by``, with its ``batch_id``.

    This operation is stateless.
    """

    def keep_last(table: pa.Table) -> pa.Table:
        last_rows = _get_last_row_per_key(
            table.drop_columns("_group"), key_columns, order_by
        )
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        return last_rows.append_column(
            "batch_id", [np.full(len(last_rows), batch_id, np.int64)]
        )

    spark = stream.sparkSession
    min_groups = _MIN_GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_groups = max(min_groups, _get_batch_bytes(spark) // _BYTES_PER_GROUP)
    bucketed = _deduplicate_locally(stream, key_columns, order_by).withColumn(
        "_group", F.pmod(F.xxhash64(*key_columns), num_groups)
    )
    schema = f"{stream.schema.toDDL()}, batch_id BIGINT"
    return bucketed.groupBy("_group").applyInArrow(keep_last, schema)


def _deduplicate_locally(
    stream: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key within each Arrow record batch (a few thousand rows)."""

    def keep_last(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield from _get_last_row_per_key(
                pa.table(record_batch), key_columns, order_by
            ).to_batches()

    ship_library(stream.sparkSession)
    return stream.mapInArrow(keep_last, stream.schema)


def _get_last_row_per_key(
    table: pa.Table, key_columns: Sequence[str], order_by: Sequence[str]
) -> pa.Table:
    indexed = table.select(sorted({*key_columns, *order_by})).append_column(
        "_row", [np.arange(len(table))]
    )
    sorted_rows = indexed.sort_by([(name, "ascending") for name in order_by])
    last_indices = sorted_rows.group_by(key_columns, use_threads=False).aggregate(
        [("_row", "last")]
    )
    return table.take(last_indices["_row_last"])


def run(writer: DataStreamWriter, folder: Folder) -> None:
    """Run a query on all available data, or until stopped if a trigger interval is configured."""
    conf = folder.spark.conf
    interval = conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        name: v
        for name, v in _STATE_STORE_DEFAULTS.items()
        if conf.get(name, None) is None
    }
    with changed_settings(folder.spark, defaults):
        query = writer.trigger(**trigger).start(
            checkpointLocation=(folder / "progress").path
        )
    query.awaitTermination()


def append_to_table(
    stream: DataFrame, folder: Folder, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Append a stream to a Parquet table exactly once and return the full table."""
    table_folder = folder / name
    writer = stream.writeStream.format("parquet").option("path", table_folder.path)
    run(writer.partitionBy(*partition_by), folder)
    return read_stored_table(table_folder, stream.schema)


def append_with_quarantine(
    stream: DataFrame, folder: Folder, name: str
) -> ValidatedTable:
    """Append a stream like ``append_to_table``, quarantining rows with a non-null ``reason``."""
    return ValidatedTable(
        append_to_table(with_validation_status(stream), folder, name, (STATUS,))
    )


def update_table(
    stream: DataFrame,
    folder: Folder,
    table_folder: Folder,
    apply_batch: Callable[..., object],
) -> None:
    """Call ``apply_batch(batch_df, batch_id=...)`` once per micro-batch.

    The callback must commit the batch ID to the table in ``table_folder``. If the query stops
    between the table commit and the stream's own commit, Spark replays the batch. The table update
    is then skipped, but the batch is still computed so that the streaming state advances.
    """

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        version = VersionedOutput(table_folder).latest()
        if version is not None and version.notes["batch_id"] == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, batch_id=batch_id)

    run(
        stream.writeStream.outputMode("update").foreachBatch(apply_idempotently), folder
    )

"""Utilities for storing intermediate results and running independent steps concurrently.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so data that
later steps depend on survives executor loss.
"""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbstone.session import DEFAULT_SETTINGS
from kerbstone.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small row groups, with a size check after every row, keep tables with multi-megabyte rows splittable.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Read one row group of a staged table per task. Encoded rows compress so well that a default-sized
# split holds millions of them, which take gigabytes of memory to group or sort.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": str(LARGE_ROW_OPTIONS["parquet.block.size"])
}

_MAX_CONCURRENT_STEPS = 16
_MAX_BUCKETS = 100_000

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()

_conf_override_counts: weakref.WeakKeyDictionary[SparkSession, Counter[str]] = (
    weakref.WeakKeyDictionary()
)
_conf_override_lock = threading.Lock()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in ``local`` mode, where tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        # In local mode, all tasks can access the SparkFiles root, and Spark deletes it on shutdown.
        path = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder on shared storage that is deleted when the Spark application ends."""
    folder = _generate_unique_folder(spark)
    folder.create_temporary()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a folder on shared storage that is deleted when the ``with`` block exits."""
    folder = _generate_unique_folder(spark)
    cleanup = folder.create_temporary()
    try:
        yield folder
    finally:
        cleanup()


def _generate_unique_folder(spark: SparkSession) -> Folder:
    return get_shared_folder(spark) / f"kerbstone-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, or a scratch folder for a trial run."""
    return Folder(spark, out_dir) if out_dir else create_scratch_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class StagedTable:
    """An intermediate table on shared storage. Call ``discard`` to delete it after use."""

    rows: DataFrame
    discard: Callable[[], None]


def stage(
    df: DataFrame, bucket_by: str | None = None, num_buckets: int = 1
) -> StagedTable:
    """Materialize a large table like ``checkpoint``, but as Parquet for compression and column pruning.

    A bucketed table can be grouped or joined on ``bucket_by`` without a shuffle, using
    ``num_buckets`` tasks.
    """
    spark = df.sparkSession
    folder = _generate_unique_folder(spark)
    cleanup = folder.create_temporary()
    path = (folder / "rows").qualified_path
    writer = df.write.format("parquet").options(**LARGE_ROW_OPTIONS, path=path)
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        if bucket_by is None:
            writer.save()
            return StagedTable(spark.read.schema(df.schema).parquet(path), cleanup)
        # Bucketing requires a catalog table. The plan keeps the bucket spec after it is dropped.
        table_name = folder.name.replace("-", "_")
        writer.bucketBy(min(num_buckets, _MAX_BUCKETS), bucket_by).saveAsTable(
            table_name
        )
    staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return StagedTable(staged_df, cleanup)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for settings the caller has not set, for the duration of a ``with`` block.

    Blocks may overlap across threads. Each setting is reference-counted and is unset when the last
    block using it exits.
    """
    with _conf_override_lock:
        ref_counts = _conf_override_counts.setdefault(spark, Counter())
        names = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in names:
            spark.conf.set(name, settings[name])
        ref_counts.update(names)
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_counts.subtract(names)
            for name in names:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def use_wide_row_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the ``build_session`` defaults within a block, even if the session was built elsewhere."""
    return preferred_settings(spark, DEFAULT_SETTINGS)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless Spark already distributes it as an archive."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    folder = create_scratch_folder(spark)
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.add_bytes(zip_name, zip_buffer.getvalue())
    context.addPyFile((folder / zip_name).uri())
    _contexts_with_library.add(context)


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated method.

    Whole-stage codegen fuses a chain of projections and broadcast joins into one Java method. The
    JVM does not JIT-compile methods over 8,000 bytes, so they run three times slower. Passing wide
    rows through a generator keeps both halves under that limit. This blocks predicate pushdown and
    column pruning, so filter and select first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = _MAX_CONCURRENT_STEPS
) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

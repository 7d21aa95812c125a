"""Read and replace database tables over JDBC, safely across concurrent threads and applications.

Within an application, all operations on a database share one connection budget, and DDL runs with
exclusive access. Transaction conflicts with other applications are retried.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kerbstone.functions.columns import as_column, make_unique_names, is_finite
from kerbstone.operators.cleaning import get_columns_by_type
from kerbstone.sources.connections import (
    ConnectionBudget,
    was_rolled_back,
    with_retries,
)
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import empty_table, read_stored_table, store
from kerbstone.workspace import (
    checkpoint,
    run_in_parallel,
    runs_in_one_process,
    temporary_folder,
)

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.kerbstone.jdbc."

_LOAD_ATTEMPTS = 3
_PARTS_PER_DELETE = 500
_DATABASE_DROPPED = "08006"

_connection_budgets: dict[str, ConnectionBudget] = {}


class LoadError(RuntimeError):
    """Raised when the loaded row counts do not match the source row counts."""


@dataclass(frozen=True)
class _StagedPartitions:
    """A DataFrame's partitions staged on shared storage, with the row count of each.

    Staging computes the DataFrame once on the whole cluster, rather than in the few tasks allowed
    to connect to the database, and guarantees that a retried partition contains the same rows.
    """

    folder: Folder
    template: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, folder: Folder) -> _StagedPartitions:
        (id_col,) = make_unique_names(["load_part"], df.columns)
        tagged_df = df.withColumn(id_col, F.spark_partition_id())
        counts = (
            store(tagged_df, folder, (id_col,))
            .groupBy(as_column(id_col))
            .count()
            .collect()
        )
        return cls(folder, empty_table(df.sparkSession, tagged_df.schema), dict(counts))

    @property
    def number_column(self) -> str:
        return self.template.columns[-1]

    def rows(self, partition_id: int) -> DataFrame:
        """Return one partition with its ID, coalesced so it loads in one task and transaction."""
        folder = self.folder / f"{self.number_column}={partition_id}"
        staged_df = read_stored_table(folder, self.template.schema[:-1])
        return staged_df.withColumn(self.number_column, F.lit(partition_id)).coalesce(1)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connections(self) -> int:
        """The maximum number of concurrent database tasks, set by the ``numPartitions`` option.

        Spark holds one additional idle connection for each writing task.
        """
        default = min(32, self.spark.sparkContext.defaultParallelism)
        return int(self.options.get("numPartitions", default))

    @property
    def budget(self) -> ConnectionBudget:
        """The application-wide connection budget for this URL. The first caller sets its size."""
        return _connection_budgets.setdefault(
            self.digest, ConnectionBudget(self.connections)
        )

    @property
    def digest(self) -> str:
        """A hash that identifies the database without exposing any password in its URL."""
        return hashlib.sha256(self.url.encode()).hexdigest()[:16]

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def check_connection(self) -> None:
        """Fail fast if the database is unreachable."""
        try:
            with self.budget.reserved(), self._connection():
                log.info("The database is reachable")
        except Py4JJavaError as error:
            raise ConnectionError("The database cannot be reached") from error

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Load the data into staging tables, then swap them all in within one transaction.

        Readers see the old tables until the swap, and a failed load leaves them untouched. Column
        names that exceed the database's limit are shortened by ``truncate_identifier``.

        DDL blocks all of the application's loads, so it runs in only two batches regardless of the
        number of tables: one to create the staging tables and one to swap them in.
        """
        self.check_connection()
        with self.budget.reserved(), self._connection() as connection:
            metadata = connection.getMetaData()
            max_table_bytes = metadata.getMaxTableNameLength()
            max_column_bytes = metadata.getMaxColumnNameLength()
        if too_long := [
            name
            for name in tables
            if truncate_identifier(name, max_table_bytes) != name
        ]:
            raise ValueError(
                f"The database allows table names of {max_table_bytes} bytes: {too_long}"
            )
        staging_names = {name: f"draft_{uuid.uuid4().hex}" for name in tables}
        dfs = {
            staging_names[name]: self._storable(df, max_column_bytes)
            for name, df in tables.items()
        }

        def swap_tables(connection: Any) -> None:
            # All applications lock tables in the same order, which avoids most deadlocks.
            for name in sorted(staging_names):
                self._drop_if_present(connection, name)
                _execute(connection, self._rename_sql(staging_names[name], name))

        def drop_staging_tables(connection: Any) -> None:
            for staging_name in staging_names.values():
                self._drop_if_present(connection, staging_name)

        try:
            self._load(dfs, swap_tables)
        except BaseException:
            self._change(drop_staging_tables)
            raise

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_on`` if given.

        The read is lazy, so the scan runs outside the connection budget. Use ``fetch`` when loads
        run concurrently.
        """
        reader = self._reader(_quote_identifier(table))
        if split_on:
            column = _quote_identifier(split_on)
            [(lower, upper)] = self._select(
                f"MIN({column}) AS lo, MAX({column}) AS hi", table
            )
            if lower is not None:
                reader.options(
                    partitionColumn=split_on, lowerBound=lower, upperBound=upper
                )
                reader.option("numPartitions", self.budget.size)
        with self.budget.reserved():
            return with_retries(reader.load)

    def fetch(
        self,
        table: str,
        split_on: str | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read eagerly within the connection budget and checkpoint the result of ``transform``."""
        df = transform(self.read(table, split_on))
        with self.budget.reserved(self.budget.size if split_on else 1):
            return with_retries(lambda: checkpoint(df))

    def _storable(self, df: DataFrame, max_column_bytes: int) -> DataFrame:
        if self._is_derby:
            # Derby does not support NaN or infinity.
            doubles = {
                name: as_column(name) for name in get_columns_by_type(df, DoubleType)
            }
            df = df.withColumns(
                {name: F.when(is_finite(v), v) for name, v in doubles.items()}
            )
        return df.toDF(
            *(truncate_identifier(column, max_column_bytes) for column in df.columns)
        )

    def _load(
        self, tables: Mapping[str, DataFrame], swap: Callable[[Any], None]
    ) -> None:
        """Create and populate the staging tables, then ``swap`` them in."""
        with temporary_folder(self.spark) as folder:
            tasks = (
                partial(_StagedPartitions.of, df, folder / table)
                for table, df in tables.items()
            )
            staged = dict(zip(tables, run_in_parallel(self.spark, *tasks)))
            with self.budget.alone():
                for table in tables:
                    with_retries(self._writer(staged[table].template, table).save)
            self._send_until_complete(staged, swap)

    def _send_until_complete(
        self, tables: Mapping[str, _StagedPartitions], swap: Callable[[Any], None]
    ) -> None:
        """Write all partitions, retrying only those that were not loaded exactly once.

        Spark retries a lost task, but the original attempt may have committed, or may still commit
        at any time. Row counts are therefore validated under a lock, in the swap transaction.
        """

        def swap_if_complete(connection: Any) -> list[tuple[str, int]]:
            invalid_partitions = [
                (table, partition_id)
                for table, parts in tables.items()
                for partition_id in _clear_invalid_partitions(connection, table, parts)
            ]
            if not invalid_partitions:
                for table, parts in tables.items():
                    id_col = _quote_identifier(parts.number_column)
                    _execute(
                        connection,
                        f"ALTER TABLE {_quote_identifier(table)} DROP COLUMN {id_col}",
                    )
                swap(connection)
            return invalid_partitions

        pending = [
            (table, part)
            for table, parts in tables.items()
            for part in sorted(parts.sizes)
        ]
        for _ in range(_LOAD_ATTEMPTS):
            tasks = (
                partial(self._send, tables[table], part, table)
                for table, part in pending
            )
            run_in_parallel(self.spark, *tasks, at_once=self.budget.size)
            pending = self._change(swap_if_complete)
            if not pending:
                return
            log.warning("%d parts did not arrive exactly once", len(pending))
        raise LoadError(f"{len(pending)} parts did not arrive with the rows sent")

    def _send(self, parts: _StagedPartitions, partition_id: int, table: str) -> None:
        """Write one partition. Rollbacks are ignored because the row count check detects them."""
        writer = self._writer(parts.rows(partition_id), table)
        try:
            with self.budget.reserved():
                writer.save()
        except Py4JJavaError as error:
            if not was_rolled_back(error):
                raise

    def _writer(self, rows: DataFrame, table: str) -> DataFrameWriter:
        options = {"batchsize": 10_000, **self.options}
        writer = rows.write.format("jdbc").mode("append")
        return writer.options(**options, url=self.url, dbtable=_quote_identifier(table))

    def _reader(self, source: str) -> DataFrameReader:
        options = {"fetchsize": 10_000, **self.options}
        return self.spark.read.format("jdbc").options(
            **options, url=self.url, dbtable=source
        )

    def _select(self, aggregates: str, table: str) -> list[tuple[Any, ...]]:
        reader = self._reader(
            f"(SELECT {aggregates} FROM {_quote_identifier(table)}) totals"
        )
        with self.budget.reserved():
            return with_retries(lambda: reader.load().collect())

    def _change[T](self, operation: Callable[[Any], T]) -> T:
        """Run ``operation`` in one transaction, with exclusive access within this application."""

        def run_transaction() -> T:
            with self.budget.alone(), self._connection() as connection:
                return operation(connection)

        return with_retries(run_transaction)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a single-transaction JDBC connection for statements that Spark has no API for."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _drop_if_present(self, connection: Any, table: str) -> None:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), table, None
        )
        with closing(result_set) as rs:
            # getTables treats the name as a LIKE pattern, in which "_" matches any character.
            exists = any(
                rs.getString("TABLE_NAME") == table for _ in iter(rs.next, False)
            )
        if exists:
            _execute(connection, f"DROP TABLE {_quote_identifier(table)}")

    def _rename_sql(self, old_name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {_quote_identifier(old_name)} TO {_quote_identifier(new_name)}"
        return f"ALTER TABLE {_quote_identifier(old_name)} RENAME TO {_quote_identifier(new_name)}"


def _clear_invalid_partitions(
    connection: Any, table: str, parts: _StagedPartitions
) -> list[int]:
    """Lock the table, delete the partitions whose row count is wrong, and return their IDs."""
    name = _quote_identifier(table)
    id_col = _quote_identifier(parts.number_column)
    _execute(connection, f"LOCK TABLE {name} IN EXCLUSIVE MODE")
    with closing(connection.createStatement()) as statement:
        rs = statement.executeQuery(
            f"SELECT {id_col}, COUNT(*) FROM {name} GROUP BY {id_col}"
        )
        counts = {rs.getInt(1): rs.getLong(2) for _ in iter(rs.next, False)}
    invalid_ids = [
        part for part, size in sorted(parts.sizes.items()) if counts.get(part) != size
    ]
    for batch in batched(map(str, invalid_ids), _PARTS_PER_DELETE):
        _execute(
            connection, f"DELETE FROM {name} WHERE {id_col} IN ({', '.join(batch)})"
        )
    return invalid_ids


def _execute(connection: Any, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def truncate_identifier(name: str, max_bytes: int) -> str:
    """Shorten a name longer than ``max_bytes`` to a prefix, ``~`` and a hash of the full name.

    A limit of 0 means unlimited. The result does not depend on other column names, so it
    identifies the same column in every load.
    """
    encoded = name.encode()
    if not 0 < max_bytes < len(encoded):
        return name
    suffix = "~" + hashlib.sha256(encoded).hexdigest()[:12]
    return encoded[: max_bytes - len(suffix)].decode(errors="ignore") + suffix


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def open_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield ``database`` if given, otherwise the one configured by ``spark.kerbstone.jdbc.*``.

    A local session with neither falls back to an in-memory database that is dropped on exit.
    """
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if database is not None:
        yield database
    elif "url" in options:
        yield Database(spark, options.pop("url"), options)
    elif runs_in_one_process(spark):
        with trial_database(spark) as in_memory_db:
            yield in_memory_db
    else:
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for a local session. No server is required."""
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.method") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    driver_manager = spark._jvm.java.sql.DriverManager
    url = f"jdbc:derby:memory:kerbstone_{uuid.uuid4().hex}"
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        # Inserts into one Derby table contend for its last page, so more tasks would not help.
        yield Database(spark, url, {"numPartitions": "4", "batchsize": "1000"})
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DATABASE_DROPPED:
                raise

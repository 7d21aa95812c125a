"""A merge-on-read table with one row per key, where upsert cost scales with the changed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.operators.duplicates import keep_last
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import empty_table, read_stored_table, store
from kerbstone.sources.versions import OutputVersion, VersionedOutput


@dataclass(frozen=True)
class KeyedTable:
    """A base snapshot plus delta layers, where the latest row for each key takes precedence.

    Each upsert commits a new version, so a failed one leaves the previous version readable.
    A layer is compacted with later layers only once their combined size is at least twice its own.
    Small upserts thus never rewrite a large table, and the layer count is logarithmic in its size.
    Versions listed in the latest commit's ``layers`` are still in use and must not be expired.
    """

    folder: Folder
    key: Sequence[str]
    schema: StructType

    @classmethod
    def open(cls, folder: Folder) -> KeyedTable:
        """Open an existing table, reading its key and schema from the current version."""
        version = VersionedOutput(folder).current()
        return cls(
            folder,
            version.notes["key"],
            read_stored_table(version.folder / "rows").schema,
        )

    def latest(self) -> OutputVersion | None:
        """Return the current version, or None before the first upsert."""
        return VersionedOutput(self.folder).latest()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layers = [self._layer(name) for name in self._layer_names()]
        return (
            self._overlay(layers)
            if layers
            else empty_table(self.folder.spark, self.schema)
        )

    @contextmanager
    def updating(self, changes: DataFrame, **notes: Any) -> Iterator[OutputVersion]:
        """Upsert rows with unique keys. Tables written in the block are part of the same commit."""
        names = self._layer_names()
        df = changes.select(*self.schema.names)
        sizes = [(self.folder / name / "rows").size() for name in names]
        compactable = (
            i for i, size in enumerate(sizes) if sum(sizes[i + 1 :]) >= 2 * size
        )
        compact_from = next(compactable, len(names))
        df = self._overlay([*map(self._layer, names[compact_from:]), df])
        with VersionedOutput(self.folder).publish(**notes) as version:
            version.notes.update(
                key=list(self.key), layers=[*names[:compact_from], version.name]
            )
            store(df, version.folder / "rows")
            yield version

    def update(self, changes: DataFrame, **notes: Any) -> OutputVersion:
        """Upsert rows and commit immediately, without writing other tables. See ``updating``."""
        with self.updating(changes, **notes) as version:
            return version

    def _layer_names(self) -> list[str]:
        version = self.latest()
        return version.notes["layers"] if version else []

    def _layer(self, name: str) -> DataFrame:
        return read_stored_table(self.folder / name / "rows", self.schema)

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        changed_df = deltas[0]
        if len(deltas) > 1:
            tagged_dfs = (
                layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(deltas)
            )
            changed_df = keep_last(
                reduce(DataFrame.union, tagged_dfs), self.key, ["_layer"]
            )
        changed_keys = reduce(
            DataFrame.union, (layer.select(*self.key) for layer in deltas)
        )
        unchanged_df = materialize_side_table(changed_keys).join_to(
            base_df, self.key, "anti"
        )
        return unchanged_df.select(*base_df.columns).union(
            changed_df.select(*base_df.columns)
        )

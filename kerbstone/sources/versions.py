"""Versioned outputs that publish multiple tables atomically.

Each write goes to a new subdirectory and becomes current once a small commit file references it,
so a failed job leaves the previous version current. Old versions are never deleted here because
readers may still be using them; cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from kerbstone.sources.folders import Folder


@dataclass(frozen=True)
class OutputVersion:
    """One version of an output: its table directory and commit metadata (``notes``)."""

    name: str
    folder: Folder
    notes: dict[str, Any]


@dataclass(frozen=True)
class VersionedOutput:
    """An output whose versions are tracked in a commit log."""

    root: Folder

    def latest(self) -> OutputVersion | None:
        """Return the current version, or None if nothing has been committed yet."""
        last_commit = self._commits.last_name()
        if last_commit is None:
            return None
        commit = self._commits.read_json(last_commit)
        return OutputVersion(
            commit["name"], self.root / commit["name"], commit["notes"]
        )

    def current(self) -> OutputVersion:
        """Return the current version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No finished output in {self.root.path}")
        return version

    @contextmanager
    def publish(
        self, after: OutputVersion | None = None, **notes: Any
    ) -> Iterator[OutputVersion]:
        """Yield an empty version to write to, and commit it if the block succeeds.

        Uses optimistic concurrency control: fails if another run commits during the block, or has
        committed since the version ``after``.
        """
        last_commit = self._commits.last_name()
        if after and self._commits.read_json(last_commit)["name"] != after.name:
            raise FileExistsError(f"{self.root.path} was changed by another run")
        version_number = (
            int(last_commit.removesuffix(".json")) + 1 if last_commit else 1
        )
        name = f"v{version_number}-{uuid.uuid4().hex[:8]}"
        yield OutputVersion(name, self.root / name, notes)
        self._commits.add_json(
            f"{version_number:012d}.json", {"name": name, "notes": notes}
        )

    def record(self, **notes: Any) -> None:
        """Commit metadata only. It depends on no earlier version, so conflicts are retried."""
        while True:
            with suppress(FileExistsError), self.publish(**notes):
                return

    def history(self, schema: str) -> DataFrame:
        """Return the metadata of all commits as a DataFrame. Requires at least one commit."""
        reader = self.root.spark.read.schema(f"notes STRUCT<{schema}>")
        return reader.json(f"{self._commits.path}/[0-9]*.json", multiLine=True).select(
            "notes.*"
        )

    @property
    def _commits(self) -> Folder:
        return self.root / "_commits"

"""Exactly-once writes across concurrent runs, coordinated only through the file system.

A run acquires a lease on an output by creating the next numbered file in ``_claims``, which only
one run can do. It renews the lease while it works, so a killed run's lease expires and another run
can take the next number. Each run writes to its own staging directory and commits with a rename
that fails if the target exists, so even a run that resumes with an expired lease cannot corrupt
the output.

Requires atomic rename, which local and mounted file systems and HDFS provide.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError

from kerbstone.sources.folders import Folder

log = logging.getLogger(__name__)

LEASE_SECONDS_SETTING = "spark.kerbstone.claimSeconds"
DEFAULT_LEASE_SECONDS = 600

SUCCESS_MARKER = "_SUCCESS"

_RENEWALS_PER_LEASE = 5


@dataclass(frozen=True)
class Lease:
    """A numbered lease on an output. All leases for that output are stored in ``folder``."""

    folder: Folder
    number: str

    @classmethod
    def take(cls, output: Folder, ttl_seconds: float) -> Lease | None:
        """Acquire a renewable lease for ``ttl_seconds``. Return None if another run holds one."""
        folder = output.parent / "_claims" / output.name
        last_number = folder.last_name()
        if last_number and cls(folder, last_number).is_in_force():
            return None
        lease = cls(folder, f"{int(last_number or 0) + 1:012d}")
        app_id = output.spark.sparkContext.applicationId
        try:
            folder.add_json(
                lease.number, {"application": app_id, "seconds": ttl_seconds}
            )
        except FileExistsError:
            return None
        return lease

    def is_in_force(self) -> bool:
        if self.folder.has(f"_{self.number}.released"):
            return False
        renewal = f"_{self.number}.renewed"
        renewed_at = self.folder.changed_at(
            renewal if self.folder.has(renewal) else self.number
        )
        return time.time() < renewed_at + self.folder.read_json(self.number)["seconds"]

    def is_superseded(self) -> bool:
        return self.folder.last_name() != self.number

    def renew(self) -> None:
        self.folder.touch(f"_{self.number}.renewed")

    def release(self) -> None:
        self.folder.touch(f"_{self.number}.released")


def has_success_marker(output: Folder) -> bool:
    """Return whether an output is complete. Partial output from a failed job has no marker."""
    return output.has(SUCCESS_MARKER)


def write_once(
    parent: Folder,
    names: Sequence[str],
    write_fn: Callable[[Sequence[str], Folder], None],
) -> list[str]:
    """Write the named outputs that are neither complete nor leased, and return those committed.

    ``write_fn`` receives the names leased by this run and a staging directory, in which it must
    create one subdirectory per name. If it fails, nothing is published and the leases are
    released, so the next call can retry immediately.
    """
    with _claims(
        parent, [name for name in names if not has_success_marker(parent / name)]
    ) as leases:
        # Another run may have finished between the first check and acquiring the lease.
        pending = [name for name in leases if not has_success_marker(parent / name)]
        if not pending:
            return []
        staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
        cleanup = staging_dir.create_temporary()
        try:
            write_fn(pending, staging_dir)
            return [
                name
                for name in pending
                if _commit_output(staging_dir, name, leases[name])
            ]
        finally:
            cleanup()


@contextmanager
def _claims(parent: Folder, names: Sequence[str]) -> Iterator[dict[str, Lease]]:
    """Acquire the available leases and renew them in the background until the block exits."""
    ttl_seconds = float(
        parent.spark.conf.get(LEASE_SECONDS_SETTING, str(DEFAULT_LEASE_SECONDS))
    )
    leases: dict[str, Lease] = {}
    stop_event = threading.Event()

    def renew_leases() -> None:
        while not stop_event.wait(ttl_seconds / _RENEWALS_PER_LEASE):
            for lease in list(leases.values()):
                try:
                    lease.renew()
                except Py4JJavaError:
                    log.warning("A claim in %s could not be renewed", lease.folder.path)

    heartbeat_thread = threading.Thread(target=renew_leases, daemon=True)
    heartbeat_thread.start()
    try:
        for name in names:
            if lease := Lease.take(parent / name, ttl_seconds):
                leases[name] = lease
        yield leases
    finally:
        stop_event.set()
        heartbeat_thread.join()
        for lease in leases.values():
            lease.release()


def _commit_output(staging_dir: Folder, name: str, lease: Lease) -> bool:
    parent = staging_dir.parent
    temp_name = f"_{uuid.uuid4().hex}"
    (staging_dir / name).touch(SUCCESS_MARKER)
    staging_dir.finish_draft(name, temp_name)
    if lease.is_superseded():
        log.warning(
            "The claim on %s lapsed, and another run took over", (parent / name).path
        )
        return False
    try:
        if parent.has(name) and not has_success_marker(parent / name):
            backup = f"_unfinished{temp_name}"
            log.warning(
                "%s was left unfinished, and is kept as %s",
                (parent / name).path,
                backup,
            )
            parent.finish_draft(name, backup)
        parent.finish_draft(f"{staging_dir.name}/{temp_name}", name)
    except FileExistsError:
        return False
    return True

"""Version files that track which folders make up each table snapshot."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from viewmart.files import HadoopDirectory

_VERSIONS_DIR = "_versions"


class BatchId(NamedTuple):
    """Identifies a batch. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class StagedChange(NamedTuple):
    """An uncommitted change: newly written folders and the folders they replace."""

    added: Sequence[str] = ()
    replaced: Sequence[str] = ()
    batch: BatchId | None = None


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the same folders or committed the same batch first."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its folders, oldest first, and the last committed batch per writer."""

    number: int = 0
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, table_dir: HadoopDirectory) -> "Version":
        """Load the latest version, or an empty version 0 if the table has no commits."""
        version_file = table_dir.last_match(f"{_VERSIONS_DIR}/*.json")
        return (
            cls(**json.loads(table_dir.read_text(version_file)))
            if version_file
            else cls()
        )

    @property
    def file(self) -> str:
        """The path of this version's file, relative to the table root."""
        return f"{_VERSIONS_DIR}/{self.number:012d}.json"

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether `batch` is already committed."""
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)

    def after(self, change: StagedChange) -> "Version":
        """Return the next version. Added folders take the position of the first replaced folder."""
        replaced = set(change.replaced)
        batch = change.batch
        if not replaced <= set(self.folders) or self.holds(batch):
            raise ConcurrentModificationError(
                "Another job changed the same part of the table meanwhile."
            )
        retained = [folder for folder in self.folders if folder not in replaced]
        insert_index = (
            self.folders.index(change.replaced[0]) if replaced else len(retained)
        )
        return Version(
            self.number + 1,
            [*retained[:insert_index], *change.added, *retained[insert_index:]],
            {**self.batches, batch.writer: batch.number} if batch else self.batches,
        )


def commit(table_dir: HadoopDirectory, change: StagedChange) -> Version:
    """Commit `change` as a new version and return the previous version.

    Uses optimistic concurrency: if another job commits first, retries on top of that job's version.
    """
    while True:
        current_version = Version.latest(table_dir)
        next_version = current_version.after(change)
        if table_dir.publish_text(next_version.file, json.dumps(asdict(next_version))):
            return current_version

"""Atomic commits to a folder on any file system, including object stores.

Each write goes to its own folder and is never moved. Its data becomes visible only when a small version file,
written last, references it. Committed data is never deleted, so readers of older versions are unaffected.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from tallyloom.sources.folders import Folder, TemporaryFolder

_VERSION_PREFIX = "version-"
_WRITE_PREFIX = "write="


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table or model. Version 0 means nothing has been committed yet."""

    number: int = 0
    # Data folders, and the files in them that have been logically deleted.
    parts: Sequence[str] = ()
    replaced_files: Sequence[str] = ()
    # Names of the committed batches, with the latest batch number for each numbered series.
    applied: dict[str, int] = field(default_factory=dict)
    # Table schema (column name to SQL type), followed by layout and read settings.
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    notes: Sequence[str] = ()
    key: Sequence[str] = ()
    view: str | None = None

    @property
    def shown(self) -> dict[str, str]:
        """The columns that are visible to readers and required in appends."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in self.notes
        }


class VersionLog:
    """A folder's log of numbered versions, where the highest is current. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.name = folder.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self.folder.last_name(f"{_VERSION_PREFIX}*") is not None

    def current(self) -> Version:
        name = self.folder.last_name(f"{_VERSION_PREFIX}*")
        return Version(**json.loads(self.folder.read_text(name))) if name else Version()

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new folder for uncommitted data. The folder is removed if the ``with`` block fails."""
        with TemporaryFolder(self.folder, _WRITE_PREFIX) as folder:
            yield folder
            folder.keep()

    def publish(self, version: Version) -> None:
        """Commit ``version`` as the next version, failing if another writer has committed since it was read."""
        next_version = replace(version, number=version.number + 1)
        self.folder.publish_text(
            f"{_VERSION_PREFIX}{next_version.number:010d}.json",
            json.dumps(asdict(next_version)),
        )

    def superseded(self) -> list[str]:
        """Return paths that new readers do not need: old versions, replaced data and orphaned writes."""
        current = self.current()
        in_use = {part.partition("/")[0] for part in current.parts}
        unused = [
            name
            for name in self.folder.names(f"{_WRITE_PREFIX}*")
            if name not in in_use
        ]
        names = [
            *self.folder.names(f"{_VERSION_PREFIX}*")[:-1],
            *unused,
            *current.replaced_files,
        ]
        return [f"{self.folder.path}/{name}" for name in names]


class StoredModel(VersionLog):
    """A versioned model persisted in Spark ML's native format."""

    def replace(self, model) -> str:
        """Save the model as the new current version and return the path to load it from."""
        version_number = self.current().number
        with self.draft() as folder:
            model.save(folder.path)
        self.publish(Version(version_number, parts=[folder.name]))
        return self.path()

    def path(self) -> str:
        (part,) = self.current().parts
        return f"{self.folder.path}/{part}"

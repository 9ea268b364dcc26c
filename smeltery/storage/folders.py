"""Folder utilities for any file system that Spark can access."""

from __future__ import annotations

import re
import time
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession


class PublishConflictError(RuntimeError):
    """Raised when a concurrent writer published after this writer read the data it is modifying."""


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, as the catalog would resolve a relative one against its own location.
        self.uri = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = object.__new__(Folder)
        child.uri, child._new_path, child._fs = (
            f"{self.uri}/{name}",
            self._new_path,
            self._fs,
        )
        return child

    @property
    def _path(self):
        return self._new_path(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def touch(self, name: str) -> Folder:
        """Create an empty file in the folder, creating the folder if needed."""
        self._fs.createNewFile((self / name)._path)
        return self

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. Fails if the file already exists."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        """Read a file written by :meth:`write_text`, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def data_size(self) -> tuple[int, int]:
        """Return the file count and total bytes, excluding the ``_*`` entries hidden from Spark."""
        hidden_paths = [
            entry.getPath() for entry in self._fs.globStatus((self / "_*")._path) or []
        ]
        total, *hidden_summaries = map(
            self._fs.getContentSummary, [self._path, *hidden_paths]
        )
        return (
            total.getFileCount()
            - sum(summary.getFileCount() for summary in hidden_summaries),
            total.getLength()
            - sum(summary.getLength() for summary in hidden_summaries),
        )

    def names(self) -> list[str]:
        """List the folder's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def move_to(self, target: Folder) -> None:
        """Rename the folder. If ``target`` exists, the folder is moved inside it."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class WorkFolder(Folder):
    """A uniquely named temporary folder that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> WorkFolder:
        """Create the folder and mark it for deletion when the application exits."""
        self._fs.deleteOnExit(self.make()._path)
        return self


class _OwnedVersionRegistry:
    """Tracks the versions written by this process. Only these are deleted, regardless of path."""

    def __init__(self):
        self._served: dict[str, Folder] = {}
        self._replaced: dict[Folder, float] = {}
        self._lock = Lock()

    def record(self, parent: Folder, version: Folder) -> None:
        with self._lock:
            # Threads may record versions in a different order than they published them.
            candidates = {
                v.uri: v for v in (self._served.get(parent.uri, version), version)
            }.values()
            *superseded, self._served[parent.uri] = sorted(
                candidates, key=lambda v: (len(v.uri), v.uri)
            )
            self._replaced.update(dict.fromkeys(superseded, time.monotonic()))

    def expire(self, root: Folder, retention: timedelta) -> None:
        """Delete the versions under ``root`` that were superseded at least ``retention`` ago."""
        with self._lock:
            cutoff = time.monotonic() - retention.total_seconds()
            for version, replaced_at in list(self._replaced.items()):
                if replaced_at <= cutoff and version.uri.startswith(f"{root.uri}/"):
                    version._fs.delete(version._path, True)
                    del self._replaced[version]


OWNED_VERSIONS = _OwnedVersionRegistry()


class VersionedFolder:
    """A folder whose subfolders ``v000001``, ``v000002``, ... are successive dataset snapshots.

    Each version is immutable and published with a single rename, so readers never see partial
    data. This requires a file system with atomic folder renames.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def at(self, version: int) -> Folder:
        return self._folder / f"v{version:06d}"

    def versions(self) -> list[int]:
        names = self._folder.names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def latest(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max(self.versions(), default=0)

    def superseded(self) -> list[str]:
        """Return the URIs of all published versions except the latest."""
        return [self.at(version).uri for version in self.versions()[:-1] if version]

    def promote(self, staged: Folder, base_version: int | None = None) -> int:
        """Publish ``staged`` as the next version and return its number.

        Args:
            base_version: the version that the staged files were computed from, if any.

        Raises:
            PublishConflictError: if ``base_version`` is no longer the latest version.
        """
        # If another writer wins the race, the rename moves these files inside that writer's version.
        # The underscore prefix hides them from Spark.
        hidden_name = f"_{uuid4().hex}"
        pending = self._folder.make() / hidden_name
        staged.move_to(pending)
        while True:
            latest = self.latest()
            if base_version is not None and base_version != latest:
                pending.move_to(staged)
                raise PublishConflictError(
                    f"{self._folder.uri} changed after version {base_version}"
                )
            target = self.at(latest + 1)
            pending.move_to(target)
            pending = target / hidden_name
            if not pending.exists():
                OWNED_VERSIONS.record(self._folder, target)
                return latest + 1

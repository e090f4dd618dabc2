"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STAGING, SUPERSEDED = "_staging", "_superseded"

# Directories this application has written through ``Folder.replacement``. Maps each URI to the random name
# of its ownership marker file and its (file count, total bytes) at write time.
_owned_folders: dict[str, tuple[str, tuple[int, int]]] = {}


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._entries()
        if not entries:
            return []
        # Fetch all paths at once to avoid a Py4J round trip per entry.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        joined_paths = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{joined_paths[1:-1]}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def size(self) -> int:
        """Return the number of entries. This is much faster than fetching their names."""
        return len(self._entries())

    def total_bytes(self) -> int:
        """Return the total size of all files, including those in subdirectories."""
        return self._extent()[1]

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic, even on object stores."""
        self._files.create(self._child(name), False).close()

    def subfolder_until_exit(self) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        name = self._new_subfolder()
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a subdirectory that is deleted on context exit, and yield its path."""
        name = self._new_subfolder()
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this directory if the block succeeds.

        The previous directory is deleted if this application wrote it and nothing has been added since.
        Otherwise it is archived under ``SUPERSEDED`` in the parent directory.
        """
        uri = self.uri()
        parent, _, name = uri.rpartition("/")
        with Folder(
            self._spark, f"{parent}/{STAGING}"
        ).temporary_subfolder() as staging_dir:
            yield f"{staging_dir}/{name}"
            if self._files.exists(self._root):
                marker, recorded_stats = _owned_folders.get(uri, (None, None))
                is_owned = (
                    marker and self.has(marker) and recorded_stats == self._extent()
                )
                version = (
                    f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
                )
                self._move(
                    uri,
                    (
                        f"{staging_dir}/{version}"
                        if is_owned
                        else f"{parent}/{SUPERSEDED}/{name}/{version}"
                    ),
                )
            self._move(f"{staging_dir}/{name}", uri)
            self.mark(marker := f"_{uuid.uuid4().hex}")
            _owned_folders[uri] = marker, self._extent()

    def _move(self, source: str, target: str) -> None:
        self._files.mkdirs(self._to_path(target).getParent())
        if not self._files.rename(self._to_path(source), self._to_path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def _extent(self) -> tuple[int, int]:
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def _new_subfolder(self) -> str:
        """Create a randomly named subdirectory. Only these are ever deleted, and they contain only our own output."""
        name = f"tallybook-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        return name

    def _entries(self):
        return (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

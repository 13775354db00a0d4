"""Path operations (marker files, lookups, renames) on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path, resolved the same way as by Spark's readers and writers."""

    def __init__(
        self, spark: SparkSession, location: str, near: StoragePath | None = None
    ) -> None:
        """`near` is a path on the same file system, whose handle is reused to avoid a lookup."""
        self.spark, self.location = spark, location
        self._parse = (
            near._parse if near else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._path = self._parse(location)
        self._store = (
            near._store
            if near
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}", self)

    @cached_property
    def uri(self) -> str:
        """The fully qualified, unescaped URI, including the scheme."""
        return self._store.makeQualified(self._path).toString().rstrip("/")

    def key_within(self, folder: StoragePath) -> str | None:
        """Return this path's key prefix in `folder`, such as `archive/`, or None if outside it."""
        path_uri = f"{self.uri}/"
        folder_uri = f"{folder.uri}/"
        return (
            path_uri.removeprefix(folder_uri)
            if path_uri.startswith(folder_uri)
            else None
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._store.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, or 0 if it doesn't exist."""
        return (
            self._store.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """List the sorted names of this folder's direct children; empty if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._locations(self._store.listStatus(self._path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def matching(self, glob: str) -> list[str]:
        """List the keys in this folder that match a Hadoop `glob`."""
        escaped_uri = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)
        statuses = self._store.globStatus(self._parse(f"{escaped_uri}/{glob}"))
        paths = self._locations(statuses) if statuses is not None else []
        return [path.removeprefix(f"{self.uri}/") for path in paths]

    def _locations(self, statuses: object) -> list[str]:
        # Joining the paths in the JVM takes one Py4J call instead of several per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path for path in joined_paths.split("\0") if path]

    def make_folder(self) -> None:
        """Create this folder if it doesn't exist."""
        self._store.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it doesn't exist."""
        self._store.createNewFile(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._store.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = StoragePath(self.spark, f"{self.location}-{uuid.uuid4().hex}", self)
        with closing(self._store.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        if self.exists():
            raise FileExistsError(self.location)
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder without overwriting any file.

        Merges into an existing `target` folder, which an interrupted rename can leave behind on an
        object store.
        """
        if not target.exists():
            self._store.mkdirs(target._path.getParent())
            if not self._store.rename(self._path, target._path):
                raise OSError(f"could not move {self} to {target}")
        elif self._store.isDirectory(self._path):
            for name in self.names():
                (self / name).move_to(target / name)

    def discard(self) -> None:
        """Recursively delete a temporary folder that the caller has just created."""
        self._store.delete(self._path, True)

"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for output only read after the write returns.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def escape_glob(location: object) -> str:
    """Escape glob characters such as ``[`` and ``*`` so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


class Folder:
    """A folder accessed through the Hadoop FileSystem API. ``str`` returns its qualified path."""

    def __init__(self, fs: JavaObject, path: JavaObject):
        self._system = fs
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        fs = path_class(location).getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(fs, path_class(fs.makeQualified(path_class(location)).toString()))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._system, self._path.suffix(f"/{name}"))

    @property
    def url(self) -> str:
        """The percent-encoded URI, as it appears in the file metadata of a scan."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List entry names by ascending modification time; empty if the folder does not exist."""
        if not self.exists():
            return []
        entries = sorted(
            self._system.listStatus(self._path), key=lambda e: e.getModificationTime()
        )
        return [entry.getPath().getName() for entry in entries]

    def summary(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        content_summary = self._system.getContentSummary(self._path)
        return content_summary.getFileCount(), content_summary.getLength()

    def create(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Create a subfolder with a unique name starting with ``prefix``."""
        subfolder = OwnedFolder(
            self._system, (self / f"{prefix}-{uuid.uuid4().hex}")._path
        )
        subfolder.create()
        return subfolder

    def rename(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        self._path = target._path


class OwnedFolder(Folder):
    """A folder created by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

"""Folder operations and versioned outputs on any file system accessible to Spark."""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Write options for files that will be edited by hand. On a local file system, Hadoop would
# otherwise write a checksum file next to each one and fail to read the file after an edit.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_VERSION_PATTERN = re.compile(r"edition-(\d+)")
_PUBLISHED_MARKER = "_PUBLISHED"


class Folder:
    """A path on HDFS, an object store or a local disk, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` equals this folder's path after normalization."""
        return self._hadoop_path.equals(Folder(self.spark, path)._hadoop_path)

    def mounted_path(self) -> str | None:
        """Return the OS path, or None if the folder is not on a locally mounted file system."""
        uri = self._files.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile((self / name)._hadoop_path)

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder created by the current run. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)

    def remove_child(self, name: str) -> None:
        if name in self.children():
            self._files.delete((self / name)._hadoop_path, True)


class VersionedOutput:
    """An output that is replaced atomically, so readers never see a partial write.

    Each version is written to a new numbered folder and published by adding a marker file. An
    interrupted job leaves an unmarked folder, which readers ignore. Versions from earlier runs are
    left to the owner's retention policy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._own: dict[int, ManagedFolder] = {}

    def numbers(self) -> list[int]:
        """Return all version numbers, published or not, newest first."""
        matches = map(_VERSION_PATTERN.fullmatch, reversed(self.root.children()))
        return [int(match[1]) for match in matches if match]

    def sealed(self, version: int) -> Folder | None:
        """Return the folder for ``version``, or None if it has not been published."""
        folder = Folder(self.root.spark, self._path(version))
        return folder if (folder / _PUBLISHED_MARKER).exists() else None

    def current(self) -> Folder:
        """Return the folder of the latest published version."""
        for folder in filter(None, map(self.sealed, self.numbers())):
            return folder
        raise FileNotFoundError(f"nothing has been published in {self.root.path}")

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a new version folder to write to, and mark it published if the block succeeds."""
        version = max(self.numbers(), default=0) + 1
        folder = self._own[version] = ManagedFolder(
            self.root.spark, self._path(version)
        )
        yield folder
        folder.mark(_PUBLISHED_MARKER)

    def remove_own(self, keep: Collection[int]) -> None:
        """Delete the versions created by this instance, except those in ``keep``."""
        for version in self._own.keys() - keep:
            self._own.pop(version).remove()

    def _path(self, version: int) -> str:
        return f"{self.root.path}/edition-{version:08d}"

"""Folder operations and atomic publishing on any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A fully qualified path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_location(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._location())

    def is_file(self) -> bool:
        return self._files.isFile(self._location())

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._location()).getLength()

    def create(self) -> "Folder":
        if not self._files.mkdirs(self._location()):
            raise OSError(f"Could not create {self.path}")
        return self

    def read_lines(self) -> list[str]:
        """Return the lines of a small text file, or an empty list if it does not exist."""
        if not self.exists():
            return []
        with closing(self._files.open(self._location())) as file:
            return bytes(file.readAllBytes()).decode().splitlines()

    def write_lines(self, lines: Iterable[str]) -> None:
        """Create a small text file."""
        with closing(self._files.create(self._location(), False)) as file:
            file.write("\n".join(lines).encode())

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the entries under this folder that match ``pattern``, sorted by path."""
        return [
            self._at(match.getPath().toString()) for match in self._matches(pattern)
        ]

    def last(self, pattern: str) -> "Folder | None":
        """Return the last :meth:`glob` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._at(matches[-1].getPath().toString()) if matches else None

    def remove(self) -> None:
        """Recursively delete this folder. Only use on folders created by the current run."""
        self._files.delete(self._location(), True)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(f"{target.path} was published by another writer")
        if not self._files.rename(self._location(), target._location()):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a new staging directory that is renamed to this path if the block succeeds.

        Spark's readers skip names that start with an underscore, so they never see staged data.
        """
        staging_dir = self.parent / "_drafts" / uuid.uuid4().hex
        try:
            yield staging_dir
            staging_dir.move_to(self)
        except Exception:
            staging_dir.remove()
            raise

    def _at(self, path: str) -> "Folder":
        folder = copy.copy(self)
        folder.path = path
        return folder

    def _location(self):
        return self._to_location(self.path)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._location()) or []

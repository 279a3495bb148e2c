"""File utilities for any Hadoop-compatible file system available to Spark."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def child(self, name: str) -> "Location":
        child_location = copy.copy(self)
        child_location._path = self._path.suffix(f"/{name}")
        return child_location

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node and outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def match_count(self) -> int:
        """Count the files that match this path as a glob pattern."""
        return len(self._files.globStatus(self._path) or ())

    def matching_names(self) -> set[str]:
        """Return the basenames of the paths that match this path as a glob pattern."""
        return {
            status.getPath().getName()
            for status in self._files.globStatus(self._path) or ()
        }

    def row_group_count(self) -> int:
        """Return the number of row groups listed in this Parquet file's footer."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_class.open(self._files.getConf(), self._path)) as reader:
            return reader.getRowGroups().size()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    @contextmanager
    def work_folder(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted on success and left for inspection on failure."""
        temp_dir = self.child(uuid.uuid4().hex)
        temp_dir.make_folder()
        yield temp_dir
        # Delete files before directories so that no metadata file is left pointing to deleted data.
        for status in sorted(
            self._files.listStatus(temp_dir._path),
            key=lambda status: status.isDirectory(),
        ):
            self._files.delete(status.getPath(), True)
        self._files.delete(temp_dir._path, True)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, content: bytes) -> None:
        """Create a new file atomically."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self}.")

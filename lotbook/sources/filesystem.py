"""Read and write small text files on any Hadoop-compatible file system."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_task_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop ``location`` to a PyArrow file system and path for use in Python tasks."""
    root, path = re.fullmatch(r"(\w+:(?://[^/]*)?)?(.*)", location, re.DOTALL).groups(
        "file:"
    )
    fs, base_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + "/")
    return fs, base_path.rstrip("/") + path


class Folder:
    """A directory of small files that are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._root = sc._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern))
        ]

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._files.exists(self._path(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a temp file and rename it to ``name``; raise ``FileExistsError`` if that exists."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")

"""Small-file I/O and directory listings on any file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory, with its size in bytes and modification time in epoch seconds."""

    path: str
    size: int
    modified: float
    is_folder: bool


class Files:
    """Wrapper around the Hadoop FileSystem API that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the files and directories that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime() / 1000,
                status.isDirectory(),
            )
            for status in fs.globStatus(hadoop_path) or ()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of the file at `path`, or of all files under it."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a string that changes when the file or directory at `path` is rewritten."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return f"{path} absent"
        summary = fs.getContentSummary(hadoop_path)
        entries = self.glob(f"{path}/_SUCCESS") or self.glob(path)
        return f"{path} {summary.getFileCount()} {summary.getLength()} {entries[0].modified}"

    def write_text(self, path: str, content: str = "") -> None:
        """Create or overwrite a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def scratch_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory under `parent_dir` that is deleted on application exit."""
        path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def scratch_file(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named empty file under `parent_dir`, yield its name, and delete it afterwards."""
        name = uuid.uuid4().hex
        fs, hadoop_path = self._locate(f"{parent_dir}/{name}")
        fs.create(hadoop_path, False).close()
        try:
            yield name
        finally:
            fs.delete(hadoop_path, False)

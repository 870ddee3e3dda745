"""File operations missing from the DataFrame API, for any file system Spark is configured for."""

import copy
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would expand as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """A folder on a Hadoop-compatible file system. Names are relative to that folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(folder)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    @property
    def is_local(self) -> bool:
        """Whether the folder is on the local file system rather than HDFS or an object store."""
        return self.uri.startswith("file:")

    def folder(self, name: str) -> "Storage":
        """Return a ``Storage`` for a subfolder, which need not exist yet."""
        subfolder = copy.copy(self)
        subfolder.uri = join(self.uri, name)
        return subfolder

    def exists(self, *parts: str) -> bool:
        """Return whether the given path exists. With no arguments, check this folder itself."""
        return self._fs.exists(self._path(*parts))

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a folder."""
        return self._fs.getFileStatus(self._path(name)).isFile()

    def matches(self, pattern: str) -> list[str]:
        """List the relative paths that match a glob pattern, which may include subfolders."""
        entries = self._fs.globStatus(
            self._hadoop_path(join(literal_path(self.uri), pattern))
        )
        prefix = join(self.uri, "")
        return [
            entry.getPath().toString().removeprefix(prefix) for entry in entries or []
        ]

    def size(self, *parts: str) -> int:
        """Return the total size in bytes of the given file or folder."""
        return self._fs.getContentSummary(self._path(*parts)).getLength()

    def last_numbered(self, pattern: str, with_gaps: bool = False) -> int:
        """Return the highest ``n`` for which ``pattern.format(n)`` exists, or 0 if there is none.

        Unless the sequence may have gaps, an exponential search finds it in a few existence checks,
        whereas a listing would get slower with every entry added.
        """
        if with_gaps or not self.exists(pattern.format(1)):
            names = self.matches(pattern.format("[0-9]*"))
            return max((int(re.findall(r"\d+", name)[-1]) for name in names), default=0)
        number, step = 1, 1
        while step:
            if self.exists(pattern.format(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def make_temporary_folder(self, name: str) -> str:
        """Create a folder that is deleted when the JVM exits. It must not already exist."""
        if self.exists(name):
            raise FileExistsError(join(self.uri, name))
        self.make_folder(name)
        self._fs.deleteOnExit(self._path(name))
        return join(self.uri, name)

    @contextmanager
    def temporary_folder(self, name: str) -> Iterator[str]:
        """Create a folder that is deleted when the block exits. It must not already exist."""
        folder = self.make_temporary_folder(name)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(name), True)
            self._fs.cancelDeleteOnExit(self._path(name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Atomically rename a file or folder, failing if the target already exists."""
        source = self._path(old_name)
        target = self._path(new_name)
        if self._fs.exists(target):
            raise FileExistsError(join(self.uri, new_name))
        self._fs.mkdirs(target.getParent())
        # If a concurrent job has just created the target folder, Hadoop moves the source into it.
        if not self._fs.rename(source, target) or self.exists(
            new_name, source.getName()
        ):
            error_class = FileExistsError if self._fs.exists(target) else OSError
            raise error_class(
                f"could not rename {join(self.uri, old_name)} to {new_name}"
            )

    def _path(self, *parts: str):
        return self._hadoop_path(join(self.uri, *parts))

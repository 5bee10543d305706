"""Path utilities for any file system accessible from the Spark session."""

import re
import uuid
from contextlib import suppress
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers match it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory accessed through Spark's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark, self._files.makeQualified(self._handle).getParent().toString()
        )

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, in the format Spark uses to report input files."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._handle)

    def glob(self, pattern: str, written_until: int | None = None) -> list[str]:
        """Return the paths matching ``pattern``, relative to this directory.

        If set, ``written_until`` is an inclusive upper bound on modification time, in epoch microseconds.
        """
        base_path = self.absolute_path
        statuses = (
            self._files.globStatus(
                Location(self.spark, f"{literal_pattern(base_path)}/{pattern}")._handle
            )
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{base_path}/")
            for status in statuses
            if written_until is None
            or status.getModificationTime() * 1000 <= written_until
        ]

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist. A missing source is ignored."""
        self._files.mkdirs(target._handle.getParent())
        with suppress(Py4JJavaError):
            if self._files.rename(self._handle, target._handle):
                return
        if self.exists():
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def read_text(self) -> str | None:
        """Return the contents of a small UTF-8 file, or None if it does not exist."""
        try:
            stream = self._files.open(self._handle)
        except Py4JJavaError:
            if self.exists():
                raise
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file with ``text``, encoded as UTF-8."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file."""
        stream = self._files.create(self._handle)
        try:
            stream.write(content)
        finally:
            stream.close()

    def stream_path(self) -> str:
        """Return the path to pass to ``readStream``, which only accepts a single file as a glob pattern."""
        if not self._files.isFile(self._handle):
            return literal_pattern(self.path)
        return f"{literal_pattern(self.parent.path)}/{{{literal_pattern(self.name)}}}"


class Draft(Location):
    """A staging directory, hidden from readers until published by an atomic rename. Use as a context manager."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")
        self._published: Location | None = None

    def __enter__(self) -> "Draft":
        self.make_folder()
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the staging directory unless it is published."""
        self._files.delete(self._handle, True)

    def publish_as(self, target: Location) -> bool:
        """Rename the staging directory to ``target``. Return False if another writer created ``target`` first."""
        if target.exists():
            return False
        if not self._files.rename(self._handle, target._handle):
            if target.exists():
                return False
            raise OSError(f"Could not rename {self.path} to {target.path}.")
        # If the target was created concurrently, the rename moves this directory inside it, where it stays hidden.
        nested = target / self.name
        if nested.exists():
            self.path, self._handle = nested.path, nested._handle
            return False
        self._published = target
        return True

    def withdraw(self) -> None:
        """Mark the published directory for cleanup. Call only after moving out all files that are still needed."""
        self.path, self._handle = self._published.path, self._published._handle

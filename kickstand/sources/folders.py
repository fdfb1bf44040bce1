"""Folder operations and atomic publishing on any file system that Spark supports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A path accessed through the Hadoop FileSystem API with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._location.getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the folder's file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def delete(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        self._file_system.delete(self._location, True)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file in the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_temporary_folder(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(folder._location)
        self._file_system.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def publish(self) -> Iterator["Folder"]:
        """Yield a staging folder and rename it to this path if the block succeeds.

        Readers see either the complete folder or no folder. Each attempt uses a unique hidden
        staging folder, so files orphaned by a killed run never block a retry.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent = self.uri().rpartition("/")[0]
        staging_name = f"_staging-{uuid4().hex}"
        staging = Folder(self.spark, parent) / staging_name
        self._file_system.mkdirs(staging._location)
        try:
            yield staging
            if self.exists():
                raise FileExistsError(f"{self.path} was created by another run")
            if not self._file_system.rename(staging._location, self._location):
                raise OSError(f"could not rename {staging.path} to {self.path}")
            if (self / staging_name).exists():
                # Race: the target was created after the check, so the rename moved staging into it.
                staging = self / staging_name
                raise FileExistsError(f"{self.path} was created by another run")
        except BaseException:
            staging.delete()
            raise
        logger.info("published %s", self.path)

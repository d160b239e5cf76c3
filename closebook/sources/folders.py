"""Read and write small control files on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import SparkSession

# On a mounted file system a rename can overwrite its target, so serialize publishing across an application's threads.
_PUBLISH_LOCK = Lock()

_MAX_SAMPLED_FILES = 512


def estimate_total_size(spark: SparkSession, urls: Sequence[str]) -> int:
    """Estimate the total file size in bytes, extrapolating from an evenly spaced sample if there are many files."""
    sampled_urls = sorted(urls)[:: len(urls) // _MAX_SAMPLED_FILES + 1]
    jvm = spark._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    uri_cls = jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = [path_cls(uri_cls(url)) for url in sampled_urls]
    sampled_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return sampled_bytes * len(urls) // max(len(sampled_urls), 1)


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        """The folder's absolute path, without scheme and host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    @property
    def location(self) -> str:
        """The fully qualified path, including scheme and host, which identifies the folder from any machine."""
        return self._file_system.makeQualified(self._path).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def partition_ids(self, columns: Sequence[str]) -> list[list[int]]:
        """Parse the integer values of ``columns`` from the partition subfolder names."""
        statuses = self._file_system.globStatus(
            self._child("/".join(f"{column}=*" for column in columns))
        )
        # Fetch the listing as one string, since fetching paths individually takes several JVM calls each.
        apache = self._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        pattern = "".join(rf"/{column}=(-?\d+)" for column in columns) + "(?=[,}])"
        return [
            list(map(int, match.groups())) for match in re.finditer(pattern, listing)
        ]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        target_path = self._child(name)
        with _PUBLISH_LOCK:
            return not self._file_system.exists(
                target_path
            ) and self._file_system.rename(temp_path, target_path)

    def _child(self, name: str) -> object:
        return self._path_of(self._path, name)


class TemporaryFolder(Folder):
    """A temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

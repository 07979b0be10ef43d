"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Above this size, a shuffle costs more than the few extra jobs or files needed to avoid it.
LARGE_BYTES = 64 << 20


class Folder:
    """A folder addressed by a path or URI; it need not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path_of(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def first_bytes(self, name: str, count: int) -> bytes:
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readNBytes(count))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._path).getLength()

    def write_once(self, name: str, content: str | bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_of(self._path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        self._files.delete(self._path, True)


def input_bytes(rows: DataFrame, at_most: int) -> int | None:
    """Return the total input file size of ``rows``, or None as soon as it exceeds ``at_most``."""
    total = 0
    for file in rows.inputFiles():
        total += Folder(rows.sparkSession, unquote(file)).size()
        if total > at_most:
            return None
    return total


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total more than ``LARGE_BYTES``."""
    return input_bytes(rows, at_most=LARGE_BYTES) is None

"""Read and write small files on any file system available in the cluster's Hadoop configuration."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class AtomicFileStore:
    """A folder of small files, each of which is written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether the named file exists, or the folder itself if no name is given."""
        return self._files.exists(
            self._path_class(self._root, name) if name else self._root
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob ``pattern``, or ``None``."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob ``pattern``, relative to the folder."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read(self, name: str) -> str:
        """Return the contents of a file as a string."""
        stream = self._files.open(self._path_class(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path_class(self._root, f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        target_path = self._path_class(self._root, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else."
            )

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_class(self._root, pattern)) or ()

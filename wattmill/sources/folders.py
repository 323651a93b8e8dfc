"""Directory operations on any file system that Spark can access."""

import re
import uuid
from functools import partial

from pyspark.sql import SparkSession


class HadoopDirectory:
    """Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = partial(getattr, spark._jvm)
        self._path_of = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path_of(self.uri))

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is a directory."""
        status = self._files.getFileStatus(self._path_of(self.uri))
        return status.getLen() if status.isFile() else None

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        statuses = self._files.globStatus(self._path_of(f"{escaped_uri}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, since a Py4J call per path would be slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.uri}/")[1:])

    def read_note(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        file_path = self._path_of(f"{self.uri}/{name}")
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._path_of(f"{self.uri}/.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_of(f"{self.uri}/{name}")):
            raise OSError(f"could not create {self.uri}/{name}")

"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Supports listing, reading and writing, not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *parts: str) -> str:
        return "/".join((self.path, *parts))

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, matching how Spark reports file paths."""
        return self._files.makeQualified(self._locate()).toString()

    def exists(self, *parts: str) -> bool:
        return self._files.exists(self._locate(*parts))

    def entries(self, *parts: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(*parts):
            return []
        statuses = self._files.listStatus(self._locate(*parts))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid one Py4J call per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rsplit("/", 1)[1] for path in joined_paths.split("\0") if path]

    def read_json(self, *parts: str) -> Any:
        """Parse a small JSON file. Return None if it is missing or only partially written."""
        if not self.exists(*parts):
            return None
        stream = self._files.open(self._locate(*parts))
        try:
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, content: Any, *parts: str) -> None:
        stream = self._files.create(self._locate(*parts))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def touch(self, *parts: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._locate(*parts), False).close()

    def _locate(self, *parts: str):
        return self._path_class(self.child(*parts))

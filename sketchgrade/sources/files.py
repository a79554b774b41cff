"""Small files and folders on any storage that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Access through Hadoop's file systems, so paths may lie on HDFS or an object store."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        at = self._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self._conf), at

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if it does not exist."""
        system, path = self._open(folder)
        return sorted(s.getPath().getName() for s in system.listStatus(path)) if system.exists(path) else []

    def is_file(self, path: str) -> bool:
        system, at = self._open(path)
        return system.exists(at) and system.getFileStatus(at).isFile()

    def read(self, path: str) -> str:
        system, at = self._open(path)
        stream = system.open(at)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a file that readers see whole or not at all; an existing one is an error."""
        system, at = self._open(path)
        _, draft = self._open(f"{path}.draft")
        stream = system.create(draft, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if system.exists(at) or not system.rename(draft, at):
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        """Remove a folder that the caller made in this run."""
        system, at = self._open(path)
        system.delete(at, True)

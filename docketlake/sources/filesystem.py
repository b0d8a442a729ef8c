"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return ``full_path`` as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file. The destination must not exist."""
        temp_path = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{name} was already written to {self.uri()} by another job."
            )

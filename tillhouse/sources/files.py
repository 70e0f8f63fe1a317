"""File system helpers that use the same Hadoop file systems and credentials as Spark."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any file system accessible to Spark. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.uri = self._root.toString()

    def make(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self, subfolder: str, pattern: str) -> list[str]:
        """Return the sorted names in a subfolder that match a glob pattern."""
        matches = self._fs.globStatus(self._path(f"{subfolder}/{pattern}")) or []
        return [status.getPath().getName() for status in matches]

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def empty_files(self) -> list[str]:
        """Return the names of zero-byte files, excluding hidden ones."""
        statuses = self._fs.globStatus(self._path("[^._]*"))
        # Fetch all sizes from the JVM in one call. A Py4J call per file would take minutes for a large folder.
        commons = self._jvm.org.apache.commons.collections4
        size_transformer = commons.TransformerUtils.invokerTransformer("getLen")
        sizes = commons.CollectionUtils.collect(
            commons.IteratorUtils.getIterator(statuses), size_transformer
        )
        empty_statuses = (
            statuses[index]
            for index, size in enumerate(json.loads(sizes.toString()))
            if not size
        )
        return [
            status.getPath().getName() for status in empty_statuses if status.isFile()
        ]

    def size(self, subfolder: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._fs.getContentSummary(self._path(subfolder)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/tillhouse-{label}-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    ddl: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that reads each file in a folder once, regardless of its modification time."""
    # By default Spark skips files modified over a week before the newest one, which can exclude copied files.
    reader = (
        spark.readStream.format(file_format).schema(ddl).option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)

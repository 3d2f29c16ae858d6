"""File utilities for any file system that Spark supports."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from hourgrid.session import setting

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "5",
    "parquet.block.row.count.limit": "750000",
}


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def read_json(self) -> dict:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_onto(self, path: str) -> None:
        """Rename this file to ``path``, overwriting any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        target = Location(self._spark, path)
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def create_json(self, content: dict) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_file = Location(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        temp_file.create(json.dumps(content, indent=2).encode())
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self._text} was written by another job")


def write_parquet(
    rows: DataFrame,
    folder: str,
    *partition_by: str,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``rows`` as Parquet, failing if ``folder`` already exists."""
    # Spark's default timestamp type, INT96, has no statistics, which prevents predicate pushdown on time filters.
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.options(**(options or _PARQUET_OPTIONS)).partitionBy(
            *partition_by
        ).parquet(folder)

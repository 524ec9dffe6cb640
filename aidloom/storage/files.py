"""File system utilities that complement the DataFrame reader and writer APIs."""

from __future__ import annotations

import math
import re
import uuid
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidloom.session import shared_setting

# Each open file buffers a row group. A task writing to more partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 12


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        uri = self._fs.makeQualified(self._path).toUri()
        return (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        )

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Fails if the target already exists."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._entry(old_name), target
        ):
            raise FileExistsError(
                f"cannot rename {old_name} to {new_name} in {self.path}"
            )

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary subfolder, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/aidloom-scratch-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the subfolder."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def estimate_decoded_bytes(spark: SparkSession, uri: str) -> float:
    """Estimate a Parquet file's in-memory size from its footer: 8 bytes per value plus unencoded string bytes.

    Returns infinity if a string or binary column lacks size statistics. Spark's own writer records them.
    """
    path_class, uri_class, _, hadoop_conf = _get_hadoop_handles(spark)
    path = path_class(uri_class(uri))
    return _read_decoded_bytes(
        spark,
        uri,
        path.getFileSystem(hadoop_conf).getFileStatus(path).getModificationTime(),
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def encode_path_segment(name: str) -> str:
    """Percent-encode a path segment to prevent path traversal and keep Spark from treating it as hidden."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )


def read_table(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet folders with an explicit schema, which avoids an inference job and supports empty folders."""
    if not paths:
        return (
            spark.range(0)
            .select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
            .limit(0)
        )
    df = spark.read.schema(schema).parquet(*map(literal_path, paths))
    return df if df.columns == schema.names else df.select(schema.names)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write a new Parquet table and read it back. An existing path is never overwritten.

    A partitioned table is rebalanced first: small partitions get one file and large ones are split. With
    only two or three partitions, disable ``rebalance`` to avoid the shuffle. Each task then streams its rows
    into one file per partition instead of buffering them for a sort.
    """
    if partition_by and rebalance:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    elif partition_by:
        with shared_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        ):
            df.write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return read_table(df.sparkSession, df.schema, path)


@lru_cache(maxsize=4096)
def _read_decoded_bytes(spark: SparkSession, uri: str, modified_at: int) -> float:
    path_class, uri_class, read_footer, hadoop_conf = _get_hadoop_handles(spark)
    total_bytes = 0
    for row_group in _to_python_list(
        read_footer(hadoop_conf, path_class(uri_class(uri))).getBlocks()
    ):
        for chunk in _to_python_list(row_group.getColumns()):
            total_bytes += 8 * chunk.getValueCount()
            if chunk.getType().name() == "BINARY":
                size_stats = chunk.getSizeStatistics()
                unencoded_bytes = (
                    size_stats
                    and size_stats.getUnencodedByteArrayDataBytes().orElse(None)
                )
                total_bytes += math.inf if unencoded_bytes is None else unencoded_bytes
    return total_bytes


@lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    jvm = spark.sparkContext._jvm
    read_footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter
    return (
        jvm.org.apache.hadoop.fs.Path,
        jvm.java.net.URI,
        read_footer,
        spark.sparkContext._jsc.hadoopConfiguration(),
    )


def _to_python_list(java_list) -> list:
    """Convert a Java list by index, because iteration ends with an exception that is slow to pass through Py4J."""
    return [java_list.get(index) for index in range(java_list.size())]

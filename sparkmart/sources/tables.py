"""Reading the input tables of a data folder: one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; with ``columns`` only those are read."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns is not None else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores, for CPU-heavy work.

    A large table already arrives in many splits and is returned as it is; a small one (a
    single file or row group) is dealt round-robin over all cores. Filters and column pruning
    still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df if splits >= cores else df.repartition(cores)


def table_schema(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    """Schema of a stored table, from the file footers only."""
    return spark.read.parquet(table_path(base_dir, name)).schema


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def bucket_count(spark: SparkSession, path: str, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Hash buckets for state derived from the table at ``path``: about ``target_bytes`` each."""
    return max(1, -(-stored_bytes(spark, path) // target_bytes))

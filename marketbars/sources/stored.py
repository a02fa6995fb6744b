"""Stored tables in Parquet: append, read back, and fresh targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it when missing.

    No key and no deduplication: appending the same rows twice stores them twice.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A stored Parquet table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_table(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a fresh table in the shared folder; return it read back and its row count.

    The count is observed while the rows are written, so it costs no extra
    pass.  Reading the stored table back cuts the lineage of ``df``.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from marketbars.session import new_table_path

    spark = df.sparkSession
    path = new_table_path(spark, name)
    seen = Observation(f"rows_of_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(p).isFile())

"""Targets a load appends to: a Parquet folder or a JDBC table.

A sink appends a DataFrame and can read back everything it holds, so a
load can be verified against the very target it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marketbars.sources import jdbc
from marketbars.sources.stored import append_parquet, read_parquet


@dataclass(frozen=True)
class ParquetSink:
    """Appends to, and reads back, a Parquet folder."""

    path: str

    def append(self, df: DataFrame) -> None:
        append_parquet(df, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path)


@dataclass(frozen=True)
class JdbcSink:
    """Appends to, and reads back, a JDBC table (atomic appends)."""

    url: str
    table: str = "daily_metrics"
    properties: dict = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame) -> None:
        jdbc.write_jdbc(df, self.url, self.table, self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return jdbc.read_jdbc(spark, self.url, self.table, properties=self.properties)

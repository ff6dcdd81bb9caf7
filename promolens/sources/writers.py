"""Writing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet or JSON Lines, arrays and nulls kept.

    ``mode='errorifexists'`` refuses to write into a folder that already
    holds data, so old and new files are never mixed; ``'overwrite'`` with
    ``partition_by`` replaces only the partitions present in ``df`` when
    the session uses dynamic partition overwrite.
    """
    if partition_by:  # few files per partition, and no task with a whole large one
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("json" if fmt in ("json", "jsonl") else fmt)
    if fmt in ("json", "jsonl"):
        writer = writer.option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format("json" if fmt in ("json", "jsonl") else fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` holds (idempotent reruns)."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))

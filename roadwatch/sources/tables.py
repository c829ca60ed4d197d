"""Readers for the Parquet tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def accept_repeated_members(spark: SparkSession) -> None:
    """Let JSON documents repeat a member name (the last one counts), also in a session built elsewhere."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    accept_repeated_members(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON array seed files as landed on storage, one row per file, read whole:
    file_name (the file's path), loaded_at (its modification time), content."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("loaded_at"),
                        F.col("value").alias("content"))

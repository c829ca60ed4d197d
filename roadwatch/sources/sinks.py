"""Writers for job outputs: Parquet tables, JSON snapshots and text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_stats_snapshot(stats: DataFrame, path: str) -> None:
    """Replace the JSON snapshot at ``path``: one object per key."""
    stats.select("alert_key", "requests", "hits", "misses", "total_time_us") \
        .write.mode("overwrite").json(path, ignoreNullFields=False)


def read_stats_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ALERT_STATS).json(path)


def append_text_log(lines: DataFrame, path: str, order_cols=("request_seq", "line")) -> None:
    """Append rendered log lines as text files, in line order within each file."""
    ordered = lines.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    ordered.select("value").write.mode("append").text(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Replace the folder at ``path`` with one text line per row of ``column``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)

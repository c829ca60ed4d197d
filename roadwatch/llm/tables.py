"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import run_dir

ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table.

    Later steps then read the same rows however often they run, and a lost
    executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with few rows sent to Python at a time, so that a run of very long texts fits in a worker.

    Lowers the session's Arrow batch size for good: the rows may be read long after this call.
    """
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= ROWS_PER_BATCH:
        conf.set(key, str(ROWS_PER_BATCH))
    return docs


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))

"""Written tables: idempotent keyed appends, and results kept for several readers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import run_dir


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    A plan that reads it in several places then computes it once, and a lost
    executor costs a re-read."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def not_written(df: DataFrame, path: str, keys: list[str], schema: str, among: Column | None = None) -> DataFrame:
    """The rows of ``df`` whose key is not in the table at ``path`` yet.

    Keys compare NULL-safely.  ``among`` says which written rows can hold a key
    of ``df``, so that the others need not be read; if there are none, ``df`` is
    not shuffled either.
    """
    existing = read_if_exists(df.sparkSession, path, schema)
    if existing is None:
        return df
    if among is not None:
        existing = existing.filter(among)
        if existing.isEmpty():
            return df
    present = existing.select(*keys).distinct()
    return df.join(present, [df[k].eqNullSafe(present[k]) for k in keys], "left_anti")


def append_new_rows(df: DataFrame, path: str, keys: list[str], schema: str,
                    among: Column | None = None) -> None:
    """Append the rows of ``df`` whose key is not in the table yet (see :func:`not_written`).

    Re-running a batch adds nothing; an empty batch adds nothing.  Assumes one
    writer per table at a time.
    """
    not_written(df, path, keys, schema, among).write.mode("append").parquet(path)

"""Joins of a skewed fact table against a per-key table.

Request traffic is heavily skewed: one key can carry a large share of all
rows.  A plain shuffle join sends every row of that key to one task.  Here the
keys that carry at least ``share`` of the rows are found first (a grouped
count, partial-aggregated per task); there are at most ``1 / share`` of them,
so their rows of the per-key table can be broadcast with a proven bound.  Rows
of hot keys join that broadcast copy where they sit; the remaining rows take
an ordinary shuffle join, in which no key holds more than ``share`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
_HOT = "_hot"


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Non-NULL keys holding at least ``share`` of the rows of ``df``: at most 1/share rows."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    return counts.filter(F.col("_n") >= F.lit(share) * total).select(key)


def split_join(big: DataFrame, per_key: DataFrame, key: str, how: str = "left",
               share: float = DEFAULT_HOT_SHARE, count_col: str | None = None,
               counts: DataFrame | None = None) -> DataFrame:
    """``big.join(per_key, key, how)`` with hot keys joined against a broadcast copy.

    ``per_key`` must hold at most one row per key.  ``how`` is 'inner' or 'left'.
    When the number of ``big`` rows per key is already known, in column
    ``count_col`` of ``counts`` (default: of ``per_key``), hot keys are read
    from it instead of counting ``big`` again.
    """
    if count_col:
        counts = per_key if counts is None else counts
        total = counts.agg(F.coalesce(F.sum(count_col), F.lit(0))).scalar()
        hot = counts.filter(F.col(count_col) >= F.lit(share) * total).select(key)
    else:
        hot = hot_keys(big, key, share)
    hot = hot.select(key, F.lit(True).alias(_HOT))
    tagged = big.join(F.broadcast(hot), key, "left")
    hot_side = per_key.join(F.broadcast(hot), key, "left_semi")
    hot_rows = tagged.filter(F.col(_HOT).isNotNull()).drop(_HOT)
    cold_rows = tagged.filter(F.col(_HOT).isNull()).drop(_HOT)
    return (hot_rows.join(F.broadcast(hot_side), key, how)
            .unionByName(cold_rows.join(per_key, key, how)))

"""Running aggregates in a global or per-group order, without a single-task window.

A window ordered over the whole table (``Window.orderBy`` with no partition)
moves every row into one task.  Here the order column is cut into ranges at
approximate quantiles (computed once, as a scalar subquery); each range
computes its own running values, and a table with one row per range (its
totals) supplies the offsets that carry the values across ranges.  Range
membership is a pure function of the row, so every branch of the plan and
every retried task agrees on it; the offsets table has one row per range,
so broadcasting it is bounded by the number of ranges, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_bounds_le(x: Column, bounds: Column, n: int) -> Column:
    """Number of the ``n`` sorted ``bounds`` that are <= x, by binary search.

    The search is a fold over ceil(log2(n + 1)) steps whose body names
    ``bounds`` once, so a scalar subquery passed as ``bounds`` is planned and
    run once, not once per comparison.
    """
    steps = max(1, math.ceil(math.log2(n + 1)))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi + 1) / 2).cast("int")
        up = (lo >= hi) | (F.get(bounds, mid - 1) <= x)
        return F.when(up, F.struct(mid.alias("lo"), hi.alias("hi"))) \
            .otherwise(F.struct(lo.alias("lo"), (mid - 1).alias("hi")))

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def with_range(df: DataFrame, order_col: str, num_ranges: int, name: str = "_range",
               accuracy: int | None = None) -> DataFrame:
    """``df`` plus column ``name``: the range number (0 .. num_ranges - 1) of
    each row, cut at approximate quantiles of ``order_col``.

    The quantiles are one scalar subquery, held in a column for the search
    (higher-order functions cannot contain subqueries)."""
    if num_ranges <= 1:
        return df.withColumn(name, F.lit(0))
    cuts = [i / num_ranges for i in range(1, num_ranges)]
    # Rank error of the cuts is 1/accuracy of the rows; keep it well under one range.
    accuracy = accuracy or max(10000, 20 * num_ranges)
    bounds = df.agg(F.percentile_approx(order_col, cuts, accuracy)).scalar()
    return (df.withColumn("_bounds", bounds)
            .withColumn(name, _count_bounds_le(F.col(order_col), F.col("_bounds"), len(cuts)))
            .drop("_bounds"))


def global_running(df: DataFrame, order_col: str, sums: list[str] | tuple[str, ...] = (),
                   prior_max: list[str] | tuple[str, ...] = (),
                   num_ranges: int | None = None) -> DataFrame:
    """Add running values in the order of ``order_col`` (unique per row).

    For each ``c`` in ``sums`` adds ``run_<c>``, the sum of ``c`` over all rows up to
    and including this one.  For each ``c`` in ``prior_max`` adds ``prior_max_<c>``,
    the greatest ``c`` among rows strictly before this one (NULL for the first).
    """
    ranged = with_range(df, order_col, _num_ranges(df, num_ranges), _RANGE)
    upto = (Window.partitionBy(_RANGE).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(_RANGE).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        *df.columns, _RANGE,
        *[F.sum(c).over(upto).alias(f"_local_{c}") for c in sums],
        *[F.max(c).over(before).alias(f"_local_max_{c}") for c in prior_max])

    totals = ranged.groupBy(_RANGE).agg(
        *[F.sum(c).alias(f"_total_{c}") for c in sums],
        *[F.max(c).alias(f"_total_max_{c}") for c in prior_max])
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _RANGE,
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums],
        *[F.max(f"_total_max_{c}").over(earlier).alias(f"_offset_max_{c}") for c in prior_max])

    # Every range has its offsets row, so a left join keeps the same rows; unlike an
    # inner join it lets no inferred not-null filter on the range reach below the
    # input's own shuffles, which keeps them identical (and reusable) across branches.
    joined = local.join(F.broadcast(offsets), _RANGE, "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"run_{c}") for c in sums],
        *[_greatest_nullable(F.col(f"_local_max_{c}"), F.col(f"_offset_max_{c}")).alias(f"prior_max_{c}")
          for c in prior_max])


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def grouped_running(df: DataFrame, group_cols: list[str], order_col: str, sums: list[str],
                    bucket_width: int = 65536) -> DataFrame:
    """Running sums per group in the order of ``order_col`` (unique within a group).

    Rows are split into buckets of ``bucket_width`` consecutive ``order_col`` values,
    so one very large group is spread over many tasks; bucket totals (one row per
    group and bucket) give each bucket its starting offset.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint").alias("_bucket")
    bucketed = df.select("*", bucket)
    keys = [*group_cols, "_bucket"]
    upto = (Window.partitionBy(*keys).orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select(*df.columns, "_bucket",
                            *[F.sum(c).over(upto).alias(f"_local_{c}") for c in sums])
    totals = bucketed.groupBy(*keys).agg(*[F.sum(c).alias(f"_total_{c}") for c in sums])
    earlier = (Window.partitionBy(*group_cols).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums])
    # Null-safe keys: a NULL group (or order value) is a group of its own, as in the windows.
    on = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    joined = local.join(offsets, on)
    return joined.select(*df.columns,
                         *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"run_{c}") for c in sums])

"""Repeatable random draws for building load-test request plans.

Every draw is a function of the seed, a salt naming the draw, and the row's
own values (a keyed hash), never of partitioning or task order, so a re-run or
a retried task draws the same rows.  "n smallest hashes" is a uniform draw of
an n-subset without replacement; "order by hash" is a uniform permutation.
All inputs here are bounded by the id listing's cap, and load cycles are spread
over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.requests import seeded_hash, seeded_int

DEFAULT_SEED = 42


def _with_draw(df: DataFrame, seed, salt: str, *parts: Column) -> DataFrame:
    return df.withColumn("_draw", seeded_hash(seed, salt, *parts))


def _only_if_at_least(df: DataFrame, source: DataFrame, n: int) -> DataFrame:
    """``df`` when ``source`` has at least ``n`` rows, else no rows."""
    size = source.groupBy().count().scalar()
    return df.filter(size >= F.lit(n))


def sample_exact(listing: DataFrame, n: int = 1000, seed=DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` distinct keys drawn uniformly; no rows when fewer exist."""
    drawn = _with_draw(listing, seed, "sample", F.col("alert_key")).orderBy("_draw", "alert_key").limit(n)
    return _only_if_at_least(drawn.select("alert_key"), listing, n)


def split_hot_cold(sample: DataFrame, n_hot: int = 10, seed=DEFAULT_SEED) -> DataFrame:
    """Each key 'hot' (exactly ``n_hot`` of them, drawn uniformly) or 'cold'."""
    hot = (_with_draw(sample, seed, "hot", F.col("alert_key")).orderBy("_draw", "alert_key").limit(n_hot)
           .select("alert_key", F.lit(True).alias("_hot")))
    classed = sample.join(F.broadcast(hot), "alert_key", "left").select(
        "alert_key", F.when(F.col("_hot").isNotNull(), "hot").otherwise("cold").alias("class"))
    return _only_if_at_least(classed, sample, n_hot)


def oversample_by_class(classed: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Hot keys repeated 2 or 3 times, cold keys 1 or 2 times (uniform per key)."""
    hot = F.col("class") == "hot"
    r = F.when(hot, seeded_int(2, 3, seed, "repeat", F.col("alert_key"))) \
        .otherwise(seeded_int(1, 2, seed, "repeat", F.col("alert_key")))
    return classed.select("alert_key", "class",
                          F.explode(F.sequence(F.lit(0), r - 1)).alias("copy"))


def shuffle_take(rows: DataFrame, n: int = 60, seed=DEFAULT_SEED) -> DataFrame:
    """A uniform random permutation of the rows, cut to the first ``n``."""
    drawn = (_with_draw(rows, seed, "shuffle", F.col("alert_key"), F.col("copy"))
             .orderBy("_draw", "alert_key", "copy").limit(n))
    order = Window.orderBy("_draw", "alert_key", "copy")
    return drawn.select((F.row_number().over(order) - 1).cast("int").alias("position"),
                        "alert_key", "class", "copy")


def _plans(classed: DataFrame, target: int, per_round: int, seed) -> DataFrame:
    """Plans of ``target`` requests from each cycle's keys (``cycle``, ``alert_key``, ``class``).

    Every key gets a place in every round that could be needed: hot keys first,
    in random order, then ``per_round`` random cold keys.  A plan takes places
    in order until their repeats reach ``target``, and is then shuffled.
    """
    key, hot = F.col("alert_key"), F.col("class") == "hot"
    cycle = Window.partitionBy("cycle")
    smallest_round = 2 * F.count_if(hot).over(cycle) + F.least(F.count_if(~hot).over(cycle), F.lit(per_round))
    rounds = F.sequence(F.lit(1), F.ceil(F.lit(target) / F.col("smallest_round")).cast("int"))
    places = (classed.filter(key.isNotNull()).withColumn("smallest_round", smallest_round)
              .select("cycle", "alert_key", "class", F.explode(rounds).alias("round"))
              .withColumn("_draw", seeded_hash(seed, "place", F.col("cycle"), F.col("round"), key)))
    rank = F.row_number().over(Window.partitionBy("cycle", "round", "class").orderBy("_draw", "alert_key"))
    repeats = F.when(hot, seeded_int(2, 3, seed, "again", F.col("cycle"), F.col("round"), key)) \
        .otherwise(seeded_int(1, 2, seed, "again", F.col("cycle"), F.col("round"), key))
    places = places.withColumn("rank", rank).filter(hot | (F.col("rank") <= per_round)).withColumn("repeats", repeats)
    so_far = Window.partitionBy("cycle").orderBy("round", F.desc("class"), "rank")
    filled = F.sum("repeats").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    requests = (places.withColumn("filled", F.coalesce(filled, F.lit(0))).filter(F.col("filled") < target)
                .select("cycle", "round", "alert_key", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy")))
    shuffled = Window.partitionBy("cycle").orderBy(
        seeded_hash(seed, "position", F.col("cycle"), F.col("round"), key, F.col("copy")), "alert_key", "copy")
    return (requests.withColumn("position", F.row_number().over(shuffled) - 1)
            .filter(F.col("position") < target).select("cycle", "position", "alert_key"))


def plan_request_batch(classed: DataFrame, target: int = 60, per_round: int = 10,
                       seed=DEFAULT_SEED) -> DataFrame:
    """One cycle's request plan over a hot/cold split of the working set."""
    return _plans(classed.withColumn("cycle", F.lit(0)), target, per_round, seed).select("position", "alert_key")


def plan_request_cycles(sample: DataFrame, cycles: int = 100, n_hot: int = 10, target: int = 60,
                        per_round: int = 10, seed=DEFAULT_SEED) -> DataFrame:
    """Plans of cycles 1..cycles, each drawing its own hot keys from the same sample."""
    keys = sample.select("alert_key", F.explode(F.sequence(F.lit(1), F.lit(cycles))).alias("cycle"))
    draw = Window.partitionBy("cycle").orderBy(seeded_hash(seed, "cycle", F.col("cycle"), F.col("alert_key")), "alert_key")
    classed = keys.select("cycle", "alert_key", F.when(F.row_number().over(draw) <= n_hot, "hot").otherwise("cold")
                          .alias("class"), F.count(F.lit(1)).over(Window.partitionBy("cycle")).alias("keys"))
    return _plans(classed.filter(F.col("keys") >= n_hot).drop("keys"), target, per_round, seed)

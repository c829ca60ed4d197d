"""What a cache of another size would have answered, under random eviction.

A key is in the cache right after each of its requests.  While the cache is
full, every miss evicts it with probability 1/c, so its chance to be there at
its next request follows from the expected misses in between, and these follow
from the hit chances of the requests in between.  The solution of this circle
is found by repetition.  It lies within 0.01 of the mean of many replays, but
for caches of two or three keys under requests that come in bursts.

The log itself is read once: what counts about a request is when it came and
how many requests lie between it and the one before for the same key.  Both are
reduced to classes, so the repetition works on a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.running import global_running
from roadwatch.operators.served import distinct_requests
from roadwatch.sources.store_io import written_once

#: The log is cut into this many slices of equal length, within which misses are taken to be spread evenly.
SLICES = 1024
#: Classes of distances per doubling.
_CLASSES = 8
_BLOCK = 65_536


def request_gaps(requests: DataFrame, key: str = "alert_key", order: str = "request_seq") -> DataFrame:
    """``at``, the place of every request in ``order`` (from 1), and ``gap``, how many places after the last one of its key.

    ``gap`` is NULL for a key's first request.  Blocks of places are worked on
    apart and then joined, so a key with most of the requests is spread over tasks.
    """
    numbered = global_running(requests.select(key, order).withColumn("one", F.lit(1)), order, sums=["one"])
    places = written_once(numbered.select(key, F.col("run_one").alias("at"), F.expr(f"run_one div {_BLOCK}").alias("block")),
                          "request_places")
    before = F.lag("at").over(Window.partitionBy(key, "block").orderBy("at"))
    blocks = places.groupBy(key, "block").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    earlier = blocks.select("at", F.lag("last").over(Window.partitionBy(key).orderBy("block")).alias("earlier"))
    return places.withColumn("before", before).join(earlier, "at", "left").select(
        "at", (F.col("at") - F.coalesce("before", "earlier")).alias("gap"))


def gap_table(gaps: DataFrame) -> pd.DataFrame:
    """Requests by ``slice`` of the log and class of ``gap``: their number ``n``, mean place and mean gap.

    Has at most ``SLICES`` times a few hundred rows, however long the log is.
    """
    total = gaps.agg(F.count(F.lit(1))).scalar()
    kind = F.when(F.col("gap") < 16, F.col("gap")).otherwise(F.floor(F.log2("gap") * _CLASSES))
    return gaps.groupBy(F.floor((F.col("at") - 1) * SLICES / total).alias("slice"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("at").alias("at"), F.avg("gap").alias("gap")).orderBy("slice", "kind").toPandas()


def expected_hits(table: pd.DataFrame, capacity: int) -> float:
    """Expected share of hits among the requests of ``table`` (from :func:`gap_table`, not empty) in a cache of ``capacity``."""
    n, part = table["n"].to_numpy(float), table["slice"].to_numpy(int)
    total, first = n.sum(), table["gap"].isna().to_numpy()
    size = np.bincount(part, n, SLICES)
    ends = np.concatenate([[0], np.cumsum(size)])
    keys = np.concatenate([[0], np.cumsum(np.bincount(part[first], n[first], SLICES))])
    if keys[-1] <= capacity:
        return float(1 - keys[-1] / total)
    full = np.interp(capacity, keys, ends)  # the cache is full from this place on
    share_full = np.clip((ends[1:] - full) / np.maximum(size, 1), 0, 1)
    at, gap = table["at"].to_numpy(float)[~first], table["gap"].to_numpy(float)[~first]
    again, weight = part[~first], n[~first]
    misses = np.bincount(part[first], n[first], SLICES)
    hits = np.ones(len(again))
    for _ in range(10_000):
        rate = (misses + np.bincount(again, weight * (1 - hits), SLICES)) / np.maximum(size, 1)
        missed, open_to = (np.concatenate([[0], np.cumsum(v)]) for v in (rate * size * share_full, size * share_full))
        between, evicting = (np.interp(at - 1, ends, v) - np.interp(at - gap, ends, v) for v in (missed, open_to))
        # Other keys have one place less while this one is in the cache, and only their requests lie in between.
        others = np.clip((1 - between / np.maximum(evicting, 1e-9) - hits / gap) / np.maximum(1 - 1 / gap, 1e-9), 0, 1)
        evicts = (1 - others * (capacity - 1) / np.maximum(capacity - hits, 1e-9)) / capacity
        renewed = np.exp(evicting * np.log1p(-np.clip(evicts, 0, 1 - 1e-12)))
        done = np.abs(renewed - hits).max() < 1e-6
        hits = renewed
        if done:
            break
    return float(weight @ hits / total)


def cache_size_curve(log: DataFrame, capacities: Sequence[int] = (41, 164, 656, 2624, 10496)) -> DataFrame:
    """Expected hit share of the answered requests of ``log`` for caches of ``capacities`` alerts.

    Requests with status 200 and a key count, in order of ``request_seq``; the
    recorded source does not matter.  The cache starts empty, and a miss replaces
    a random alert once it is full.  Returns ``capacity``, ``requests`` and
    ``hit_share`` (NULL without requests).
    """
    requests = distinct_requests(log.filter("status = 200 AND alert_key <> ''"), "alert_key")
    table = gap_table(request_gaps(requests))
    total = int(table["n"].sum())
    rows = [(c, total, expected_hits(table, c) if total else None) for c in capacities]
    return log.sparkSession.createDataFrame(rows, "capacity bigint, requests bigint, hit_share double")

"""The expected hits of a cache against replaying the requests many times."""

import random

import pytest

from helpers import data_dir
from roadwatch import schemas
from roadwatch.operators import cache_curve
from roadwatch.plans import served


def replayed(keys, capacity, times=12):
    """Mean share of hits over replays with random eviction."""
    hits = 0
    for seed in range(times):
        rng, slots, cached = random.Random(seed), [], set()
        for key in keys:
            if key in cached:
                hits += 1
                continue
            if len(slots) < capacity:
                slots.append(key)
            else:
                at = rng.randrange(capacity)
                cached.discard(slots[at])
                slots[at] = key
            cached.add(key)
    return hits / times / len(keys)


def log_of(spark, keys):
    rows = [(3 * i, None, key, None, 200, None) for i, key in enumerate(keys)]
    return spark.createDataFrame(rows, schemas.SERVED_LOG)


# Invented request patterns: popular keys, all alike, a cycle, ever new keys, and a change of habit halfway.
PATTERNS = {
    "popular": lambda rng, i: int(rng.paretovariate(0.8)),
    "alike": lambda rng, i: rng.randrange(300),
    "cycle": lambda rng, i: i % 200,
    "new": lambda rng, i: rng.randrange(100) + i // 50,
    "change": lambda rng, i: rng.randrange(50) if i < 6000 else 1000 + rng.randrange(3000),
}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_close_to_replays(spark, monkeypatch, pattern):
    monkeypatch.setattr(cache_curve, "_BLOCK", 1000)
    rng = random.Random(1)
    keys = [str(PATTERNS[pattern](rng, i)) for i in range(12_000)]
    for row in cache_curve.cache_size_curve(log_of(spark, keys), (1, 5, 41, 150, 656, 20_000)).collect():
        assert row.requests == len(keys)
        assert row.hit_share == pytest.approx(replayed(keys, row.capacity), abs=0.01), row.capacity
    assert row.hit_share == pytest.approx(1 - len(set(keys)) / len(keys))


def test_the_given_log(spark):
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/served_log.parquet").filter("status = 200 AND alert_key <> ''")
    keys = [r.alert_key for r in log.select("request_seq", "alert_key").distinct().orderBy("request_seq").collect()]
    for row in served.cache_size_curve(spark, root).collect():
        assert row.requests == len(keys)
        assert row.hit_share == pytest.approx(replayed(keys, row.capacity), abs=0.01)


def test_no_requests(spark):
    log = spark.createDataFrame([(1, None, "", 5, 200, "cache"), (2, None, "a", 5, 404, None)], schemas.SERVED_LOG)
    assert [tuple(r) for r in cache_curve.cache_size_curve(log, (5,)).collect()] == [(5, 0, None)]

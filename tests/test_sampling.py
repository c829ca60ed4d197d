"""Working-set draws and request plans: their laws, and repeatability under
different partitionings."""

from collections import Counter

from helpers import data_dir
from pyspark.sql import functions as F

from roadwatch.operators import sampling, store
from roadwatch.sources.tables import read_table


def _listing(spark, partitions=None):
    stored = read_table(spark, data_dir("sf0.01"), "stored_alerts")
    if partitions:
        stored = stored.repartition(partitions)
    return store.list_alert_ids(stored)


def test_sample_laws_and_repeatability(spark):
    listing = _listing(spark)
    keys = {r.alert_key for r in listing.collect()}
    a = [r.alert_key for r in sampling.sample_exact(listing, 100, seed=7).collect()]
    b = [r.alert_key for r in sampling.sample_exact(_listing(spark, 13), 100, seed=7).collect()]
    assert len(a) == 100 == len(set(a)) and set(a) <= keys and set(a) == set(b)
    assert set(a) != {r.alert_key for r in sampling.sample_exact(listing, 100, seed=8).collect()}
    assert {r.alert_key for r in sampling.sample_exact(listing, len(keys)).collect()} == keys
    assert sampling.sample_exact(listing, len(keys) + 1).count() == 0


def test_sample_is_roughly_uniform(spark):
    listing = _listing(spark).limit(50)
    hits = Counter()
    for seed in range(60):
        hits.update(r.alert_key for r in sampling.sample_exact(listing, 10, seed=seed).collect())
    # Each key is drawn with probability 1/5: 12 of 60 draws on average.
    assert len(hits) == 50 and max(hits.values()) < 30


def test_split_oversample_shuffle(spark):
    sample = sampling.sample_exact(_listing(spark), 100)
    classed = sampling.split_hot_cold(sample, 10)
    got = Counter(r["class"] for r in classed.collect())
    assert got == {"hot": 10, "cold": 90}
    reps = sampling.oversample_by_class(classed).groupBy("alert_key", "class").agg(
        F.count("*").alias("r"), F.max("copy").alias("m")).collect()
    assert len(reps) == 100
    for r in reps:
        assert r.m == r.r - 1 and r.r in ((2, 3) if r["class"] == "hot" else (1, 2))
    taken = sampling.shuffle_take(sampling.oversample_by_class(classed), 60).collect()
    assert [r.position for r in taken] == list(range(60))
    assert len({(r.alert_key, r.copy) for r in taken}) == 60
    assert sampling.split_hot_cold(sample.limit(5), 10).count() == 0


def test_plans(spark):
    sample = sampling.sample_exact(_listing(spark), 100)
    keys = {r.alert_key for r in sample.collect()}
    plan = sampling.plan_request_batch(sampling.split_hot_cold(sample, 10)).collect()
    assert [r.position for r in plan] == list(range(60)) and {r.alert_key for r in plan} <= keys
    cycles = sampling.plan_request_cycles(sample, cycles=6).collect()
    per_cycle = Counter(r.cycle for r in cycles)
    assert per_cycle == {c: 60 for c in range(1, 7)}
    fewer = sampling.plan_request_cycles(sample, cycles=3).collect()
    assert sorted(fewer) == sorted(r for r in cycles if r.cycle <= 3)


def test_plan_rounds(spark):
    def plan(hot, cold, **kw):
        rows = [(k, "hot") for k in hot] + [(k, "cold") for k in cold]
        classed = spark.createDataFrame(rows, "alert_key string, class string")
        return Counter(r.alert_key for r in sampling.plan_request_batch(classed, **kw).collect())

    hot, cold = "ABCDEFGHIJ", [f"c{i}" for i in range(30)]
    one_round = plan(hot, cold, target=20)  # ten hot keys fill it on their own
    assert sum(one_round.values()) == 20 and set(one_round) <= set(hot)
    full = plan(hot, cold)
    assert sum(full.values()) == 60 and set(hot) <= set(full) and len(set(full) - set(hot)) >= 5
    assert sum(full[k] for k in hot) > 30
    only_cold = plan("", cold[:2])
    assert sum(only_cold.values()) == 60 and set(only_cold) == set(cold[:2])
    assert not plan("", [])

"""Running sums and prior maxima across ranges and buckets, against a
plain cumulative sum, with range and bucket cuts that fall inside the data."""

import random

import pytest

from roadwatch.operators.running import global_running, grouped_running


@pytest.mark.parametrize("ranges", [1, 2, 7, 50])
def test_global_running(spark, ranges):
    rng = random.Random(ranges)
    seqs = rng.sample(range(1, 100000), 500)
    rows = [(s, rng.choice([0, 1]), rng.randint(0, 10**6)) for s in seqs]
    df = spark.createDataFrame(rows, "seq bigint, x bigint, t bigint").repartition(5)
    got = {r.seq: (r.run_x, r.prior_max_t) for r in
           global_running(df, "seq", sums=["x"], prior_max=["t"], num_ranges=ranges).collect()}
    total, best, want = 0, None, {}
    for s, x, t in sorted(rows):
        total += x
        want[s] = (total, best)
        best = t if best is None else max(best, t)
    assert got == want


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_grouped_running(spark, width):
    rng = random.Random(width)
    rows = [(f, n, rng.choice([0, 1])) for f in ("a", "b", "c") for n in rng.sample(range(1, 300), 120)]
    rows += [("big", n, 1) for n in range(1, 400)]
    df = spark.createDataFrame(rows, "f string, n bigint, x bigint").repartition(4)
    got = {(r.f, r.n): r.run_x for r in grouped_running(df, ["f"], "n", ["x"], bucket_width=width).collect()}
    want, totals = {}, {}
    for f, n, x in sorted(rows):
        totals[f] = totals.get(f, 0) + x
        want[(f, n)] = totals[f]
    assert got == want


def test_global_running_empty(spark):
    df = spark.createDataFrame([], "seq bigint, x bigint")
    assert global_running(df, "seq", sums=["x"], num_ranges=4).count() == 0


def test_grouped_running_null_group(spark):
    rows = [(None, 1, 1), (None, 2, 0), (None, 3, 1), ("a", 1, 1), ("a", 2, 1)]
    df = spark.createDataFrame(rows, "f string, n bigint, x bigint")
    got = sorted((r.f or "", r.n, r.run_x) for r in grouped_running(df, ["f"], "n", ["x"], bucket_width=2).collect())
    assert got == [("", 1, 1), ("", 2, 1), ("", 3, 2), ("a", 1, 1), ("a", 2, 2)]

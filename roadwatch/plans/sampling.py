"""Jobs that draw load-test working sets and request plans from the id listing."""

from __future__ import annotations

from roadwatch.operators import sampling, store
from roadwatch.sources.tables import read_table

SEED = sampling.DEFAULT_SEED


def _listing(spark, root, cap: int = store.DEFAULT_LISTING_CAP):
    return store.list_alert_ids(read_table(spark, root, "stored_alerts"), cap)


def sample_exact(spark, root, n: int = 1000, seed=SEED):
    return sampling.sample_exact(_listing(spark, root), n, seed)


def split_hot_cold(spark, root, n_hot: int = 10, seed=SEED):
    return sampling.split_hot_cold(sample_exact(spark, root, seed=seed), n_hot, seed)


def oversample_by_class(spark, root, seed=SEED):
    return sampling.oversample_by_class(split_hot_cold(spark, root, seed=seed), seed)


def shuffle_take(spark, root, n: int = 60, seed=SEED):
    return sampling.shuffle_take(oversample_by_class(spark, root, seed=seed), n, seed)


def plan_request_batch(spark, root, target: int = 60, per_round: int = 10, seed=SEED):
    return sampling.plan_request_batch(split_hot_cold(spark, root, seed=seed), target, per_round, seed)


def plan_request_cycles(spark, root, cycles: int = 100, seed=SEED):
    return sampling.plan_request_cycles(sample_exact(spark, root, seed=seed), cycles, seed=seed)

"""Incident groups against comparing every alert with every other one."""

import math
import random

import pytest

from helpers import data_dir
from roadwatch.operators import incidents
from roadwatch.plans import lookups

# Invented places: a street, the 180 degree meridian, the north pole, and one crossing where everything happens.
CENTRES = [(-70.65, -33.45), (180.0, 10.0), (-180.0, 10.0), (45.0, 89.999), (-135.0, 89.999), (2.35, 48.85)]


def metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * incidents.EARTH_RADIUS_M * math.asin(math.sqrt(half))


def grouped(alerts, radius_m, minutes):
    """Incidents of ``alerts`` (key, type, ms, lon, lat), pair by pair."""
    root = {a[0]: a[0] for a in alerts}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(alerts):
        for b in alerts[:i]:
            if a[1] == b[1] and abs(a[2] - b[2]) <= minutes * 60_000 and metres(a[3:], b[3:]) <= radius_m:
                low, high = sorted((top(a[0]), top(b[0])), key=str.encode)
                root[high] = low
    names = {key: top(key) for key in root}
    return {key: (name, list(names.values()).count(name)) for key, name in names.items()}


def found(spark, alerts, *limits):
    rows = spark.createDataFrame(alerts, "alert_key string, type string, reported_ms long, lon double, lat double")
    got = incidents.incident_groups(rows, *limits).collect()
    assert len(got) == len(alerts)
    return {r.alert_key: (r.incident, r.alerts) for r in got}


@pytest.mark.parametrize("radius_m, minutes, compared", [(1000, 30, 1024), (1000, 30, 0), (60, 5, 4), (0.02, 0, 1024)])
def test_equals_all_pairs(spark, monkeypatch, radius_m, minutes, compared):
    monkeypatch.setattr(incidents, "PAIRS_COMPARED", compared)
    rng, alerts = random.Random(radius_m + compared), []
    for i in range(500):
        lon, lat = rng.choice(CENTRES)
        spread = rng.choice([0, 0.001, 0.02])
        lon += rng.uniform(-spread, spread) / max(math.cos(math.radians(lat)), 0.001)
        lat = min(lat + rng.uniform(-spread, spread), 90.0)
        alerts.append((f"{rng.choice('aZé😀')}{i}", rng.choice(["JAM", "jam"]), rng.randint(-9, 9) * 700_000,
                       (lon + 180) % 360 - 180 if abs(lon) > 180 else lon, lat))
    assert found(spark, alerts, radius_m, minutes) == grouped(alerts, radius_m, minutes)


def test_two_dense_crowds_side_by_side(spark, monkeypatch):
    """Thousands of alerts on either side of the limit are told apart without pairing them up."""
    def no_pairs(pairs, *_):
        assert pairs.filter("a.n * b.n > 1024").isEmpty()
        return compared(pairs, *_)

    compared = incidents._compared
    monkeypatch.setattr(incidents, "_compared", no_pairs)
    rng, degree = random.Random(5), 360 / (2 * math.pi * incidents.EARTH_RADIUS_M)
    for gap, groups in ((1000.5, 2), (999.5, 1)):
        east = [0.0, gap] + [rng.uniform(-100, 0) + i % 2 * (gap + 100) for i in range(6000)]
        alerts = [(f"{i:05}", "JAM", 0, m * degree, 0.0) for i, m in enumerate(east)]
        assert len(set(found(spark, alerts).values())) == groups


def test_few_copies_of_spread_alerts(spark):
    """Alerts that are alone in their cells go to a few places each, not to every cell around them."""
    rng = random.Random(7)
    alerts = [(f"{i:05}", "JAM", rng.randint(0, 10 ** 9), rng.uniform(10, 11), rng.uniform(-20, -19)) for i in range(3000)]
    rows = spark.createDataFrame(alerts, "alert_key string, type string, reported_ms long, lon double, lat double")
    side, reach = 1000 / math.sqrt(3), math.sqrt(3)
    cells = incidents._boxes(incidents._points(rows, side, 1_800_000), 0)
    assert 3000 <= incidents._copied_to_tiles(cells, incidents.EARTH_RADIUS_M / side, reach).count() < 4 * 3000


def test_stored_alerts(spark):
    for name in ("sf0.001", "odd"):
        rows = incidents.placed_alerts(spark.read.parquet(f"{data_dir(name)}/stored_alerts.parquet")).collect()
        got = lookups.incident_groups(spark, data_dir(name)).collect()
        assert {r.alert_key: (r.incident, r.alerts) for r in got} == grouped([tuple(r) for r in rows], 1000, 30)


def test_no_alerts(spark):
    none = spark.createDataFrame([], "alert_key string, type string, reported_ms long, lon double, lat double")
    assert incidents.incident_groups(none).count() == 0

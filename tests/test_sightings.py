"""Elements, sightings and daily types of a small invented feed, value by value."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import feeds

DAY_1, LATE, DAY_2 = datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 23, 59), datetime(2026, 3, 3, 0, 1)
BODIES = [
    (1, DAY_2, '{"alerts": [{"uuid": "a", "type": "JAM", "thumbs_up": 3}, {"uuid": "a", "type": "JAM", "thumbs_up": 4.0}, 7, null]}'),
    (2, DAY_1, '{"alerts": [{"type": "JAM", "uuid": "a", "thumbs_up": 3.0}, {"uuid": "b", "thumbs_up": "9"}, {"_id": 100.0, "uuid": 5}]}'),
    (3, LATE, '{"alerts": [{"uuid": "c", "type": "JAM", "thumbs_up": 2.5}, [1], "x", true]}'),
]


@pytest.fixture(scope="module")
def captures(spark):
    rows = [(i, at, "https://map.example/georss", 200, "application/json", bytearray(body.encode())) for i, at, body in BODIES]
    return spark.createDataFrame(rows + rows[:1], schemas.FEED_CAPTURES)


def test_elements(captures):
    got = feeds.explode_alert_elements(captures).withColumn("element", F.to_json("element")).collect()
    expected = {(i, pos): element for i, _, body in BODIES for pos, element in enumerate(json.loads(body)["alerts"])}
    assert {(r.capture_id, r.pos): json.loads(r.element) for r in got} == expected and len(got) == len(expected)
    kinds = {dict: "object", int: "number", type(None): "null", list: "array", str: "string", bool: "boolean"}
    assert all(r.element_kind == kinds[type(expected[r.capture_id, r.pos])] for r in got)


def test_sightings(captures):
    got = feeds.alert_sightings(feeds.ingest_feed_captures(captures)).collect()
    assert {r.uuid: tuple(r)[1:] for r in got} == {
        "a": (2, 3, DAY_1, DAY_2, 4, 2), "b": (1, 1, DAY_1, DAY_1, None, 1), "c": (1, 1, LATE, LATE, None, 1)}


def test_whole_numbers_are_integers_in_any_spelling(captures):
    assert feeds.ingest_feed_captures(captures).filter("capture_id = 2 AND pos = 2").first().alert_id == "100"


def test_types_by_day(captures):
    got = feeds.alert_type_daily(feeds.ingest_feed_captures(captures)).collect()
    first, second = date(2026, 3, 2), date(2026, 3, 3)
    assert {(r.day, r.type): (r.rows, r.alerts) for r in got} == {
        (first, "JAM"): (2, 2), (first, None): (2, 1), (second, "JAM"): (2, 1)}

"""Streams keep what lands late and drop only copies."""

from datetime import datetime, timedelta

from roadwatch import schemas
from roadwatch.streaming import jobs


def test_late_captures_are_kept(spark, tmp_path):
    # Made-up captures: the second lands seven hours late, the third copies the first.
    def land(number, hours, text):
        at = datetime(2026, 3, 2, 12) + timedelta(hours=hours)
        body = bytearray(f'{{"alerts": [{{"uuid": "{text}"}}]}}'.encode())
        row = (number, at, "https://map.example/georss?x=1", 200, "application/json", body)
        spark.createDataFrame([row], schemas.FEED_CAPTURES).write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.start_dedup_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()

    for number, (hours, text) in enumerate([(0, "a"), (-7, "b"), (0, "a"), (5, "a")]):
        land(number, hours, text)
    assert sorted(r.capture_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 1, 3]


def test_copies_are_dropped_across_the_hour(spark, tmp_path):
    # Made-up captures of one alert, in minutes after 12:00; each list lands at once.
    def land(first, minutes):
        rows = [(first + i, datetime(2026, 3, 2, 12) + timedelta(minutes=m), "https://map.example/georss?x=1", 200,
                 "application/json", bytearray(b'{"alerts": [{"uuid": "a"}]}')) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, schemas.FEED_CAPTURES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.start_dedup_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()

    land(0, [59, 61, 125])
    land(10, [58, 180, 190, 240])
    assert sorted(r.capture_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 2, 12]

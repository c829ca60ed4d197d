"""Totals of the request log as it lands: every request counts once, and little is kept of it."""

from roadwatch import schemas
from roadwatch.streaming import jobs


def land(spark, path, seqs):
    """Made-up requests, all answered from the cache in 5 microseconds."""
    rows = spark.createDataFrame([(s,) for s in seqs], "request_seq long").selectExpr(
        "request_seq", "timestamp_ntz'2026-03-02 00:00:00' AS ts", "concat('k', pmod(request_seq, 2)) AS alert_key",
        "5L AS elapsed_us", "200 AS status", "'cache' AS source")
    rows.coalesce(1).write.mode("append").parquet(path)


def test_late_copies_count_once_and_requests_take_a_bit(spark, tmp_path):
    log, out, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "out", "checkpoint"))
    # Copies within a landing and across them, requests between earlier ones, and numbers below zero.
    landings = [[*range(0, 6400, 2), 4, 4], [*range(1, 6400, 2), 0, 6398], [*range(-64, 64), -64], [7, 8]]
    for i, seqs in enumerate(landings):
        land(spark, log, seqs)
        jobs.start_alert_stats(spark, log, out, checkpoint).awaitTermination()
        counted = {s for landed in landings[:i + 1] for s in landed}
        keys = {f"k{odd}": sum(s % 2 == odd for s in counted) for odd in (0, 1)}
        got = spark.read.schema(schemas.ALERT_STATS).json(out).collect()
        assert {tuple(r) for r in got} == {(k, n, n, 0, 5 * n) for k, n in keys.items() if n}
    assert spark.read.parquet(f"{checkpoint}/totals/1/seen").count() == 101


def test_replayed_trigger_counts_once(spark, tmp_path):
    log, out, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "out", "checkpoint"))
    for seqs in (range(100), range(50, 150)):
        land(spark, log, seqs)
        jobs.start_hit_rates(spark, log, out, checkpoint).awaitTermination()
    for name in ("1", ".1.crc"):  # as if stopped before the second trigger was marked as done
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    jobs.start_hit_rates(spark, log, out, checkpoint).awaitTermination()
    assert tuple(spark.read.parquet(out).first()) == (150, 150, 0, 0, 0, 10000, 0)

"""Structured Streaming versions of the ingest, lookup and statistics jobs.

Every job reads a folder where files land (Parquet, declared schema), keeps
its progress in a checkpoint folder, and can be stopped and started again on
the same checkpoint without losing or repeating rows:

* The table of missing ids is a Spark stateful aggregation; its complete
  result is rewritten after each trigger, so a replayed trigger rewrites the
  same result.
* Statistics of the request log (per key and global) add each trigger's sums
  to those of the trigger before, and remember counted requests as one bit each.
* Jobs that append rows use ``foreachBatch`` with keyed, idempotent appends
  (a replayed micro-batch adds nothing) and run the same batch operators as
  the batch jobs, skew handling and adaptive execution included.
* Ordered counters (the every-tenth-attempt rate lines) carry their totals in
  a small per-trigger counters table keyed by batch id.

``start_*`` functions return the running query; pass ``available_now=True``
to process what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch import schemas
from roadwatch.functions import jsondoc as J
from roadwatch.functions.requests import rate_bp
from roadwatch.operators import feeds, lookups, served, textlog
from roadwatch.operators.history import with_uuid
from roadwatch.operators.running import global_running
from roadwatch.sources.keyed_table import KeyedTable
from roadwatch.sources.sinks import write_stats_snapshot
from roadwatch.sources.store_io import append_new_rows, not_written, read_if_exists, written_once
from roadwatch.sources.tables import accept_repeated_members

LOOKUP_ROWS = "request_seq bigint, alert_key string, status int, doc variant"
SERVED_ROWS = "request_seq bigint, alert_key string, status int, source string"
CHECKPOINT_ROWS = ("request_seq bigint, requests bigint, hits bigint, misses bigint, "
                   "hit_rate_bp bigint, miss_rate_bp bigint")
COUNTERS = "batch_id bigint, requests bigint, hits bigint, misses bigint, max_seq bigint"
REQUEST_TOTALS = "requests bigint, hits bigint, misses bigint, errors bigint, failed bigint"
#: Bit i of a word stands for ``request_seq`` 64 * word + i.
SEEN_REQUESTS = "word bigint, bits bigint"
#: ``since`` is the request that read the key, negated, so that the earliest is the greatest.
FIRST_READS = "alert_key string, since bigint"
CURRENT_ALERTS = "uuid string, capture_id bigint, pos int, captured_at timestamp, doc variant"
DISTINCT_ALERTS = f"{schemas.ALERTS}, content_sha256 string"


def _read(spark: SparkSession, source: str, schema: str, max_files: int | None) -> DataFrame:
    accept_repeated_members(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _near(batch: DataFrame, column: str, margin=0) -> Column:
    """Where written copies of the batch's rows can lie: in its range of ``column``, which copies share."""
    low, high = batch.agg(F.min(column), F.max(column)).first()
    if low is None:
        return F.col(column).isNull()
    return F.col(column).isNull() | F.col(column).between(F.lit(low - margin), F.lit(high + margin))


# --- feed ingest ------------------------------------------------------------

def start_ingest_captures(spark: SparkSession, source: str, alerts_path: str, rejects_path: str,
                          checkpoint: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Alerts and rejects of landed captures, each capture processed once."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        near = _near(batch, "captured_at", timedelta(hours=2))
        append_new_rows(feeds.capture_rejects(batch), rejects_path, ["capture_id", "pos"],
                        schemas.CAPTURE_REJECTS, near)
        append_new_rows(feeds.ingest_feed_captures(batch), alerts_path, ["capture_id", "pos"],
                        schemas.ALERTS, near)
        batch.unpersist()

    stream = _read(spark, source, schemas.FEED_CAPTURES, max_files)
    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, available_now)


def _spaced(copies: Column, delay_us: int) -> Column:
    """Those of one document's ``copies`` to keep, in order of ``at``: each lies more than the delay after the kept one before."""
    def step(kept: Column, copy: Column) -> Column:
        near = F.coalesce(copy["at"] - F.element_at(kept, -1)["at"] <= delay_us, F.lit(True))
        return F.when((F.size(kept) > 0) & near, kept).otherwise(F.concat(kept, F.array(copy)))
    return F.aggregate(F.array_sort(copies), F.filter(copies, lambda _: F.lit(False)), step)


def start_dedup_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                       delay_s: int = 3600, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Feed alerts without the copies captured within ``delay_s`` seconds of one that is kept.

    Captures may land in any order and any time late: only copies are dropped,
    and a trigger re-reads only the kept alerts near its own in capture time.
    Copies without a capture time count as captured together.
    """
    delay_us, keys = delay_s * 1_000_000, ["capture_id", "pos"]

    def ingest(batch: DataFrame, batch_id: int) -> None:
        alerts = feeds.ingest_feed_captures(batch).withColumn("content_sha256", J.content_hash(F.col("doc"))).persist()
        at = F.unix_micros("captured_at").alias("at")
        # One copy stands for all of the same moment.
        copies = (alerts.groupBy("content_sha256", at).agg(F.min(F.struct(*keys)).alias("first"))
                  .select("content_sha256", "at", "first.*"))
        written = read_if_exists(spark, out, DISTINCT_ALERTS)
        if written is not None:
            near = _near(batch, "captured_at", timedelta(hours=2, seconds=delay_s))
            kept = written.filter(near).select(F.col("content_sha256").alias("kept_sha256"),
                                               F.unix_micros("captured_at").alias("kept_at"))
            close = F.col("at").eqNullSafe(F.col("kept_at")) | (F.abs(F.col("at") - F.col("kept_at")) <= delay_us)
            copies = copies.join(kept, F.col("content_sha256").eqNullSafe(F.col("kept_sha256")) & close, "left_anti")
        firsts = (copies.groupBy("content_sha256", F.col("at").isNull())
                  .agg(F.collect_list(F.struct("at", *keys)).alias("copies"))
                  .select(F.explode(_spaced(F.col("copies"), delay_us)).alias("first")).select("first.capture_id", "first.pos"))
        alerts.join(firsts, keys, "left_semi").dropDuplicates(keys).write.mode("append").parquet(out)
        alerts.unpersist()

    stream = _read(spark, source, schemas.FEED_CAPTURES, max_files)
    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, available_now)


def current_alerts(table: str, buckets: int = 64) -> KeyedTable:
    """The table of current alerts at ``table``, as :func:`start_current_alerts` keeps it."""
    return KeyedTable(table, CURRENT_ALERTS, "uuid", ("capture_id", "pos"), buckets)


def alert_store(table: str, buckets: int = 64) -> KeyedTable:
    """Stored alerts at ``table`` by key, for lookups that read only the buckets of the keys asked for."""
    return KeyedTable(table, schemas.STORED_ALERTS, "alert_key", ("inserted_at", "doc"), buckets)


def _stored_for(stored: DataFrame | KeyedTable, requests: DataFrame) -> DataFrame:
    return stored.around(requests) if isinstance(stored, KeyedTable) else stored


def start_current_alerts(spark: SparkSession, source: str, table: str, checkpoint: str,
                         buckets: int = 64, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """The latest state of every alert, in a table updated after each trigger.

    Of the alerts with one ``uuid`` the one with the greatest ``capture_id``, then
    ``pos``, stays, in whatever order captures land and however late.  Read it with
    ``current_alerts(table).read(spark)``.
    """
    current = current_alerts(table, buckets)

    def update(batch: DataFrame, batch_id: int) -> None:
        alerts = with_uuid(feeds.ingest_feed_captures(batch)).select("uuid", "capture_id", "pos", "captured_at", "doc")
        current.replace(alerts)

    stream = _read(spark, source, schemas.FEED_CAPTURES, max_files)
    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


# --- lookups ------------------------------------------------------------------

def start_lookup_alerts(spark: SparkSession, source: str, stored: DataFrame | KeyedTable, out: str,
                        checkpoint: str, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Each landed request resolved against the stored collection, a DataFrame or an :func:`alert_store`."""
    def resolve(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Requests answered before are left out first, so that no answered document is shuffled to find them.
        new = not_written(batch, out, ["request_seq"], LOOKUP_ROWS, _near(batch, "request_seq"))
        lookups.lookup_alerts(new, _stored_for(stored, batch)).write.mode("append").parquet(out)
        batch.unpersist()

    stream = _read(spark, source, schemas.LOOKUP_REQUESTS, max_files)
    return _start(stream.writeStream.foreachBatch(resolve), checkpoint, available_now)


def start_serve_requests(spark: SparkSession, source: str, cache: DataFrame, stored: DataFrame | KeyedTable,
                         log_path: str, first_reads_path: str, checkpoint: str, buckets: int = 16,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The lookup service over landing requests.

    ``first_reads_path`` holds every key already read from the store; a key's
    first store read in any trigger is logged 'store', all later ones 'cache'.
    Labels are settled per key, before the requests are joined: the documents of
    a fixed store are read once per start, and a trigger meets only the first
    reads in the buckets of its own keys.  The log is appended before the first
    reads, so a replayed trigger recomputes the labels it already logged.
    """
    first_reads = KeyedTable(first_reads_path, FIRST_READS, "alert_key", ("since",), buckets)
    fixed = None if isinstance(stored, KeyedTable) else written_once(lookups.known_keys(stored, cache), "known_keys")

    def serve(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = lookups.known_keys(stored.around(batch), cache) if fixed is None else fixed
        asked = lookups.requested_keys(batch).join(known, "alert_key", "left").persist()
        seen = first_reads.around(asked.filter("source = 'store'")).select("alert_key", F.lit("cache").alias("_seen"))
        read_before = (F.col("source") == "store") & F.col("_seen").isNotNull()
        keys = written_once(asked.join(seen, "alert_key", "left").select(
            "alert_key", "requests", "first_seq", F.coalesce("status", F.lit(404)).alias("status"),
            F.when(read_before, F.col("_seen")).otherwise(F.col("source")).alias("source")), "resolved_keys")
        asked.unpersist()
        new = not_written(batch, log_path, ["request_seq"], SERVED_ROWS, _near(batch, "request_seq"))
        (lookups.serve_resolved(new, keys).select("request_seq", "alert_key", "status", "source")
         .write.mode("append").parquet(log_path))
        first_reads.replace(keys.filter("source = 'store'").select("alert_key", (-F.col("first_seq")).alias("since")))
        batch.unpersist()

    stream = _read(spark, source, schemas.LOOKUP_REQUESTS, max_files)
    return _start(stream.writeStream.foreachBatch(serve), checkpoint, available_now)


def start_missing_ids(spark: SparkSession, source: str, stored: DataFrame, out: str,
                      checkpoint: str, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """A running table of requested keys the store lacks (stateful aggregate)."""
    requests = _read(spark, source, schemas.LOOKUP_REQUESTS, max_files)
    # Counted before the join, so that a hot key meets the store as one row.
    requested = lookups.requested_keys(requests)

    def rewrite(result: DataFrame, batch_id: int) -> None:
        result.join(stored.select("alert_key"), "alert_key", "left_anti").write.mode("overwrite").parquet(out)

    writer = requested.writeStream.outputMode("complete").foreachBatch(rewrite)
    return _start(writer, checkpoint, available_now)


# --- request-log statistics -----------------------------------------------------

def _seen_requests(requests: DataFrame) -> DataFrame:
    """The ``request_seq`` of ``requests`` as a bit each, in words of 64."""
    bit = F.expr("shiftleft(1L, CAST(request_seq & 63L AS INT))")
    return requests.groupBy(F.shiftright("request_seq", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _not_seen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose request is not among the ``seen`` ones."""
    word = F.shiftright("request_seq", 6)
    seen = seen.filter(_near(batch.select(word.alias("word")), "word"))
    if seen.isEmpty():
        return batch
    known = F.coalesce(F.expr("getbit(bits, request_seq & 63L) = 1"), F.col("request_seq").isNull())
    return batch.join(seen, word.eqNullSafe(F.col("word")) & known, "left_anti")


def _start_totals(spark: SparkSession, source: str, checkpoint: str, max_files: int | None, available_now: bool,
                  schema: str, keys: list[str], count: Callable[[DataFrame], DataFrame],
                  publish: Callable[[DataFrame], None]) -> StreamingQuery:
    """Publish the totals of ``count`` over all requests landed so far after every trigger, each request counted once.

    ``count`` returns a row of sums per ``keys``.  The totals and the requests in
    them are kept in the checkpoint folder, in two places by turns: a trigger reads
    what the one before it wrote, so a replayed trigger ends with the same totals.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        before, now = (f"{checkpoint}/totals/{n % 2}" for n in (batch_id - 1, batch_id))
        seen, new = _seen_requests(batch), batch
        if batch_id:
            seen_before = spark.read.schema(SEEN_REQUESTS).parquet(f"{before}/seen")
            new = _not_seen(batch, seen_before)
            seen = seen.unionByName(seen_before).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        totals = count(new)
        if batch_id:
            sums = [F.sum(c).alias(c) for c in totals.columns if c not in keys]
            totals = totals.unionByName(spark.read.schema(schema).parquet(f"{before}/sums")).groupBy(*keys).agg(*sums)
        seen.write.mode("overwrite").parquet(f"{now}/seen")
        totals.write.mode("overwrite").parquet(f"{now}/sums")
        publish(spark.read.schema(schema).parquet(f"{now}/sums"))

    stream = _read(spark, source, schemas.SERVED_LOG, max_files)
    return _start(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def start_alert_stats(spark: SparkSession, source: str, snapshot_path: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per-key statistics; the JSON snapshot is replaced after every trigger."""
    return _start_totals(spark, source, checkpoint, max_files, available_now, schemas.ALERT_STATS, ["alert_key"],
                         served.alert_stats, lambda stats: write_stats_snapshot(stats, snapshot_path))


def start_hit_rates(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Global attempts, outcomes and rates, rewritten after every trigger."""
    def rewrite(totals: DataFrame) -> None:
        totals.select("*", rate_bp(F.col("hits"), F.col("requests")).alias("hit_rate_bp"),
                      rate_bp(F.col("misses"), F.col("requests")).alias("miss_rate_bp")).write.mode("overwrite").parquet(out)

    return _start_totals(spark, source, checkpoint, max_files, available_now, REQUEST_TOTALS, [],
                         served.request_totals, rewrite)


def start_rate_checkpoints(spark: SparkSession, source: str, out: str, counters_path: str,
                           checkpoint: str, every: int = 10, max_files: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Rate lines at every ``every``-th attempt, counters carried across triggers.

    The log lands in request_seq order, so a row whose request_seq is not
    above the highest one counted so far is a copy already counted.  The
    counters table gets one row per finished trigger; a trigger that already
    has its row is a replay and is skipped.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        counters = read_if_exists(spark, counters_path, COUNTERS)
        if counters is not None and counters.filter(F.col("batch_id") == batch_id).count() > 0:
            return
        prev = None
        if counters is not None:
            prev = counters.filter(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).first()
        base = [prev[c] if prev else 0 for c in ("requests", "hits", "misses")]
        max_seq = prev["max_seq"] if prev and prev["max_seq"] is not None else None

        rows = batch.dropDuplicates(["request_seq"])
        if max_seq is not None:
            rows = rows.filter(F.col("request_seq") > max_seq)
        rows = rows.withColumn("outcome", served.outcome(F.col("status"), F.col("source"))).persist()
        flagged = rows.select("request_seq", "status", F.lit(1).cast("bigint").alias("one"),
                              (F.col("outcome") == "hit").cast("bigint").alias("is_hit"),
                              (F.col("outcome") == "miss").cast("bigint").alias("is_miss"))
        run = global_running(flagged, "request_seq", sums=["one", "is_hit", "is_miss"])
        cumulative = run.select(
            "request_seq", "status", (F.col("run_one") + base[0]).alias("requests"),
            (F.col("run_is_hit") + base[1]).alias("hits"), (F.col("run_is_miss") + base[2]).alias("misses"))
        at = (F.col("requests") % every == 0) & F.coalesce(F.col("status") == 200, F.lit(False))
        lines = cumulative.filter(at).select(
            "request_seq", "requests", "hits", "misses",
            rate_bp(F.col("hits"), F.col("requests")).alias("hit_rate_bp"),
            rate_bp(F.col("misses"), F.col("requests")).alias("miss_rate_bp"))
        append_new_rows(lines, out, ["request_seq"], CHECKPOINT_ROWS, _near(batch, "request_seq"))
        t = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "hit").alias("h"),
                     F.count_if(F.col("outcome") == "miss").alias("m"),
                     F.max("request_seq").alias("s")).first()
        new_max = max([v for v in (max_seq, t["s"]) if v is not None], default=None)
        spark.createDataFrame([(batch_id, base[0] + t["n"], base[1] + t["h"], base[2] + t["m"], new_max)],
                              COUNTERS).write.mode("append").parquet(counters_path)
        rows.unpersist()

    stream = _read(spark, source, schemas.SERVED_LOG, max_files)
    return _start(stream.writeStream.foreachBatch(emit), checkpoint, available_now)


# --- text log -------------------------------------------------------------------

def start_parse_access_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parsed hit, miss and error lines of landing log lines (a stateless
    stream into a Parquet file sink, exactly once through the sink's log)."""
    lines = _read(spark, source, schemas.ACCESS_LINES, max_files)
    parsed = textlog.parse_access_lines(lines).select(*textlog.ACCESS_COLUMNS)
    writer = parsed.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)

"""Streaming jobs over the web form log.

* `login_failure_alerts`: failed logins per normalized email and event-time
  window, raised once a window reaches a threshold; posts up to three days late
  still count.
* `hourly_form_traffic`: posts and distinct emails per hour and form, each
  hour written once, when the watermark shows no later post can change it.
* `registration_stream`: member sign-up as posts arrive, with the outcomes and
  ids of the batch load.

Each job has a `start_*` function that starts the streaming query on any
streaming DataFrame of form posts, a `read_*` function that reads its sink as
a batch DataFrame, and a function of (spark, root) that runs the job over the
tables under `root` until the available input is consumed and returns the
result. Restarting a query with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from backroom.functions.times import truncate_to_second
from backroom.functions.text import norm
from backroom.operators.ids import assign_ids
from backroom.plans.loads import (BEFORE_ALL_POSTS, REGISTRATION_FIELDS, REGISTRATION_LEDGER, judged_posts, new_members,
                                  registration_outcome)
from backroom.schemas import WEB_FORM
from backroom.session import scratch_path
from backroom.sources.batches import BatchStore
from backroom.sources.sinks import append_rows, read_or_empty, snapshot_version, version_path, write_snapshot
from backroom.sources.tables import Tables
from backroom.streaming.sources import table_stream, wall_clock, with_event_time

LATENESS = "3 days"


def _deduped(posts: DataFrame) -> DataFrame:
    """Drop re-delivered posts (same seq and time); state expires with the watermark."""
    return (with_event_time(posts, "posted_at")
            .withWatermark("event_time", LATENESS)
            .dropDuplicates(["seq", "event_time"]))


# ------------------------------------------------------------ login alerts

ALERT_SINK = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("failures", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def login_failures(posts: DataFrame) -> DataFrame:
    """Failed logins: login or staff login posts with an email and password_ok not true."""
    return posts.where(F.col("form").isin("login", "admin_login") & F.col("email").isNotNull()
                       & ~F.coalesce(F.col("password_ok"), F.lit(False)))


def start_login_failure_alerts(posts: DataFrame, sink_path: str, checkpoint: str, window: str = "1 hour",
                               min_failures: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Count failures per email and window; write windows at or above the threshold.

    Update mode emits a window's count whenever it grows, so an alert is raised
    in the micro-batch that crosses the threshold, and late posts (up to three
    days) raise it again with the larger count. Counts only grow, so the sink is
    an idempotent upsert log: readers take the largest count per key, and a
    micro-batch replayed after a failure rewrites the same rows.
    """
    counts = (
        _deduped(login_failures(posts))
        .groupBy(F.window("event_time", window).alias("w"), norm("email").alias("email"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") >= min_failures)
        .select("email", wall_clock(F.col("w.start")).alias("window_start"), "failures")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), sink_path)

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_login_failure_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    return (read_or_empty(spark, sink_path, ALERT_SINK).groupBy("email", "window_start")
            .agg(F.max("failures").alias("failures")))


def login_failure_alerts(spark: SparkSession, root: str, window: str = "1 hour", min_failures: int = 5) -> DataFrame:
    """Run the alert stream over the form log under `root` and return the alerts."""
    base = scratch_path(spark, "login_failure_alerts")
    q = start_login_failure_alerts(table_stream(spark, root, WEB_FORM.name), f"{base}/alerts",
                                   f"{base}/checkpoint", window, min_failures)
    q.awaitTermination()
    return read_login_failure_alerts(spark, f"{base}/alerts")


# ------------------------------------------------------------ hourly traffic

TRAFFIC_SINK = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("form", T.StringType()),
    T.StructField("posts", T.LongType()), T.StructField("emails", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _hourly(deduped: DataFrame, chained: bool) -> DataFrame:
    per_email = (deduped.groupBy(F.window("event_time", "1 hour").alias("w"), "form",
                                 norm("email").alias("email"))
                 .agg(F.count(F.lit(1)).alias("posts")))
    hour_of = F.window(F.window_time("w"), "1 hour") if chained else F.col("w")
    return (per_email.groupBy(hour_of.alias("h"), "form")
            .agg(F.sum("posts").cast("long").alias("posts"), F.count("email").alias("emails"))
            .select(wall_clock(F.col("h.start")).alias("hour"), "form", "posts", "emails"))


def start_hourly_form_traffic(posts: DataFrame, sink_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Posts and distinct emails per hour and form, each hour written once when final.

    Two chained window aggregations in append mode: the first counts posts per
    (hour, form, email), the second counts those emails per (hour, form). An
    hour is emitted when the watermark (latest event time minus three days)
    passes its end, so every hour is written exactly once with its final
    numbers, and state never grows beyond three days of keys.
    """
    hourly = _hourly(_deduped(posts), chained=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), sink_path)

    w = hourly.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def close_hourly_form_traffic(spark: SparkSession, posts: DataFrame, sink_path: str, watermark: dt.datetime) -> None:
    """Write the hours still open when a finite input has been fully read.

    At the end of a bounded input no later post can arrive, so the hours at or
    after the last watermark are final too. Only posts of those hours are read
    (a pushed-down filter), and hours already written are left alone.
    """
    start = watermark.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    tail = (posts.select("seq", "posted_at", "form", "email")
            .where(F.col("posted_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")).distinct())
    rows = _hourly(with_event_time(tail, "posted_at"), chained=False)
    done = read_or_empty(spark, sink_path, TRAFFIC_SINK).select("hour", "form")
    append_rows(rows.join(done, ["hour", "form"], "left_anti").withColumn("batch_id", F.lit(-1).cast("long")),
                sink_path)


def read_hourly_form_traffic(spark: SparkSession, sink_path: str) -> DataFrame:
    # A replayed micro-batch rewrites identical final rows; keep one.
    return read_or_empty(spark, sink_path, TRAFFIC_SINK).drop("batch_id").distinct()


def last_watermark(q: StreamingQuery) -> dt.datetime:
    """The event-time watermark a finished query last reported (UTC)."""
    wm = ((q.lastProgress or {}).get("eventTime") or {}).get("watermark", "1970-01-01T00:00:00.000Z")
    return dt.datetime.fromisoformat(wm.replace("Z", "+00:00"))


def hourly_form_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly traffic stream over the form log under `root`, close it, return all hours."""
    base = scratch_path(spark, "hourly_form_traffic")
    q = start_hourly_form_traffic(table_stream(spark, root, WEB_FORM.name), f"{base}/hours", f"{base}/checkpoint")
    q.awaitTermination()
    close_hourly_form_traffic(spark, Tables(spark, root).shop_web_form, f"{base}/hours", last_watermark(q))
    return read_hourly_form_traffic(spark, f"{base}/hours")


# ------------------------------------------------------------ registration


LEDGER = REGISTRATION_LEDGER
EMAIL_KEYS = T.StructType([T.StructField("key", T.StringType()), T.StructField("id", T.LongType())])
# Posts at the stateful step. `post` holds the posted fields; a row without it tells
# the seq of the post that holds the email `key`.
KEYED_POSTS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("fit", T.BooleanType()),
    T.StructField("post", T.ArrayType(T.StringType())),
])
# Python needs about as long for a group as for hundreds of its rows, so emails
# share groups of about this many stored ones.
EMAILS_PER_GROUP = 128
LEAST_GROUPS = 64


class OutOfOrder(ValueError):
    """A post arrived after one with a greater seq was decided."""


def _hold_emails(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the posts of a group of emails and tell which post holds each email.

    The state keeps the seq of the first acceptable post of every email. Stored
    members come as posts before all others.
    """
    held = dict(zip(*state.get)) if state.exists else {}
    new: dict[str, int] = {}
    asked: set[str] = set()
    for chunk in chunks:
        for email, seq in chunk[chunk["fit"].astype(bool)].groupby("key")["seq"].min().items():
            if email not in held:
                new[email] = min(int(seq), new.get(email, int(seq)))
        posts = chunk.loc[chunk["seq"] != BEFORE_ALL_POSTS, KEYED_POSTS.fieldNames()]
        if len(posts):
            asked.update(posts["key"])
            yield posts
    if new:
        held |= new
        state.update((list(held), list(held.values())))
    known = [email for email in asked if email in held]
    if known:
        yield pd.DataFrame({"key": known, "seq": [held[email] for email in known], "fit": True, "post": None})


def _with_holders(posts: DataFrame, stored_emails: DataFrame, groups: int) -> DataFrame:
    """Sign-up posts next to the holders of their emails."""
    judged = judged_posts(posts.where(F.col("form") == "register"))
    # Malformed posts hold no email and may lack one; their seq spreads them.
    arrived = judged.select(F.when(~F.col("_bad"), F.col("_key")).alias("key"), "seq",
                            (~F.col("_bad") & ~F.col("_long")).alias("fit"),
                            F.array(F.col("posted_at").cast("string"), *REGISTRATION_FIELDS).alias("post"))
    stored = stored_emails.select("key", F.lit(BEFORE_ALL_POSTS).alias("seq"), F.lit(True).alias("fit"),
                                  F.lit(None).cast("array<string>").alias("post"))
    group = F.pmod(F.when(F.col("key").isNull(), F.col("seq")).otherwise(F.xxhash64("key")), F.lit(groups))
    return stored.unionByName(arrived).withColumn("group", group).groupBy("group").applyInPandasWithState(
        _hold_emails, KEYED_POSTS, "emails array<string>, seqs array<long>", "append", GroupStateTimeout.NoTimeout)


def process_registration_batch(batch: DataFrame, store: BatchStore, number: int, base_id: int) -> None:
    """Decide and store the posts of one micro-batch.

    Ledger, new members and quarantine are recorded as one batch, with the
    largest seq and id so far. A micro-batch replayed after it was recorded
    changes nothing; one that stopped before is decided again, with the same ids.
    A post delivered again in a later micro-batch keeps its decision.
    """
    # Several actions below use the micro-batch; it is kept for their duration only.
    batch = batch.persist()
    try:
        fields = {c: F.col("post")[i + 1] for i, c in enumerate(REGISTRATION_FIELDS)}
        posts = batch.where(F.col("post").isNotNull()).distinct().select(
            "key", "seq", F.col("post")[0].cast("timestamp_ntz").alias("posted_at"), *[v.alias(c) for c, v in fields.items()])
        lowest, highest = posts.agg(F.min("seq"), F.max("seq")).first()
        decided_to = store.mark("seq")
        if highest is None:
            return
        if decided_to is not None and lowest <= decided_to:
            known = store.read("ledger", LEDGER).where(F.col("seq").between(lowest, decided_to)).select("seq")
            late = posts.where(F.col("seq") <= decided_to).join(known, "seq", "left_anti").agg(F.min("seq")).first()[0]
            if late is not None:
                raise OutOfOrder(f"sign-up post {late} arrived after post {decided_to} was decided")
            posts = posts.where(F.col("seq") > decided_to)
            if highest <= decided_to:
                return
        if number <= store.last():
            raise ValueError(f"{store.root} holds sign-ups of another checkpoint")
        holders = batch.where(F.col("post").isNull()).select("key", F.col("seq").alias("holder"))
        outcome = registration_outcome(F.col("holder"))
        decided = judged_posts(posts).join(holders, "key", "left").withColumn("outcome", outcome).persist()
        base = max(base_id, store.mark("id") or 0)
        ids = assign_ids(decided.where(F.col("outcome") == "accepted").select("seq"), ["seq"], base, "member_id")
        ok = F.col("outcome") == "accepted"
        now = F.when(ok, truncate_to_second("posted_at"))
        with store.batch(number) as out:
            ledger = out.write("ledger", decided.join(ids, "seq", "left").select(
                "seq", "outcome", "member_id", *REGISTRATION_FIELDS, F.when(ok, F.lit("enabled")).alias("status"),
                now.alias("created_at"), now.alias("updated_at")))
            out.write("shop_member", new_members(ledger))
            out.write("quarantine", ledger.where(~ok))
            out.marks = {"seq": highest, "id": ledger.agg(F.max("member_id")).first()[0] or base}
        decided.unpersist()
    finally:
        batch.unpersist()


def start_registration_stream(posts: DataFrame, baseline_members: DataFrame, out_root: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Register members as sign-up posts arrive (in seq order).

    `baseline_members` is the member table as stored when the stream first
    started; its emails are kept under `out_root` and enter the stream's state
    with the first micro-batch. From then on the state knows who holds each
    email, so no accepted post is read again. `out_root` is a `BatchStore` with
    the tables `ledger`, `shop_member` and `quarantine`, and belongs to one
    checkpoint. A post that arrives after one with a greater seq was decided stops
    the stream with `OutOfOrder`.
    """
    spark = posts.sparkSession
    if snapshot_version(spark, out_root, "stored_emails") is None:
        write_snapshot(baseline_members.groupBy(F.lower("email").alias("key")).agg(F.max("id").alias("id")), out_root, "stored_emails")
    version = version_path(out_root, "stored_emails", snapshot_version(spark, out_root, "stored_emails"))
    emails, top = spark.read.schema(EMAIL_KEYS).parquet(version).agg(F.count("*"), F.max("id")).first()
    base_id, groups = top or 0, max(LEAST_GROUPS, emails // EMAILS_PER_GROUP)      # the same after every restart
    store = BatchStore(spark, out_root)

    def write(batch: DataFrame, number: int) -> None:
        process_registration_batch(batch, store, number, base_id)

    judged = _with_holders(posts, spark.readStream.schema(EMAIL_KEYS).parquet(version).where("key is not null"), groups)
    w = judged.writeStream.outputMode("append").foreachBatch(write)
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_registration_stream(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchStore(spark, out_root).read("ledger", LEDGER).select("seq", "outcome", "member_id", "email", "created_at")


def registration_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run continuous sign-up over the form log under `root` and return each post's outcome."""
    base = scratch_path(spark, "registration_stream")
    q = start_registration_stream(table_stream(spark, root, WEB_FORM.name), Tables(spark, root).shop_member,
                                  f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_registration_stream(spark, f"{base}/out")


_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

LOGIN_FAILURE_ALERTS_SQL = f"""
SELECT {_NORM.format('email')} AS email, date_trunc('hour', posted_at) AS window_start, count(*) AS failures
FROM (SELECT DISTINCT * FROM shop_web_form
      WHERE form IN ('login', 'admin_login') AND email IS NOT NULL AND password_ok IS NOT TRUE)
GROUP BY 1, 2
HAVING count(*) >= 5
"""

HOURLY_FORM_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', posted_at) AS hour, form, count(*) AS posts,
       count(DISTINCT {_NORM.format('email')}) AS emails
FROM (SELECT DISTINCT * FROM shop_web_form)
GROUP BY 1, 2
"""

REGISTRATION_STREAM_SQL = """
WITH 
p AS (SELECT DISTINCT * FROM shop_web_form WHERE form = 'register'),
flags AS (
    SELECT p.*, lower(email) AS k,
           (email IS NULL OR email = '' OR password IS NULL OR password = '' OR name IS NULL OR name = ''
            OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')) AS bad,
           coalesce(length(email) > 100 OR length(password) > 500 OR length(name) > 30 OR length(phone) > 30
            OR length(region) > 30 OR length(locality) > 30 OR length(address) > 100, false) AS too_long,
           lower(email) IN (SELECT lower(email) FROM shop_member WHERE email IS NOT NULL) AS stored
    FROM p
),
firsts AS (SELECT k, min(seq) AS first_seq FROM flags WHERE NOT bad AND NOT stored AND NOT too_long GROUP BY k),
decided AS (
    SELECT f.*, CASE WHEN bad THEN 'bad_form' WHEN stored THEN 'duplicate_email'
                     WHEN fi.first_seq IS NOT NULL AND f.seq > fi.first_seq THEN 'duplicate_email'
                     WHEN too_long THEN 'invalid' ELSE 'accepted' END AS outcome
    FROM flags f LEFT JOIN firsts fi ON fi.k = f.k
),
ids AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM shop_member) + row_number() OVER (ORDER BY seq) AS member_id
    FROM decided WHERE outcome = 'accepted'
)
SELECT d.seq, d.outcome, ids.member_id, d.email,
       CASE WHEN d.outcome = 'accepted' THEN date_trunc('second', d.posted_at) END AS created_at
FROM decided d LEFT JOIN ids ON ids.seq = d.seq
"""

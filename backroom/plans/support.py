"""Support reports over the message table.

Messages of an inquiry are ordered by created_at, ties by id. Senders are
compared trimmed and lower-cased ("Admin" is an admin). Per-inquiry facts that
need no neighbour (counts, first and last message) come from grouped
aggregates, which combine map-side and stay cheap for an inquiry holding a
large share of all messages; only the history and response times need the
previous message, and take it from windows over time chunks of each inquiry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.functions.text import norm
from backroom.functions.times import seconds_between
from backroom.operators.sequence import number_within
from backroom.sources.tables import Tables

_ORDER = ["created_at", "id"]


def _seconds(start, end):
    return seconds_between(start, end)


def _history(spark: SparkSession, root: str) -> DataFrame:
    m = Tables(spark, root).shop_message.select(
        "inquiry_id", "id", "created_at", "admin_id", norm("sender_type").alias("sender"))
    return number_within(m, "inquiry_id", _ORDER, ["created_at", "sender"])


def support_history(spark: SparkSession, root: str) -> DataFrame:
    """Every message numbered within its inquiry, with seconds since the previous one.

    Numbering runs per time chunk of an inquiry (see `number_within`), so one
    very long conversation is spread over many tasks.
    """
    return _history(spark, root).select(
        "inquiry_id", F.col("id").alias("message_id"), "n", F.col("sender").alias("sender_type"),
        "admin_id", "created_at", _seconds(F.col("prev_created_at"), F.col("created_at")).alias("gap_seconds"))


def support_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per staff id: replies to member messages, mean and longest response time."""
    h = _history(spark, root).select(
        "admin_id", "sender", F.col("prev_sender"),
        _seconds(F.col("prev_created_at"), F.col("created_at")).alias("gap"))
    return (
        h.where((F.col("sender") == "admin") & (F.col("prev_sender") == "member"))
        .groupBy("admin_id")
        .agg(F.count(F.lit(1)).alias("replies"), F.avg("gap").alias("avg_seconds"),
             F.max("gap").alias("max_seconds"))
    )


def support_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per staff id and week: replies sent and inquiries touched.

    Staff messages are those whose sender_type, trimmed and lower-cased, is
    "admin"; the week is the Monday-starting week of created_at. admin_id NULL
    forms its own group. Columns: admin_id, week (its Monday), replies,
    inquiries (distinct inquiry ids).
    """
    m = Tables(spark, root).shop_message.where(norm("sender_type") == "admin")
    day = F.to_date("created_at")
    monday = F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
    return (m.groupBy("admin_id", monday.alias("week"))
            .agg(F.count(F.lit(1)).alias("replies"), F.countDistinct("inquiry_id").alias("inquiries")))


def support_queue(spark: SparkSession, root: str) -> DataFrame:
    """Inquiries whose latest message came from the member, awaiting a staff reply."""
    m = Tables(spark, root).shop_message.select(
        "inquiry_id", "id", "created_at", (norm("sender_type") == "member").alias("is_member"))
    pos = F.struct(*_ORDER)
    per = m.groupBy("inquiry_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by(F.struct("id", "created_at", "is_member"), pos).alias("last"),
        F.max(F.when(~F.col("is_member"), pos)).alias("last_staff"),
    ).where(F.col("last.is_member"))
    unanswered = (
        m.where(F.col("is_member")).join(per.select("inquiry_id", "last_staff"), "inquiry_id")
        .where(F.col("last_staff").isNull() | (pos > F.col("last_staff")))
        .groupBy("inquiry_id").agg(F.count(F.lit(1)).alias("unanswered"))
    )
    return per.join(unanswered, "inquiry_id", "left").select(
        "inquiry_id", F.col("last.id").alias("last_message_id"),
        F.col("last.created_at").alias("last_message_at"), "messages",
        F.coalesce("unanswered", F.lit(0)).alias("unanswered"))


def support_inquiry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per inquiry: duration, messages per side, wait for the first staff reply, characters."""
    m = Tables(spark, root).shop_message.select(
        "inquiry_id", "id", "created_at", norm("sender_type").alias("sender"), "content")
    pos = F.struct(*_ORDER)
    per = m.groupBy("inquiry_id").agg(
        F.min("created_at").alias("opened_at"), F.max("created_at").alias("last_at"),
        F.count(F.when(F.col("sender") == "member", 1)).alias("member_messages"),
        F.count(F.when(F.col("sender") == "admin", 1)).alias("admin_messages"),
        F.min(pos).alias("first"),
        F.sum(F.length("content")).cast("long").alias("chars"),
    )
    first_reply = (
        m.where(F.col("sender") == "admin").join(per.select("inquiry_id", "first"), "inquiry_id")
        .where(pos > F.col("first"))
        .groupBy("inquiry_id")
        .agg(F.min("created_at").alias("reply_at"), F.first("first.created_at").alias("first_at"))
        .select("inquiry_id", _seconds(F.col("first_at"), F.col("reply_at")).alias("first_reply_seconds"))
    )
    return per.join(first_reply, "inquiry_id", "left").select(
        "inquiry_id", "opened_at", "last_at", "member_messages", "admin_messages",
        "first_reply_seconds", "chars")


_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

SUPPORT_HISTORY_SQL = f"""
SELECT inquiry_id, id AS message_id,
       CAST(row_number() OVER w AS INTEGER) AS n, {_NORM.format('sender_type')} AS sender_type,
       admin_id, created_at,
       CAST(date_diff('second', lag(created_at) OVER w, created_at) AS BIGINT) AS gap_seconds
FROM shop_message
WINDOW w AS (PARTITION BY inquiry_id ORDER BY created_at, id)
"""

SUPPORT_RESPONSE_TIMES_SQL = f"""
WITH h AS (
    SELECT admin_id, {_NORM.format('sender_type')} AS sender,
           lag({_NORM.format('sender_type')}) OVER w AS prev_sender,
           date_diff('second', lag(created_at) OVER w, created_at) AS gap
    FROM shop_message
    WINDOW w AS (PARTITION BY inquiry_id ORDER BY created_at, id)
)
SELECT admin_id, count(*) AS replies, avg(gap) AS avg_seconds, CAST(max(gap) AS BIGINT) AS max_seconds
FROM h WHERE sender = 'admin' AND prev_sender = 'member'
GROUP BY admin_id
"""

SUPPORT_QUEUE_SQL = f"""
WITH m AS (
    SELECT inquiry_id, id, created_at, {_NORM.format('sender_type')} = 'member' AS is_member,
           row_number() OVER (PARTITION BY inquiry_id ORDER BY created_at DESC, id DESC) AS back,
           count(*) OVER (PARTITION BY inquiry_id) AS messages
    FROM shop_message
),
last_staff AS (SELECT inquiry_id, min(back) AS back FROM m WHERE NOT is_member GROUP BY inquiry_id)
SELECT m.inquiry_id, m.id AS last_message_id, m.created_at AS last_message_at, m.messages,
       (SELECT count(*) FROM m m2 WHERE m2.inquiry_id = m.inquiry_id AND m2.is_member
          AND m2.back < coalesce((SELECT back FROM last_staff s WHERE s.inquiry_id = m.inquiry_id), 1e18)) AS unanswered
FROM m WHERE m.back = 1 AND m.is_member
"""

SUPPORT_INQUIRY_SUMMARY_SQL = f"""
WITH m AS (
    SELECT inquiry_id, id, created_at, {_NORM.format('sender_type')} AS sender, content,
           row_number() OVER (PARTITION BY inquiry_id ORDER BY created_at, id) AS n
    FROM shop_message
),
first_msg AS (SELECT inquiry_id, created_at FROM m WHERE n = 1),
reply AS (SELECT inquiry_id, min(n) AS n FROM m WHERE sender = 'admin' AND n > 1 GROUP BY inquiry_id)
SELECT m.inquiry_id, min(m.created_at) AS opened_at, max(m.created_at) AS last_at,
       count(*) FILTER (WHERE m.sender = 'member') AS member_messages,
       count(*) FILTER (WHERE m.sender = 'admin') AS admin_messages,
       CAST(date_diff('second', any_value(f.created_at),
            any_value((SELECT r2.created_at FROM m r2 JOIN reply r ON r.inquiry_id = r2.inquiry_id AND r.n = r2.n
                       WHERE r2.inquiry_id = m.inquiry_id))) AS BIGINT) AS first_reply_seconds,
       CAST(sum(length(m.content)) AS BIGINT) AS chars
FROM m JOIN first_msg f ON f.inquiry_id = m.inquiry_id
GROUP BY m.inquiry_id
"""

SUPPORT_WORKLOAD_SQL = f"""
SELECT admin_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS replies,
       count(DISTINCT inquiry_id) AS inquiries
FROM shop_message WHERE {_NORM.format('sender_type')} = 'admin'
GROUP BY 1, 2
"""

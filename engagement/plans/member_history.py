"""Jobs over the membership exports: typed scans, the event log, status, censoring, gaps
and padded sequences. Each takes ``(spark, folder)`` where the folder holds the exports
``visit_log``, ``churn_notices`` and ``membership_txns`` as Parquet tables.

Every job has a reference statement in SQL (``*_SQL``) over the same exports, built on the
event log in ``member_events.sql``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import new_run_dir, stored_table
from engagement.functions.timeparse import (
    has_single_space_before_hour,
    parse_date_text,
    parse_datetime_text,
)
from engagement.operators import histories as H
from engagement.plans.sqlfiles import load_sql
from engagement.settings import ChurnSettings
from engagement.sources import membership as M
from engagement.sources.tables import read_table

MEMBER_EVENTS_SQL = load_sql("member_events")
DEFAULTS = ChurnSettings()


def exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "visit_log"),
        read_table(spark, folder, "churn_notices"),
        read_table(spark, folder, "membership_txns"),
    )


def member_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of the three exports; copies of a line are still present."""
    return M.accepted_member_events(*exports(spark, folder))


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the three exports with the ``reason`` to reject them, null if accepted; written
    once, since parsing the times costs more than reading them back."""
    return stored_table(M.typed_member_events(*exports(spark, folder)))


def parsed_events(spark: SparkSession, folder: str) -> DataFrame:
    """``member_events``, written once: for jobs that read the events more than once, such as for
    the cutoff and for the histories."""
    return stored_table(member_events(spark, folder))


# --- scans -------------------------------------------------------------------------------

def scan_visit_events(spark: SparkSession, folder: str) -> DataFrame:
    return M.scan_visit_events(read_table(spark, folder, "visit_log"))


SCAN_VISIT_EVENTS_SQL = """
SELECT line_no, membership_id,
       try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p') AS ts,
       'wash' AS event_type
FROM (SELECT DISTINCT line_no, membership_id, created_at FROM visit_log)
"""


def scan_churn_events(spark: SparkSession, folder: str) -> DataFrame:
    return M.scan_churn_events(read_table(spark, folder, "churn_notices"))


SCAN_CHURN_EVENTS_SQL = """
SELECT line_no, membership_id, try_strptime(churn_date, '%m/%d/%Y') AS ts, churn_type AS event_type,
       coalesce(churn_type IN ('expired', 'terminated'), false)
         AND try_strptime(churn_date, '%m/%d/%Y') IS NOT NULL AS valid
FROM (SELECT DISTINCT line_no, membership_id, churn_date, churn_type FROM churn_notices)
"""


def scan_membership_events(spark: SparkSession, folder: str) -> DataFrame:
    return M.scan_membership_events(read_table(spark, folder, "membership_txns"))


SCAN_MEMBERSHIP_EVENTS_SQL = """
SELECT line_no, membership_id, ts, event_type,
       ts IS NOT NULL AND coalesce(event_type IN ('new membership', 'rejoin membership',
           'renewed membership', 'wash', 'expired', 'terminated'), false) AS valid
FROM (
    SELECT line_no, membership_id,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p') AS ts,
           transaction_category AS event_type
    FROM (SELECT DISTINCT line_no, membership_id, created_at, transaction_category FROM membership_txns)
)
"""


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and outcome (ok, null, bad): rows, and ok rows with one space before the hour."""
    visits, notices, purchases = exports(spark, folder)

    def outcomes(df: DataFrame, source: str, col: str, parse, timed: bool) -> DataFrame:
        d = df.select("line_no", col).dropDuplicates(["line_no"])
        text = F.col(col)
        parsed = parse(text)
        outcome = (
            F.when(text.isNull(), F.lit("null")).when(parsed.isNull(), F.lit("bad")).otherwise(F.lit("ok"))
        )
        single = (has_single_space_before_hour(text) & (outcome == "ok")) if timed else F.lit(False)
        return d.select(
            F.lit(source).alias("source"), outcome.alias("outcome"), single.alias("single")
        )

    rows = (
        outcomes(visits, "visit", "created_at", parse_datetime_text, True)
        .unionByName(outcomes(notices, "notice", "churn_date", parse_date_text, False))
        .unionByName(outcomes(purchases, "membership", "created_at", parse_datetime_text, True))
    )
    return rows.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("single")).cast("long").alias("single_space")
    )


PARSE_EVENT_TIMES_SQL = """
WITH t AS (
    SELECT 'visit' AS source, created_at AS text,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p') AS ts, true AS timed
    FROM (SELECT DISTINCT line_no, created_at FROM visit_log)
    UNION ALL
    SELECT 'notice', churn_date, try_strptime(churn_date, '%m/%d/%Y'), false
    FROM (SELECT DISTINCT line_no, churn_date FROM churn_notices)
    UNION ALL
    SELECT 'membership', created_at,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p'), true
    FROM (SELECT DISTINCT line_no, created_at FROM membership_txns)
), o AS (
    SELECT source, CASE WHEN text IS NULL THEN 'null' WHEN ts IS NULL THEN 'bad' ELSE 'ok' END AS outcome,
           timed AND ts IS NOT NULL AND regexp_matches(text, '^\\S+ \\S') AS single
    FROM t
)
SELECT source, outcome, count(*) AS n, CAST(sum(CASE WHEN single THEN 1 ELSE 0 END) AS BIGINT) AS single_space
FROM o GROUP BY source, outcome
"""


def validate_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Event-type values of notices and purchases that are not one of the six codes."""
    _, notices, purchases = exports(spark, folder)
    values = (
        notices.select("line_no", F.col("churn_type").alias("value"))
        .dropDuplicates(["line_no"])
        .withColumn("source", F.lit("notice"))
        .unionByName(
            purchases.select("line_no", F.col("transaction_category").alias("value"))
            .dropDuplicates(["line_no"])
            .withColumn("source", F.lit("membership"))
        )
    )
    return (
        values.filter(~M.is_event_type(F.col("value")))
        .groupBy("source", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


VALIDATE_EVENT_TYPES_SQL = """
SELECT source, value, count(*) AS n FROM (
    SELECT 'notice' AS source, churn_type AS value
    FROM (SELECT DISTINCT line_no, churn_type FROM churn_notices)
    UNION ALL
    SELECT 'membership', transaction_category
    FROM (SELECT DISTINCT line_no, transaction_category FROM membership_txns)
) WHERE NOT coalesce(value IN ('new membership', 'rejoin membership', 'renewed membership', 'wash',
                               'expired', 'terminated'), false)
GROUP BY source, value
"""


def membership_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and normalise the three exports; accepted rows become the event table and
    rejected rows a quarantine table, both written in one pass and read back together."""
    out = new_run_dir(spark, "membership_event_ingest")
    log = M.ingest_member_events(*exports(spark, folder))
    (
        log.withColumn(
            "table", F.when(F.col("reason").isNull(), F.lit("events")).otherwise(F.lit("quarantine"))
        )
        .write.partitionBy("table")
        .parquet(out)
    )
    return spark.read.parquet(out).select(
        "source", "line_no", "membership_id", "ts", "event_type", "reason"
    )


MEMBERSHIP_EVENT_INGEST_SQL = """
WITH raw_events AS (
    SELECT 'visit' AS source, line_no, membership_id,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p') AS ts,
           'wash' AS event_type
    FROM (SELECT DISTINCT line_no, membership_id, created_at FROM visit_log)
    UNION ALL
    SELECT 'notice', line_no, membership_id, try_strptime(churn_date, '%m/%d/%Y'), churn_type
    FROM (SELECT DISTINCT line_no, membership_id, churn_date, churn_type FROM churn_notices)
    UNION ALL
    SELECT 'membership', line_no, membership_id,
           try_strptime(regexp_replace(created_at, ' +', ' ', 'g'), '%m/%d/%Y %I:%M %p'),
           transaction_category
    FROM (SELECT DISTINCT line_no, membership_id, created_at, transaction_category FROM membership_txns)
)
SELECT source, line_no, membership_id, ts, event_type,
       CASE WHEN membership_id IS NULL OR membership_id = '' THEN 'missing_id'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN NOT coalesce(event_type IN ('new membership', 'rejoin membership', 'renewed membership',
                                              'wash', 'expired', 'terminated'), false) THEN 'bad_type'
       END AS reason
FROM raw_events
"""


# --- member-level aggregates --------------------------------------------------------------

def encode_event_types(spark: SparkSession, folder: str) -> DataFrame:
    ev = member_events(spark, folder).dropDuplicates(["source", "line_no"])
    return ev.select("source", "line_no", "membership_id", H.event_code(F.col("event_type")).alias("code"))


ENCODE_EVENT_TYPES_SQL = MEMBER_EVENTS_SQL + """
SELECT source, line_no, membership_id, code FROM member_events
"""


def member_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's whole history in event order as ``(ts, event_type)`` structs.

    The output is one array per member by definition, so a member's history is collected in
    one task; sequence jobs use ``tail_sequences`` instead, which never does that.
    """
    # Copies of a line are identical structs, so the set drops them inside the one
    # member-keyed aggregation (also on the map side) instead of a separate shuffle.
    ev = member_events(spark, folder)
    grouped = ev.groupBy("membership_id").agg(
        F.sort_array(F.collect_set(H.last_event_struct())).alias("_evs")
    )
    return grouped.select(
        "membership_id",
        F.transform(
            "_evs", lambda e: F.struct(e["ts"].alias("ts"), e["event_type"].alias("event_type"))
        ).alias("events"),
        F.size("_evs").alias("n_events"),
    )


MEMBER_TIMELINES_SQL = MEMBER_EVENTS_SQL + """
SELECT membership_id,
       list({'ts': ts, 'event_type': event_type} ORDER BY ts, src_rank, line_no) AS events,
       CAST(count(*) AS INTEGER) AS n_events
FROM member_events GROUP BY membership_id
"""


def limit_members(spark: SparkSession, folder: str, limit: int = 0) -> DataFrame:
    ev = H.limit_members(member_events(spark, folder), limit)
    status = H.member_status(ev)
    return status.select("membership_id", "n_events")


LIMIT_MEMBERS_SQL = MEMBER_EVENTS_SQL + """
SELECT membership_id, count(*) AS n_events FROM member_events GROUP BY membership_id
"""


def observation_cutoff(spark: SparkSession, folder: str, days_out: int = DEFAULTS.days_out) -> DataFrame:
    return H.observation_cutoff(member_events(spark, folder), days_out)


OBSERVATION_CUTOFF_SQL = MEMBER_EVENTS_SQL + """
SELECT last_ts, cutoff FROM member_cutoff
"""


def member_status(spark: SparkSession, folder: str) -> DataFrame:
    return H.last_status(member_events(spark, folder))


MEMBER_STATUS_SQL = MEMBER_EVENTS_SQL + """
SELECT DISTINCT membership_id,
       CASE WHEN last_type IN ('expired', 'terminated') THEN last_type ELSE 'active' END AS status
FROM ordered_events
"""


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return H.status_counts(H.last_status(member_events(spark, folder)))


STATUS_COUNTS_SQL = MEMBER_EVENTS_SQL + """
, statuses AS (
    SELECT DISTINCT membership_id,
           CASE WHEN last_type IN ('expired', 'terminated') THEN last_type ELSE 'active' END AS status
    FROM ordered_events
)
SELECT s.status, CAST(count(m.membership_id) AS BIGINT) AS n
FROM (VALUES ('active'), ('expired'), ('terminated')) s(status)
LEFT JOIN statuses m ON m.status = s.status
GROUP BY s.status
"""


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    return H.churn_labels(H.last_status(member_events(spark, folder)))


CHURN_LABELS_SQL = MEMBER_EVENTS_SQL + """
SELECT DISTINCT membership_id, CAST(CASE WHEN last_type = 'terminated' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ordered_events WHERE last_type <> 'expired'
"""


# --- per-event history jobs ---------------------------------------------------------------

def censored_events(
    spark: SparkSession, folder: str, settings: ChurnSettings = DEFAULTS
) -> DataFrame:
    events = parsed_events(spark, folder)
    cutoff = H.observation_cutoff(events, settings.days_out)
    annotated = H.annotate_histories(events, settings.bucket_seconds, cutoff=cutoff)
    return H.censor_histories(annotated)


def censor_histories(spark: SparkSession, folder: str, days_out: int = DEFAULTS.days_out) -> DataFrame:
    kept = censored_events(spark, folder, ChurnSettings(days_out=days_out))
    return kept.select("membership_id", "source", "line_no", "ts", "event_type", "label")


CENSOR_HISTORIES_SQL = MEMBER_EVENTS_SQL + """
SELECT membership_id, source, line_no, ts, event_type, CAST(label AS INTEGER) AS label FROM censored_events
"""


def filter_short_histories(
    spark: SparkSession, folder: str, min_events: int = DEFAULTS.min_events
) -> DataFrame:
    events = parsed_events(spark, folder)
    counts = H.censored_counts(events, H.observation_cutoff(events, DEFAULTS.days_out))
    return H.filter_short_histories(counts, min_events).select("membership_id", F.col("n_kept").alias("n_events"), "label")


FILTER_SHORT_HISTORIES_SQL = MEMBER_EVENTS_SQL + """
SELECT DISTINCT membership_id, CAST(n_kept AS BIGINT) AS n_events, CAST(label AS INTEGER) AS label
FROM prepared_events
"""


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    annotated = H.annotate_histories(parsed_events(spark, folder), DEFAULTS.bucket_seconds)
    return annotated.select(
        "source", "line_no", "membership_id", H.gap_seconds(F.col("ts"), F.col("prev_ts")).alias("gap_s")
    )


EVENT_GAPS_SQL = MEMBER_EVENTS_SQL + """
SELECT source, line_no, membership_id,
       CAST(CASE WHEN prev_ts IS NULL THEN 0
            ELSE trunc(date_diff('microsecond', prev_ts, ts) / 1000000) END AS BIGINT) AS gap_s
FROM ordered_events
"""


def pad_sequences(spark: SparkSession, folder: str, max_len: int = DEFAULTS.max_len) -> DataFrame:
    """Last ``max_len`` codes and raw gaps of every member, left-padded; no censoring."""
    annotated = H.annotate_histories(parsed_events(spark, folder), DEFAULTS.bucket_seconds)
    rows = annotated.withColumn("gap_s", H.gap_seconds(F.col("ts"), F.col("prev_ts")))
    return H.tail_sequences(rows, "n_events", "gap_s", max_len, ["membership_id"])


PAD_SEQUENCES_SQL = MEMBER_EVENTS_SQL + """
, tails AS (
    SELECT membership_id,
           list(code ORDER BY pos) FILTER (WHERE pos >= n_events - 50) AS codes,
           list(CAST(CASE WHEN prev_ts IS NULL THEN 0
                ELSE trunc(date_diff('microsecond', prev_ts, ts) / 1000000) END AS DOUBLE) ORDER BY pos)
                FILTER (WHERE pos >= n_events - 50) AS gaps
    FROM ordered_events GROUP BY membership_id
)
SELECT membership_id,
       list_concat(list_resize(CAST([] AS SMALLINT[]), 50 - len(codes), CAST(0 AS SMALLINT)), codes) AS event_codes,
       list_concat(list_resize(CAST([] AS DOUBLE[]), 50 - len(gaps), CAST(0 AS DOUBLE)), gaps) AS gaps
FROM tails
"""

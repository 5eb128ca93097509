"""Readers of the three membership exports: visits, churn notices and membership purchases.

Each export line carries ``line_no``; a line loaded twice appears as identical rows with the
same ``line_no``. Times arrive as text and are parsed strictly (see ``functions.timeparse``).

* ``scan_*`` give one row per distinct line, with null times where the text is unreadable.
* ``typed_member_events`` is the union of all three with a rejection ``reason`` per row,
  duplicates still present; member-level operators remove copies inside their own shuffle
  (``operators.histories``), so the event log costs no extra shuffle.
* ``ingest_member_events`` is the deduplicated, validated log with a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagement.functions.timeparse import parse_date_text, parse_datetime_text
from engagement.settings import EVENT_TYPES

CHURN_TYPES = ("expired", "terminated")


def is_event_type(col: Column) -> Column:
    """True only for one of the six event types, exactly (case and spaces count)."""
    return F.coalesce(col.isin(*EVENT_TYPES), F.lit(False))


def scan_visit_events(visit_log: DataFrame) -> DataFrame:
    """One wash event per distinct visit line."""
    return (
        visit_log.select("line_no", "membership_id", "created_at")
        .dropDuplicates(["line_no"])
        .select(
            "line_no",
            "membership_id",
            parse_datetime_text(F.col("created_at")).alias("ts"),
            F.lit("wash").alias("event_type"),
        )
    )


def scan_churn_events(churn_notices: DataFrame) -> DataFrame:
    """One churn event per distinct notice line, at midnight of the churn date."""
    ts = parse_date_text(F.col("churn_date"))
    return (
        churn_notices.select("line_no", "membership_id", "churn_date", "churn_type")
        .dropDuplicates(["line_no"])
        .select(
            "line_no",
            "membership_id",
            ts.alias("ts"),
            F.col("churn_type").alias("event_type"),
            (F.coalesce(F.col("churn_type").isin(*CHURN_TYPES), F.lit(False)) & ts.isNotNull()).alias(
                "valid"
            ),
        )
    )


def scan_membership_events(membership_txns: DataFrame) -> DataFrame:
    """One event per distinct membership purchase line; any of the six types is accepted."""
    ts = parse_datetime_text(F.col("created_at"))
    return (
        membership_txns.select("line_no", "membership_id", "created_at", "transaction_category")
        .dropDuplicates(["line_no"])
        .select(
            "line_no",
            "membership_id",
            ts.alias("ts"),
            F.col("transaction_category").alias("event_type"),
            (ts.isNotNull() & is_event_type(F.col("transaction_category"))).alias("valid"),
        )
    )


def rejection_reason(membership_id: Column, ts: Column, event_type: Column) -> Column:
    return (
        F.when(membership_id.isNull() | (membership_id == F.lit("")), F.lit("missing_id"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~is_event_type(event_type), F.lit("bad_type"))
    )


def typed_member_events(
    visit_log: DataFrame, churn_notices: DataFrame, membership_txns: DataFrame
) -> DataFrame:
    """``source, line_no, membership_id, ts, event_type, reason``; copies not yet removed."""
    visits = visit_log.select(
        F.lit("visit").alias("source"),
        "line_no",
        "membership_id",
        parse_datetime_text(F.col("created_at")).alias("ts"),
        F.lit("wash").alias("event_type"),
    )
    notices = churn_notices.select(
        F.lit("notice").alias("source"),
        "line_no",
        "membership_id",
        parse_date_text(F.col("churn_date")).alias("ts"),
        F.col("churn_type").alias("event_type"),
    )
    purchases = membership_txns.select(
        F.lit("membership").alias("source"),
        "line_no",
        "membership_id",
        parse_datetime_text(F.col("created_at")).alias("ts"),
        F.col("transaction_category").alias("event_type"),
    )
    union = visits.unionByName(notices).unionByName(purchases)
    return union.withColumn(
        "reason", rejection_reason(F.col("membership_id"), F.col("ts"), F.col("event_type"))
    )


def accepted_member_events(
    visit_log: DataFrame, churn_notices: DataFrame, membership_txns: DataFrame
) -> DataFrame:
    """Valid events, copies still present: ``source, line_no, membership_id, ts, event_type``."""
    typed = typed_member_events(visit_log, churn_notices, membership_txns)
    return typed.filter(F.col("reason").isNull()).drop("reason")


def ingest_member_events(
    visit_log: DataFrame, churn_notices: DataFrame, membership_txns: DataFrame
) -> DataFrame:
    """One row per distinct (source, line_no) with its rejection reason (null when accepted)."""
    typed = typed_member_events(visit_log, churn_notices, membership_txns)
    return typed.dropDuplicates(["source", "line_no"])

"""Reports that watch the churn service: how late retries arrive, how the scoring inputs move
from month to month, and how many members of each joining month stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagement.functions.ranking import running_totals
from engagement.functions.storage import cut_lineage
from engagement.operators import histories as H
from engagement.plans.member_history import DEFAULTS, MEMBER_EVENTS_SQL, member_events, parsed_events
from engagement.settings import EVENT_CODES
from engagement.sources.tables import read_table

PERMILLES = (500, 900, 990, 999, 1000)
GAP_PERCENTS = (50, 90, 99)


def retry_delays(spark: SparkSession, folder: str) -> DataFrame:
    """``permille, delay_s, retries``: the delay that so many thousandths of all retries do not
    exceed, counted from the first request of the same id. It shows how long the request
    stream must remember ids."""
    sent = read_table(spark, folder, "score_requests").groupBy("request_id", "received_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.min("received_at").over(Window.partitionBy("request_id"))
    late = sent.select(
        (F.col("received_at") - first).cast("interval second").cast("decimal(18,6)").cast("double").alias("delay_s"),
        (F.col("n") - (F.col("received_at") == first).cast("long")).alias("retries"),
    )
    by_delay = late.where("retries > 0").groupBy("delay_s").agg(F.sum("retries").alias("retries"))
    reached = running_totals(by_delay, [F.col("delay_s")], ["retries"])
    total = reached.agg(F.max("cum_retries").alias("_all"))
    rows = [
        F.struct(
            F.lit(p).alias("permille"),
            F.min(F.when(F.col("cum_retries") * 1000 >= F.col("_all") * p, F.col("delay_s"))).alias("delay_s"),
            F.coalesce(F.max("_all"), F.lit(0)).cast("long").alias("retries"),
        )
        for p in PERMILLES
    ]
    return reached.crossJoin(F.broadcast(total)).agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


RETRY_DELAYS_SQL = """
WITH sent AS (
    SELECT date_diff('microsecond', min(received_at) OVER (PARTITION BY request_id), received_at) / 1e6 AS delay,
           row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS place
    FROM score_requests
), ranked AS (
    SELECT delay, count(*) OVER (ORDER BY delay RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           count(*) OVER () AS n
    FROM sent WHERE place > 1
)
SELECT p.permille, min(delay) FILTER (WHERE upto * 1000 >= p.permille * n) AS delay_s, count(delay) AS retries
FROM (VALUES (500), (900), (990), (999), (1000)) p(permille) LEFT JOIN ranked ON true
GROUP BY p.permille
"""


def _month(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def churn_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """``month, feature, value``: shares of the event types and quantiles of the gaps, over the
    events of members who were active at the end of the month.

    Events are first counted by month, type and gap. Gaps are no longer than the time span, so
    what is ranked afterwards does not grow with the members.
    """
    parsed = parsed_events(spark, folder)
    events = H.annotate_histories(parsed, DEFAULTS.bucket_seconds).withColumn("month", _month("ts"))
    # Copies of a line cannot change the last event.
    last = parsed.groupBy("membership_id", _month("ts").alias("month")).agg(F.max(H.last_event_struct()).alias("_last"))
    active = last.where(H.status_of(F.col("_last.event_type")) == "active").select("membership_id", "month")
    counts = cut_lineage(
        events.join(active, ["membership_id", "month"], "left_semi")
        .groupBy("month", "event_type", H.gap_seconds(F.col("ts"), F.col("prev_ts")).alias("gap_s"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shares = counts.groupBy("month").agg(F.array(*[
        F.struct(
            F.lit(name).alias("feature"),
            (F.sum(F.when(F.col("event_type") == name, F.col("n")).otherwise(0)) / F.sum("n")).alias("value"),
        )
        for name in EVENT_CODES
    ]).alias("_rows"))
    month = Window.partitionBy("month")
    ranked = counts.groupBy("month", "gap_s").agg(F.sum("n").alias("n")).select(
        "month", "gap_s", F.sum("n").over(month.orderBy("gap_s")).alias("_upto"), F.sum("n").over(month).alias("_all")
    )
    gaps = ranked.groupBy("month").agg(F.array(*[
        F.struct(
            F.lit(f"gap_p{p}").alias("feature"),
            F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("gap_s"))).cast("double").alias("value"),
        )
        for p in GAP_PERCENTS
    ]).alias("_rows"))
    return shares.unionByName(gaps).select("month", F.inline("_rows"))


CHURN_FEATURE_DRIFT_SQL = MEMBER_EVENTS_SQL + """
, monthly AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month, event_type,
           CASE WHEN prev_ts IS NULL THEN 0 ELSE trunc(date_diff('microsecond', prev_ts, ts) / 1000000) END AS gap,
           last_value(event_type) OVER (PARTITION BY membership_id, date_trunc('month', ts) ORDER BY ts, src_rank, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS month_last
    FROM ordered_events
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY month ORDER BY gap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
           count(*) OVER (PARTITION BY month) AS n
    FROM monthly WHERE month_last NOT IN ('expired', 'terminated')
)
SELECT month, t.feature, CAST(count(*) FILTER (WHERE event_type = t.feature) AS DOUBLE) / count(*) AS value
FROM kept, (VALUES ('new membership'), ('rejoin membership'), ('renewed membership'), ('wash'), ('expired'), ('terminated')) t(feature)
GROUP BY month, t.feature
UNION ALL
SELECT month, 'gap_p' || p, CAST(min(gap) FILTER (WHERE upto * 100 >= p * n) AS DOUBLE)
FROM kept, (VALUES (50), (90), (99)) t(p) GROUP BY month, p
"""


def membership_retention(spark: SparkSession, folder: str) -> DataFrame:
    """``cohort, month, members, active, retention``: of the members who joined in a month, how
    many are active at the end of each later month.

    Each member adds one change (+1, 0 or -1) per month with events; running sums of these give
    the active members, so nothing is repeated for months in which a member did nothing.
    """
    last = member_events(spark, folder).groupBy("membership_id", _month("ts").alias("month")).agg(
        F.max(H.last_event_struct()).alias("_last")
    )
    member = Window.partitionBy("membership_id")
    active = (H.status_of(F.col("_last.event_type")) == "active").cast("long")
    changes = cut_lineage(
        last.withColumn("_active", active)
        .select(
            F.min("month").over(member).alias("cohort"), "month",
            (F.col("_active") - F.lag("_active", 1, 0).over(member.orderBy("month"))).alias("_change"),
        )
        .groupBy("cohort", "month")
        .agg(F.sum("_change").alias("_change"), F.count(F.lit(1)).alias("_n"))
    )
    months = changes.select(F.col("month").alias("_month")).distinct()
    # A member's first month is its cohort, so the rows on the diagonal count the members.
    cohorts = changes.where("cohort = month").select("cohort", F.col("_n").alias("members"))
    grid = cohorts.join(F.broadcast(months), F.col("_month") >= F.col("cohort")).withColumnRenamed("_month", "month")
    so_far = F.sum(F.coalesce("_change", F.lit(0))).over(Window.partitionBy("cohort").orderBy("month"))
    return grid.join(changes.drop("_n"), ["cohort", "month"], "left").withColumn("active", so_far).select(
        "cohort", "month", "members", "active", (F.col("active") / F.col("members")).alias("retention")
    )


MEMBERSHIP_RETENTION_SQL = MEMBER_EVENTS_SQL + """
, months AS (SELECT DISTINCT date_trunc('month', ts) AS month FROM member_events),
firsts AS (SELECT membership_id, date_trunc('month', min(ts)) AS cohort FROM member_events GROUP BY membership_id),
latest AS (
    SELECT f.membership_id, f.cohort, m.month, max(e.pos) AS pos
    FROM firsts f JOIN months m ON m.month >= f.cohort
    JOIN ordered_events e ON e.membership_id = f.membership_id AND e.ts < m.month + INTERVAL 1 MONTH
    GROUP BY f.membership_id, f.cohort, m.month
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(month AS DATE) AS month, count(*) AS members,
       count(*) FILTER (WHERE event_type NOT IN ('expired', 'terminated')) AS active,
       count(*) FILTER (WHERE event_type NOT IN ('expired', 'terminated')) / count(*) AS retention
FROM latest JOIN ordered_events USING (membership_id, pos) GROUP BY cohort, month
"""

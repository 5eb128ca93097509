"""Member histories: order, status, censoring, gaps and fixed-length sequences.

Event order is (time, source rank, line_no): at equal times visits come before notices and
notices before membership purchases. One fleet member may hold a large share of all
visits, so nothing here puts a whole member into one task:

* Status, counts and the last event are partial aggregations (map-side combine).
* Per-event positions and previous times of ordinary members come from one shuffle by member.
  Those of members with very many events are computed inside (member, time bucket)
  partitions. A small per-bucket summary table carries what crosses bucket edges
  (rows before, last time of the previous bucket, member totals); a member has at most
  one summary row per bucket, so even the fleet member's summary is bounded by the time
  span, not by its row count.
* Sequences keep only the last ``max_len`` events of each member before collecting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagement.functions.skew import MIN_HEAVY_ROWS, find_heavy_keys, has_no_keys
from engagement.functions.storage import stored_table
from engagement.functions.timeparse import seconds_between
from engagement.settings import CUTOFF_FLOOR, EVENT_CODES, SOURCE_RANK

EPOCH_TEXT = "2000-01-01 00:00:00"


def source_rank(source: Column) -> Column:
    expr = None
    for name, rank in SOURCE_RANK.items():
        expr = (F.when(source == name, rank) if expr is None else expr.when(source == name, rank))
    return expr.cast("int")


def event_code(event_type: Column) -> Column:
    """Integer code of an event type (1..6); null for anything else."""
    expr = None
    for name, code in EVENT_CODES.items():
        expr = (
            F.when(event_type == name, code) if expr is None else expr.when(event_type == name, code)
        )
    return expr.cast("smallint")


def last_event_struct() -> Column:
    """A struct whose maximum is the member's last event in event order."""
    return F.struct(
        F.col("ts").alias("ts"),
        source_rank(F.col("source")).alias("src_rank"),
        F.col("line_no").alias("line_no"),
        F.col("event_type").alias("event_type"),
    )


def status_of(last_type: Column) -> Column:
    return F.when(last_type.isin("expired", "terminated"), last_type).otherwise(F.lit("active"))


def _status_of_code(last_code: Column) -> Column:
    return F.coalesce(
        *[F.when(last_code == EVENT_CODES[name], F.lit(name)) for name in ("expired", "terminated")], F.lit("active")
    )


def member_status(events: DataFrame) -> DataFrame:
    """``membership_id, status, last_event_at, n_events`` per member with an event.

    Copies of a line (same source and line_no) count once. Both aggregates combine on the
    map side, so a member with millions of events costs no more than any other key.
    """
    per_line = events.select(
        "membership_id", "source", "line_no", last_event_struct().alias("_ev")
    ).dropDuplicates(["source", "line_no"])
    agg = per_line.groupBy("membership_id").agg(
        F.max("_ev").alias("_last"), F.count(F.lit(1)).alias("n_events")
    )
    return agg.select(
        "membership_id",
        status_of(F.col("_last.event_type")).alias("status"),
        F.col("_last.ts").alias("last_event_at"),
        F.col("n_events").cast("long").alias("n_events"),
    )


def last_status(events: DataFrame) -> DataFrame:
    """``membership_id, status``. Copies of a line cannot change the last event, so one
    aggregation by member is enough."""
    last = events.groupBy("membership_id").agg(F.max(last_event_struct()).alias("_last"))
    return last.select("membership_id", status_of(F.col("_last.event_type")).alias("status"))


def status_counts(status: DataFrame) -> DataFrame:
    """Members per status; all three statuses appear, with 0 when none has it."""
    spark = status.sparkSession
    names = spark.createDataFrame([("active",), ("expired",), ("terminated",)], "status string")
    counts = status.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return names.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def churn_labels(status: DataFrame) -> DataFrame:
    """Label 1 for terminated and 0 for active members; expired members are left out."""
    return status.filter(F.col("status") != "expired").select(
        "membership_id", F.when(F.col("status") == "terminated", 1).otherwise(0).cast("int").alias("label")
    )


def observation_cutoff(events: DataFrame, days_out: int) -> DataFrame:
    """One row: ``last_ts`` (latest event time, at least 2000-01-01) and ``cutoff``."""
    floor = F.lit(CUTOFF_FLOOR).cast("timestamp_ntz")
    last = events.agg(F.max("ts").alias("_mx")).select(
        F.greatest(F.coalesce(F.col("_mx"), floor), floor).alias("last_ts")
    )
    return last.withColumn("cutoff", F.col("last_ts") - F.expr(f"INTERVAL {int(days_out)} DAYS"))


def limit_members(events: DataFrame, limit: int | None) -> DataFrame:
    """Keep all events of the first ``limit`` members by id; 0 or None keeps everyone."""
    if not limit:
        return events
    ids = events.select("membership_id").distinct().orderBy("membership_id").limit(int(limit))
    # ``limit`` rows at most, so the semi-join broadcasts a bounded table.
    return events.join(F.broadcast(ids), "membership_id", "left_semi")


def annotate_histories(
    events: DataFrame, bucket_seconds: int = 3600, cutoff: DataFrame | None = None, heavy_rows: int = MIN_HEAVY_ROWS
) -> DataFrame:
    """Each distinct event with its place in the member's history.

    Adds ``src_rank``, ``pos`` (0-based position), ``prev_ts`` (previous event's time, null
    for the first), ``n_events``, ``status``, ``code``, and when ``cutoff`` (one row with
    a ``cutoff`` column) is given, ``cutoff`` and ``n_before_cutoff``. Members with
    ``heavy_rows`` events or more are ordered by time buckets. ``events`` is read more than once.
    """
    ev = events.where(F.col("membership_id").isNotNull() & F.col("ts").isNotNull()).select(
        "membership_id", "source", "line_no", "ts", "event_type",
        source_rank(F.col("source")).alias("src_rank"),
        event_code(F.col("event_type")).alias("code"),
        F.floor(
            F.timestamp_diff("SECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col("ts")) / F.lit(float(bucket_seconds))
        ).cast("long").alias("bucket"),
    )
    heavy = find_heavy_keys(events.where(F.col("membership_id").isNotNull()), "membership_id", min_rows=heavy_rows)
    if has_no_keys(heavy):
        return _in_members(ev, cutoff)
    names = F.broadcast(heavy)
    return _in_members(ev.join(names, "membership_id", "left_anti"), cutoff).unionByName(
        _in_buckets(ev.join(names, "membership_id", "left_semi"), cutoff)
    )


def _distinct_lines(ev: DataFrame, cutoff: DataFrame | None) -> DataFrame:
    ev = ev.dropDuplicates(["membership_id", "bucket", "source", "line_no"])
    return ev if cutoff is None else ev.crossJoin(F.broadcast(cutoff.select("cutoff")))


def _in_members(ev: DataFrame, cutoff: DataFrame | None) -> DataFrame:
    """Members of ordinary size: one shuffle by member gives everything."""
    ordered = Window.partitionBy("membership_id").orderBy("ts", "src_rank", "line_no")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {"n_events": F.count(F.lit(1)), "_last_code": F.last("code")}
    if cutoff is not None:
        totals["n_before_cutoff"] = F.count(F.when(F.col("ts") < F.col("cutoff"), 1))
    return (
        _distinct_lines(ev.repartition("membership_id"), cutoff)
        .select(
            "*", (F.row_number().over(ordered) - 1).cast("long").alias("pos"), F.lag("ts").over(ordered).alias("prev_ts"),
            *[total.over(whole).alias(name) for name, total in totals.items()],
        )
        .withColumn("status", _status_of_code(F.col("_last_code")))
        .drop("bucket", "_last_code")
    )


def _in_buckets(ev: DataFrame, cutoff: DataFrame | None) -> DataFrame:
    """Members with very many events: ordered inside time buckets, which a summary table of one
    row for each bucket links."""
    ev = _distinct_lines(ev.repartition("membership_id", "bucket"), cutoff)
    in_bucket = Window.partitionBy("membership_id", "bucket").orderBy("ts", "src_rank", "line_no")
    ev = ev.withColumn("_rn", F.row_number().over(in_bucket) - 1).withColumn("_prev_in", F.lag("ts").over(in_bucket))
    # Read twice below (summary and join back), and few columns of it for the summary.
    ev = stored_table(ev)
    sums = [F.count(F.lit(1)).alias("_cnt"), F.max(F.struct("ts", "src_rank", "line_no", "code")).alias("_last_b")]
    if cutoff is not None:
        sums.append(F.count(F.when(F.col("ts") < F.col("cutoff"), 1)).alias("_cnt_cut"))
    by_bucket = Window.partitionBy("membership_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [
        "membership_id",
        "bucket",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.lag(F.col("_last_b.ts")).over(by_bucket).alias("_prev_b"),
        F.sum("_cnt").over(whole).cast("long").alias("n_events"),
        F.max("_last_b").over(whole).alias("_member_last"),
    ]
    if cutoff is not None:
        cols.append(F.sum("_cnt_cut").over(whole).cast("long").alias("n_before_cutoff"))
    return (
        ev.join(ev.groupBy("membership_id", "bucket").agg(*sums).select(*cols), ["membership_id", "bucket"])
        .withColumn("pos", (F.col("_before") + F.col("_rn")).cast("long"))
        .withColumn("prev_ts", F.when(F.col("_rn") == 0, F.col("_prev_b")).otherwise(F.col("_prev_in")))
        .withColumn("status", _status_of_code(F.col("_member_last.code")))
        .drop("_rn", "_prev_in", "_before", "_prev_b", "_member_last", "bucket")
    )


def gap_seconds(ts: Column, prev_ts: Column) -> Column:
    """Whole seconds since the previous event, truncated toward zero; 0 for the first."""
    return F.coalesce(seconds_between(prev_ts, ts), F.lit(0)).cast("long")


def censor_histories(annotated: DataFrame) -> DataFrame:
    """Keep what a model may see: churners lose their final event, active members keep
    events strictly before the cutoff, expired members are dropped.

    Needs ``annotate_histories(..., cutoff=...)``. Adds ``label`` and ``n_kept``; kept
    events are a prefix of the history, so ``pos`` and ``prev_ts`` stay valid.
    """
    label = F.when(F.col("status") == "terminated", 1).when(F.col("status") == "active", 0)
    kept = (
        annotated.withColumn("label", label.cast("int"))
        .filter(F.col("label").isNotNull())
        .withColumn(
            "n_kept",
            F.when(F.col("label") == 1, F.col("n_events") - 1).otherwise(F.col("n_before_cutoff")),
        )
    )
    return kept.filter(
        F.when(F.col("label") == 1, F.col("pos") < F.col("n_events") - 1).otherwise(
            F.col("ts") < F.col("cutoff")
        )
    )


def censored_counts(events: DataFrame, cutoff: DataFrame) -> DataFrame:
    """``membership_id, label, n_kept`` of every labelled member: how many events
    ``censor_histories`` keeps, from aggregations alone and without ordering any history."""
    lines = events.select("membership_id", "source", "line_no", last_event_struct().alias("_ev")).dropDuplicates(["source", "line_no"])
    early = F.count(F.when(F.col("_ev.ts") < F.col("cutoff"), 1))
    members = lines.crossJoin(F.broadcast(cutoff.select("cutoff"))).groupBy("membership_id").agg(
        F.max("_ev").alias("_last"), F.count(F.lit(1)).alias("_all"), early.alias("_early")
    )
    status = status_of(F.col("_last.event_type"))
    return members.where(status != "expired").select(
        "membership_id",
        F.when(status == "terminated", 1).otherwise(0).cast("int").alias("label"),
        F.when(status == "terminated", F.col("_all") - 1).otherwise(F.col("_early")).alias("n_kept"),
    )


def filter_short_histories(censored: DataFrame, min_events: int) -> DataFrame:
    return censored.filter(F.col("n_kept") >= F.lit(int(min_events)))


def fit_gap_range(gaps: DataFrame, col: str = "gap_s") -> DataFrame:
    """One row ``lo, hi``: the range of all gaps (doubles)."""
    return gaps.agg(
        F.min(F.col(col)).cast("double").alias("lo"), F.max(F.col(col)).cast("double").alias("hi")
    )


def scale_gap(gap: Column, lo: Column, hi: Column) -> Column:
    """``(gap - lo) / (hi - lo)``, not clipped; a zero range divides by 1."""
    span = hi - lo
    return (gap.cast("double") - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def scale_gaps(gaps: DataFrame, gap_range: DataFrame, col: str = "gap_s") -> DataFrame:
    """Adds ``scaled``; ``gap_range`` is the one-row ``lo, hi`` table (broadcast)."""
    return gaps.crossJoin(F.broadcast(gap_range.select("lo", "hi"))).withColumn(
        "scaled", scale_gap(F.col(col), F.col("lo"), F.col("hi"))
    )


def left_pad(arr: Column, max_len: int, element_type: str) -> Column:
    """Keep the last ``max_len`` elements and pad on the left with zeros to ``max_len``."""
    tail = F.when(F.size(arr) > max_len, F.slice(arr, -max_len, max_len)).otherwise(arr)
    zeros = F.array_repeat(F.lit(0).cast(element_type), F.lit(max_len) - F.size(tail))
    return F.concat(zeros, tail)


def tail_sequences(
    rows: DataFrame, n_col: str, gap_col: str, max_len: int, keys: list[str]
) -> DataFrame:
    """Collect the last ``max_len`` events per member into padded code and gap arrays.

    ``rows`` has ``pos`` (0-based, contiguous) and ``n_col`` (events per member); only the
    tail is shuffled, so a member's array never exceeds ``max_len`` entries.
    """
    tail = rows.filter(F.col("pos") >= F.col(n_col) - F.lit(int(max_len)))
    grouped = tail.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("pos", F.col("code").alias("c"), F.col(gap_col).cast("double").alias("g")))
        ).alias("_seq")
    )
    return grouped.select(
        *keys,
        left_pad(F.col("_seq.c"), max_len, "smallint").alias("event_codes"),
        left_pad(F.col("_seq.g"), max_len, "double").alias("gaps"),
    )

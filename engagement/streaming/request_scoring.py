"""Churn scoring of client requests as a stream.

Requests are read in arrival order. The saved model bundle is loaded once when the query
starts; each request is scored by the same narrow projection as the batch job. A streaming
aggregation then keeps the earliest copy of each request id and the batches that it came in;
only requests that are new in a batch are written, so client retries add nothing. Every batch
writes its own folder, overwritten on replay, so stops and restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from engagement.operators import churn_model as CM
from engagement.streaming.member_status import file_stream

OUTPUT_SCHEMA = "request_id string, first_received_at timestamp_ntz, status string, n_events int, probability double"


def new_requests(scored: DataFrame) -> DataFrame:
    """The earliest copy of each request that no earlier batch had. All rows of a batch share one
    current time, which a replay repeats."""
    first = F.struct("received_at", "status", "n_events", "probability")
    requests = scored.withColumn("_batch", F.current_timestamp()).groupBy("request_id").agg(
        F.min(first).alias("first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_last")
    )
    return requests.where("_since = _last").select(
        "request_id", F.col("first.received_at").alias("first_received_at"), "first.status", "first.n_events", "first.probability"
    )


def start_request_scoring(
    spark: SparkSession,
    requests_path: str,
    bundle_path: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    model, gap_range, meta = CM.load_model(spark, bundle_path)
    requests = file_stream(spark, requests_path)
    scored = CM.score_requests(model, requests, gap_range, meta["max_len"]).select(
        "request_id", "received_at", "status", "n_events", "probability"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = new_requests(scored).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_requests(spark: SparkSession, out: str) -> DataFrame:
    """The requests written so far; none before the first batch."""
    names = ["request_id", "first_received_at", "status", "n_events", "probability"]
    try:
        return spark.read.schema(OUTPUT_SCHEMA).parquet(out).select(names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OUTPUT_SCHEMA)

"""Hourly outcome counts on the live feed, closed by a lateness watermark.

Each request is validated as it arrives against the static tables (staff,
reservations and the opening tickets) with stream-static joins; requests that
pass every check are counted as ELIGIBLE, since choosing among competitors is
the ticket stream's job. Counts are kept per hour of request time and outcome.

The watermark trails the newest request time by ``lateness``: an hour's count
is emitted once, when the watermark passes the end of the hour, and its state
is dropped; a row for an hour already closed is too late and is dropped.
Repeats of one request within the lateness are counted once. State therefore
stays bounded by the hours still open, however long the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skydesk.operators.issuing import classify_requests
from skydesk.sources.schemas import REQUEST_KEY
from skydesk.sources.sinks import read_batches, write_batch

WINDOWED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("n_requests", T.LongType()),
    ]
)


def windowed_outcomes(
    feed: DataFrame,
    staff: DataFrame,
    reservations: DataFrame,
    tickets: DataFrame,
    lateness: str = "6 hours",
) -> DataFrame:
    """Streaming hourly counts per validation outcome, with a watermark."""
    timed = (
        feed.where(F.col("requested_at").isNotNull())
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(REQUEST_KEY)
        .select(*REQUEST_KEY)
    )
    classified = classify_requests(timed, staff, reservations, tickets)
    return (
        classified.groupBy(F.window("requested_at", "1 hour"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "outcome",
            "n_requests",
        )
    )


def start_windowed_outcomes(
    feed: DataFrame,
    staff: DataFrame,
    reservations: DataFrame,
    tickets: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "6 hours",
) -> StreamingQuery:
    """Write each closed hour's outcome counts once, one batch folder per micro-batch."""
    return (
        windowed_outcomes(feed, staff, reservations, tickets, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All hourly outcome counts emitted so far."""
    return read_batches(spark, out_dir, WINDOWED_SCHEMA)

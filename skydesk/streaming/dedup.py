"""Dropping repeated and resubmitted requests from the live feed.

The first arrival of each request id is kept and every later row with that id
is dropped, however late it comes. "First" is the earliest received_at, ties
broken by requested_at, reservation_id and staff_id with nulls last, so the
kept row does not depend on how rows fall into micro-batches.

Spark's streaming ``dropDuplicates`` remembers in the checkpointed state store
which ids it has met, but keeps whichever duplicate it meets first inside a
micro-batch. So it only tells which ids are new in a micro-batch, and the best
of their rows is an aggregate over the micro-batch, which partial aggregation
reduces per task however often an id repeats.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skydesk.sources.schemas import TICKET_REQUESTS
from skydesk.sources.sinks import write_batch

FEED_COLUMNS = TICKET_REQUESTS.fieldNames()
_VALUES = ["received_at", "requested_at", "reservation_id", "staff_id"]


def first_arrivals(rows: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The first arrival in ``rows`` of each request id that is in ``new_ids``."""
    order = F.struct(*[part for v in _VALUES for part in (F.col(v).isNull().alias(f"{v}_null"), F.col(v))])
    best = rows.groupBy("request_id").agg(F.min(order).alias("_first"))
    return best.join(new_ids, "request_id", "left_semi").select("request_id", "_first.*").select(*FEED_COLUMNS)


def start_request_dedup(feed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write each kept first arrival once, one batch folder per micro-batch. Rows without request id are dropped."""
    rows = feed.where(F.col("request_id").isNotNull())
    new_ids = rows.select("request_id").dropDuplicates().withColumn("_new", F.lit(True))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice; keeping it spares a second pass over source and state.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = first_arrivals(batch.where(~F.col("_new")), batch.where("_new").select("request_id"))
            write_batch(kept, out_dir, batch_id)
        finally:
            batch.unpersist()

    return (
        rows.withColumn("_new", F.lit(False))
        .unionByName(new_ids, allowMissingColumns=True)
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

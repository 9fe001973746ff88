"""Parquet sinks: batch folders, merged tables and the shared work folder.

Outputs are written as one folder per batch (``{path}/batch_id=N``). A batch
is written with overwrite on its own folder only, so a retried or rerun batch
replaces exactly its own output and never touches another batch; readers
select batches with a ``batch_id`` filter, which partition pruning turns into
a folder listing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skydesk.operators.issuing import TICKET_COLUMNS
from skydesk.sources.schemas import TICKETS


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a job that must write needs it set to
    a folder every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job outputs")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skydesk/{job}/{uuid.uuid4().hex}"


#: The most that a task reads of files and of shuffled rows inside :func:`small_tasks`.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def _size_in_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let queries that run inside deal their rows to more and smaller tasks.

    For rows of a few ids and times, which are many times larger in a task's
    memory than in files and shuffles. Smaller sizes that the session already
    has are kept, and its own settings are set back afterwards.
    """
    before = {name: spark.conf.get(name) for name in SMALL_TASKS}
    try:
        for name, size in SMALL_TASKS.items():
            spark.conf.set(name, min(size, before[name], key=_size_in_bytes))
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` under ``path``, replacing only that batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def write_ticket_batch(new_tickets: DataFrame, path: str, batch_id: int) -> None:
    """Save one batch of new tickets; a retry of the batch replaces its own output."""
    write_batch(new_tickets.select(*TICKET_COLUMNS), path, batch_id)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch numbers present under ``path`` (folder names only, no data read)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    before: int | None = None,
    keep_batch_id: bool = False,
) -> DataFrame:
    """Rows of all batches under ``path`` (only ``batch_id < before`` if given).

    A missing folder reads as an empty table with ``schema``.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not list_batch_ids(spark, path):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df if keep_batch_id else df.drop("batch_id")


def read_ticket_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Tickets saved under ``path`` by :func:`write_ticket_batch`."""
    return read_batches(spark, path, TICKETS, before=before)


def merge_new_tickets(spark: SparkSession, table_path: str, new_tickets: DataFrame) -> None:
    """Append to a tickets table only tickets for reservations it does not hold yet.

    The insert is an anti-join on reservation_id against the table itself, so
    a rerun (or a retry after a partial append) adds only what is missing and
    never replaces or duplicates a stored ticket.
    """
    stored = spark.read.schema(TICKETS).parquet(table_path)
    fresh = (
        new_tickets.select(*TICKET_COLUMNS)
        .join(stored.select("reservation_id").distinct(), "reservation_id", "left_anti")
        .select(*TICKET_COLUMNS)
    )
    fresh.write.mode("append").parquet(table_path)

"""Intermediate tables in the cluster's shared folder, and grouped reading of batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skydesk.sources.sinks import new_work_dir

#: Spark's setting to delete a query's shuffle files when the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor makes Spark read the files again
    instead of repeating the work before them. So the shuffles behind the
    table are of no more use, and their files go as soon as it is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"llm/{name}")
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 3 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = np.diff(value_bytes(batch.column(column))[1])
        begin, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > max_bytes:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def value_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column end to end, and the bounds of each value.

    A null counts as an empty value.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut only where one of ``keys`` (never null) changes.

    A group of rows with equal keys must fit in memory.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            last &= values == values[-1]
        cut = batch.num_rows - int(last[::-1].cumprod().sum())
        same = rest and all(rest[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if rest and not same:
            yield pa.Table.from_batches(rest).combine_chunks()
            rest = []
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def one(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """A table's column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def binaries(values: list[bytes] | np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() if isinstance(v, np.ndarray) else v for v in values], pa.binary())

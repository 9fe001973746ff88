"""Tokenised documents in binary record files, with an index for reading them in any order.

A file is a row of records: the number of payload bytes (64 bits), its masked
checksum, the payload, the payload's masked checksum; all little-endian. The
payload is the token ids of one document, 16 bits each where the vocabulary
allows, else 32. The index is a parquet table beside the files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.llm.storage import binaries, slices
from skydesk.llm.tokens import encoder


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum over data that hold checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))])


def payload_at(data: memoryview, offset: int) -> memoryview:
    """The payload of the record at ``offset``; ValueError if a checksum or length is wrong."""
    size = data[offset : offset + 8]
    if len(size) < 8 or struct.unpack_from("<I", data, offset + 8)[0] != masked_checksum(size):
        raise ValueError(f"damaged record length at {offset}")
    end = offset + 12 + struct.unpack("<Q", size)[0]
    payload = data[offset + 12 : end]
    if end + 4 > len(data) or struct.unpack_from("<I", data, end)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at {offset}")
    return payload


def write_records(documents: DataFrame, path: str, tokenizer: str, end: int) -> DataFrame:
    """Encode whole texts, write them in ascending doc_id order and return the index.

    ``path`` is a new folder that all executors reach, ``tokenizer`` a file of
    the tokenizers library; ``end`` is put after each document (a null text
    counts as empty). The index has, for each document, doc_id, file, offset
    and size of the record in bytes, width of an id in bytes, n_tokens, and
    start, the number of ids in all documents before it.

    A task that runs again writes a file of its own, and the index names only
    files of tasks that ended well. Rows without doc_id come first; rows that
    repeat one stand together.
    """
    spark = documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, folder = FileSystem.from_uri(path)
        store.create_dir(f"{folder}/records", recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:07d}-{uuid.uuid4().hex}.bin"
        offset = before = 0
        with store.open_output_stream(f"{folder}/records/{name}") as out:
            for batch in slices(batches, "text"):
                ids, bounds = encoder(tokenizer, special=True).encode(batch.column("text"), end)
                frames = [framed(ids[b:e].tobytes()) for b, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                out.write(b"".join(frames))
                n, sizes = len(frames), np.array([len(x) for x in frames], np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "part": np.full(n, part, np.int64),
                        "file": [name] * n,
                        "offset": offset + np.cumsum(sizes) - sizes,
                        "size": sizes,
                        "width": np.full(n, ids.itemsize, np.int32),
                        "n_tokens": np.diff(bounds),
                        "start": before + bounds[:-1],
                    }
                )
                offset, before = offset + int(sizes.sum()), before + int(bounds[-1])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = "doc_id long, part long, file string, offset long, size long, width int, n_tokens long, start long"
    rows.mapInArrow(write, schema).write.parquet(f"{path}/written")
    written = spark.read.schema(schema).parquet(f"{path}/written")
    # One row a file, so the running sum over all of them stays small.
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    index = written.join(files, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
    index.write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The documents that ``index`` (or any part of it) names, from the files under ``path``.

    Returns doc_id, start and ids: the token ids as little-endian unsigned
    32-bit integers. A damaged record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, folder = FileSystem.from_uri(path)
        for batch in batches:
            names, widths = batch.column("file").to_pylist(), batch.column("width").to_pylist()
            offsets, sizes = batch.column("offset").to_pylist(), batch.column("size").to_pylist()
            row = 0
            while row < len(names):
                last = row + 1
                while last < len(names) and names[last] == names[row] and offsets[last] + sizes[last] - offsets[row] < 1 << 23:
                    last += 1
                with store.open_input_file(f"{folder}/records/{names[row]}") as file:
                    file.seek(offsets[row])
                    data = memoryview(file.read(offsets[last - 1] + sizes[last - 1] - offsets[row]))
                ids = [np.frombuffer(payload_at(data, offsets[i] - offsets[row]), f"<u{widths[i]}").astype("<u4") for i in range(row, last)]
                columns = [batch.column(c).slice(row, last - row) for c in ("doc_id", "start")]
                yield pa.RecordBatch.from_arrays([*columns, binaries(ids)], ["doc_id", "start", "ids"])
                row = last

    rows = index.select("doc_id", "start", "file", "offset", "size", "width")
    return rows.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, "doc_id long, start long, ids binary")

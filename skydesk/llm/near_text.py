"""Near-duplicate texts: a set similarity join by chosen paths.

A document is the set of its word shingles. Trees branch the documents by
minwise tokens that each node selects: documents with the same token at a
selected position go to the same child, so similar documents stay together
while others part. Documents in a small node are compared by sketch; a node
that stays large to the last level is taken as a whole. That yields clusters
that hold every linked pair, and the links within each cluster are then
decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.llm.components import components, roots
from skydesk.llm.storage import binaries, one, saved, slices, value_bytes, whole_groups
from skydesk.llm.words import mixed, shingles

#: Minwise tokens that nodes choose from, and bits of the sketch.
TOKENS, BITS = 64, 256
#: Members of a large node that near copies gather at.
HUBS = 8
_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 2**31, BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 2**32, BITS, dtype=np.uint32)


def _minwise(codes: np.ndarray) -> np.ndarray:
    """The least value of each of ``BITS`` hash functions over the shingles."""
    codes, least = (codes >> np.uint64(32)).astype(np.uint32), np.full(BITS, 2**32 - 1, np.uint32)
    for begin in range(0, len(codes), 2048):
        np.minimum(least, (codes[begin : begin + 2048, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least


def described(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its number of distinct shingles, a 128-bit key of the set, minwise tokens and a sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, bounds = shingles(batch.column("text"), shingle_words)
            counts, keys, tokens, sketches = [], [], [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                codes = np.unique(found[begin:end])
                least = _minwise(codes)
                counts.append(len(codes))
                keys.append((codes.sum(), mixed(codes ^ np.uint64(0x5BD1E995)).sum()))
                tokens.append(least[:TOKENS].view(np.int32))
                sketches.append(np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).view(np.int64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(keys[:, 0]),
                    pa.array(keys[:, 1]),
                    pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * TOKENS, np.concatenate(tokens)),
                    pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * (BITS // 64), np.concatenate(sketches)),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "tokens", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, key_a long, key_b long, tokens array<int>, sketch array<long>"
    )


def _most_apart(similarity: float) -> int:
    """In how many bits the sketches of linked documents may differ.

    Sketches of documents with similarity s agree in (1 + s) / 2 of their
    bits; four standard deviations less still count.
    """
    agree = (1 + similarity) / 2
    return int(BITS * (1 - agree) + 4 * (BITS * agree * (1 - agree)) ** 0.5)


def _compare(nodes: DataFrame, most: int) -> DataFrame:
    """Edges that join documents of a node whose sketches differ in at most ``most`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["node"]):
            node, ids = group["node"].to_numpy(), group["doc_id"].to_numpy()
            bits = one(group["sketch"]).flatten().to_numpy().view(np.uint64).reshape(-1, BITS // 64)
            pairs = []
            for step in range(1, len(ids)):
                left = np.flatnonzero(node[step:] == node[:-step])
                if not len(left):
                    break
                near = np.bitwise_count(bits[left] ^ bits[left + step]).sum(axis=1, dtype=np.int64) <= most
                pairs.append(np.stack([ids[left[near]], ids[left[near] + step]]))
            if pairs and len(found := np.concatenate(pairs, axis=1)[0]):
                a, b = roots(found, np.concatenate(pairs, axis=1)[1])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").select("node", "doc_id", "sketch").mapInArrow(compare, "a long, b long")


def clusters(sets: DataFrame, similarity: float, trees: int, branches: int, depth: int, node_size: int) -> DataFrame:
    """(doc_id, cluster) for documents that may be linked; linked documents share a cluster.

    ``sets`` has a row for each distinct set. In a large node a few members
    are hubs, and documents whose sketch is within ``most`` bits of a hub go
    no further: all that they may be linked with are within twice as many, and
    join that hub too. So a few documents stand for a large group of near
    copies on the way down.
    """
    most = _most_apart(similarity)

    def child(pick: int):
        position = F.pmod(F.xxhash64("node", F.lit(pick)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", position, F.get("tokens", position))

    def apart(a: Column, b: Column) -> Column:
        return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(BITS // 64)), F.lit(0))

    def near(sketch: Column) -> Column:
        return F.filter("hubs", lambda hub: apart(hub["sketch"], sketch) <= 2 * most)

    front = sets.withColumn("node", F.explode(F.array(*[F.lit(t).cast("long") for t in range(trees)])))
    edges = []
    for level in range(depth):
        rows = front.select("doc_id", "sketch", F.explode(F.array(*[child(p) for p in range(branches)])).alias("node"))
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = saved(rows.join(sizes, "node"), "tree_nodes")
        edges.append(_compare(rows.where(F.col("size") <= node_size), most))
        large = rows.where(F.col("size") > node_size)
        if level == depth - 1:
            least = large.groupBy("node").agg(F.min("doc_id").alias("b"))
            edges.append(large.join(least, "node").select(F.col("doc_id").alias("a"), "b"))
            break
        picks = [F.min_by(F.struct("doc_id", "sketch"), F.xxhash64("node", "doc_id", F.lit(i))) for i in range(HUBS)]
        hubs = large.groupBy("node").agg(F.array(*picks).alias("hubs"))
        # Of hubs close to each other, documents join only the first.
        first = F.transform("hubs", lambda hub: F.struct(hub["sketch"].alias("sketch"), F.get(near(hub["sketch"]), F.lit(0))["doc_id"].alias("first")))
        large = large.join(hubs.select("node", first.alias("hubs")), "node")
        joined = F.array_distinct(F.transform(near(F.col("sketch")), lambda hub: hub["first"]))
        gone = F.exists("hubs", lambda hub: apart(hub["sketch"], F.col("sketch")) <= most)
        large = saved(large.select("node", "doc_id", joined.alias("joined"), gone.alias("gone")), "large_nodes")
        edges.append(large.select(F.col("doc_id").alias("a"), F.explode("joined").alias("b")))
        large = large.where("not gone")
        if large.isEmpty():
            break
        front = large.select("node", "doc_id").join(sets, "doc_id")
    found = edges[0]
    for more in edges[1:]:
        found = found.union(more)
    hung = components(found)
    return hung.select(F.col("a").alias("doc_id"), F.col("b").alias("cluster")).union(hung.select("b", "b").distinct())


def _likeness(codes: np.ndarray, begin: np.ndarray, sizes: np.ndarray, own: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets in ``codes`` are linked with the set ``own``. ``marks`` is all zero, before and after."""
    marks[own] = 1
    common = np.add.reduceat(marks[codes], begin)
    marks[own] = 0
    return 100 * common >= percent * (len(own) + sizes - common)


def exact_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty set, the index of a set that stands for its component.

    Follows links from set to set and compares each only with sets not yet
    reached, so a component of n similar sets takes about n comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marks = np.zeros(int(codes.max()) + 1, np.int32)
    root, rest = np.arange(len(sets)), np.arange(len(sets))
    while len(rest):
        start, queue = rest[0], [rest[0]]
        rest, codes = rest[1:], codes[sizes[rest[0]] :]
        while queue and len(rest):
            size = sizes[rest]
            hit = _likeness(codes, np.cumsum(size) - size, size, own[queue.pop()], marks, percent)
            if hit.any():
                root[rest[hit]] = start
                queue.extend(rest[hit].tolist())
                rest, codes = rest[~hit], codes[np.repeat(~hit, size)]
    return root


def _links(documents: DataFrame, places: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges between documents that are linked within a block of a cluster.

    ``places`` has (doc_id, cluster, block, asks). Where ``asks`` is set, the
    document is only compared with the block's members; elsewhere it is one.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, bounds = shingles(batch.column("text"), shingle_words)
            codes = binaries([np.unique(found[b:e]) for b, e in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, codes], ["doc_id", "places", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cluster", "block"]):
            ids, asks = table["doc_id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
            data, bounds = value_bytes(one(table["codes"]))
            data, bounds = data.view(np.uint64), bounds // 8
            group = np.stack([table["cluster"].to_numpy(), table["block"].to_numpy()])
            cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
            a, b = [], []
            for begin, end in zip(cuts, cuts[1:]):
                member = np.arange(begin, end)[~asks[begin:end]]
                if end - begin < 2 or not len(member):
                    continue
                own = [data[bounds[i] : bounds[i + 1]] for i in member]
                if len(member) == end - begin:
                    a.append(ids[member])
                    b.append(ids[member[exact_components(own, percent)]])
                    continue
                codes, sizes = np.concatenate(own), np.array([len(x) for x in own])
                known, codes = np.unique(codes, return_inverse=True)
                marks = np.zeros(len(known) + 1, np.int32)
                for i in np.arange(begin, end)[asks[begin:end]].tolist():
                    asked = data[bounds[i] : bounds[i + 1]]
                    at = np.searchsorted(known, asked)
                    at = np.where((at < len(known)) & (known[np.minimum(at, len(known) - 1)] == asked), at, len(known))
                    hit = _likeness(codes, np.cumsum(sizes) - sizes, sizes, at, marks, percent)
                    b.append(ids[member[hit]])
                    a.append(np.full(len(b[-1]), ids[i]))
            if a and len(a := np.concatenate(a)):
                a, b = roots(a, np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = places.groupBy("doc_id").agg(F.collect_list(F.struct("cluster", "block", "asks")).alias("places"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.join(grouped.hint("merge"), "doc_id").select("doc_id", "places", "text")
    found = found.mapInArrow(sets, "doc_id long, places array<struct<cluster: long, block: long, asks: boolean>>, codes binary")
    found = found.select("doc_id", "codes", F.inline("places")).repartition("cluster", "block").sortWithinPartitions("cluster", "block")
    return found.mapInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    trees: int = 4,
    branches: int = 2,
    depth: int = 6,
    node_size: int = 1000,
    block_shingles: int = 4_000_000,
) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Two documents are linked if the shingles they share are at least
    ``percent`` of those that either has. Returns a row for each input row:
    doc_id, n_shingles (size of its set), component_id (the smallest doc_id
    it can reach over links, itself included) and kept (it is that document).

    ``trees`` independent trees with ``branches`` tokens per node miss a pair
    at the limit with a chance of about 1 in 100,000. A cluster of more than
    ``block_shingles`` shingles is compared in blocks that share a few of its
    documents; what these leave apart is compared with all blocks.

    A null or blank text is linked with nothing, nor is a row without doc_id
    (its component_id is null, and it is kept). Rows that repeat a doc_id
    count as one document with several texts. Other columns are ignored.
    """
    rows = saved(described(documents, shingle_words), "sets")
    usable = rows.where("n_shingles > 0 and doc_id is not null")
    same = usable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    distinct = usable.join(same, ["key_a", "key_b"]).where("doc_id = first_id").dropDuplicates(["key_a", "key_b"])
    distinct = saved(distinct.select("doc_id", "n_shingles", "tokens", "sketch"), "distinct_sets")

    member = clusters(distinct, percent / 100, trees, branches, depth, node_size).join(distinct.select("doc_id", "n_shingles"), "doc_id")
    volume = member.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    member = saved(member.join(volume, "cluster"), "clusters")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    hubs = member.where("blocks > 1").groupBy("cluster", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(8)).alias("hub"))
    hubs = hubs.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "cluster", every)
    places = member.select("doc_id", "cluster", block.alias("block")).union(hubs).distinct().withColumn("asks", F.lit(False))
    links = saved(_links(documents, places, shingle_words, percent), "links")

    # Clusters in several blocks: whatever is not in the largest group found so far meets every block.
    split = member.where("blocks > 1").select("doc_id", "cluster", "blocks")
    joined = components(links.join(split.select(F.col("doc_id").alias("a")), "a", "left_semi")).toDF("doc_id", "root")
    group = saved(split.join(joined, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")), "groups")
    largest = group.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    apart = group.join(largest, "cluster").where("root != largest").select("doc_id", "cluster", every).withColumn("asks", F.lit(True))
    apart = saved(apart, "apart")
    if not apart.isEmpty():
        stay = places.join(apart.select("cluster").distinct(), "cluster", "left_semi").select(*apart.columns)
        links = links.union(_links(documents, stay.union(apart), shingle_words, percent))

    linked = components(links).toDF("first_id", "root")
    found = rows.join(same, ["key_a", "key_b"], "left").join(linked, "first_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "first_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

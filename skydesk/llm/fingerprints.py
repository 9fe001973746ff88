"""Fingerprints of documents as hash trees over sections and paragraphs.

A section ends at an empty line, a paragraph at a line end. Each paragraph has
a digest, a section the digest of its paragraphs' digests, and the root that
of the sections' digests, so equal roots mean equal texts. Where roots differ,
only sections with differing digests need a look, and in these only paragraphs
with differing digests: :func:`edits` finds them that way. Paragraphs are cut
further into phrases, so that texts can be alike in part of a paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Up to 64 characters of one line, to the next punctuation mark. An edit changes no cut behind the next mark.
PHRASE = r"(?=[^\n])[^\n.,;:!?。、，]{0,64}+[.,;:!?。、，]*+"


def _joined_digest(digests: Column) -> Column:
    return F.sha2(F.concat_ws("", digests), 256)


def with_tree(rows: DataFrame, text: str) -> DataFrame:
    """Add the hash tree over a text column: {text}_tree with its root, sections, paragraphs (a list for each section) and phrases.

    Phrases are digests of 32 bits, all others SHA-256 in hexadecimal digits.
    """
    lines = F.transform(F.split(text, "\n\n", -1), lambda part: F.transform(F.split(part, "\n", -1), lambda line: F.sha2(line, 256)))
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), _short)
    rows = rows.withColumn("_paragraphs", lines).withColumn("_sections", F.transform("_paragraphs", _joined_digest))
    tree = F.struct(
        _joined_digest(F.col("_sections")).alias("root"),
        F.col("_sections").alias("sections"),
        F.col("_paragraphs").alias("paragraphs"),
        phrases.alias("phrases"),
    )
    return rows.withColumn(f"{text}_tree", tree).drop("_paragraphs", "_sections")


def _short(value: Column) -> Column:
    return F.crc32(value.cast("binary"))


def _levels(tree: str) -> list[Column]:
    """Short digests of the sections, of the paragraphs and of the phrases."""
    return [F.transform(f"{tree}.sections", _short), F.transform(F.flatten(f"{tree}.paragraphs"), _short), F.col(f"{tree}.phrases")]


def fingerprint(tree: str) -> Column:
    """The root, then after a colon each the sections, paragraphs and phrases, in eight hexadecimal digits each."""

    def digits(codes: Column) -> Column:
        return F.array_join(F.transform(codes, lambda code: F.lpad(F.lower(F.hex(code)), 8, "0")), "")

    return F.concat_ws(":", F.col(f"{tree}.root"), *[digits(level) for level in _levels(tree)])


def nodes(tree: str) -> Column:
    """Short digests of all different nodes of a tree, the root's among them."""
    return F.array_distinct(F.concat(F.array(_short(F.col(f"{tree}.root"))), *_levels(tree)))


def likeness(tree_nodes: str, other_nodes: str) -> Column:
    """The share of nodes that two trees have in common, of the tree that has more; 1 only if the roots agree."""
    return F.size(F.array_intersect(tree_nodes, other_nodes)) / F.greatest(F.size(tree_nodes), F.size(other_nodes))


def edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where documents differ between two versions of a table with distinct doc_id and text.

    Returns doc_id, change ("removed" or "added"), section and paragraph (from
    1, in the version concerned) and the paragraph's text. Goes down from the
    roots and leaves out every branch whose digest the other version of the
    document has too; so what only moved, or occurs another number of times,
    gives no row. Null texts count as empty, documents of one version only and
    rows without doc_id are left out.
    """

    def version(documents: DataFrame) -> DataFrame:
        rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        return with_tree(rows, "text").select("doc_id", "text", "text_tree.root", "text_tree.sections", "text_tree.paragraphs")

    def sections(rows: DataFrame, other: DataFrame) -> DataFrame:
        changed = rows.join(other.select("doc_id", F.col("root").alias("other")), "doc_id").where("root != other")
        parts = F.arrays_zip("sections", F.split("text", "\n\n", -1).alias("part"), "paragraphs")
        listed = changed.select("doc_id", F.posexplode(parts).alias("section", "node"))
        return listed.select("doc_id", "section", "node.*").toDF("doc_id", "section", "digest", "part", "paragraphs")

    def differing(rows: DataFrame, other: DataFrame) -> DataFrame:
        return rows.join(other.select("doc_id", "digest"), ["doc_id", "digest"], "left_anti")

    def paragraphs(rows: DataFrame) -> DataFrame:
        lines = F.arrays_zip("paragraphs", F.split("part", "\n", -1).alias("line"))
        listed = rows.select("doc_id", "section", F.posexplode(lines).alias("paragraph", "node"))
        return listed.select("doc_id", "section", "paragraph", "node.*").toDF("doc_id", "section", "paragraph", "digest", "text")

    old, new = version(before), version(after)
    old, new = sections(old, new), sections(new, old)
    # A paragraph may have moved to a section that both versions share, so it is looked for in all of them.
    removed = differing(paragraphs(differing(old, new)), paragraphs(new)).withColumn("change", F.lit("removed"))
    added = differing(paragraphs(differing(new, old)), paragraphs(old)).withColumn("change", F.lit("added"))
    return removed.unionByName(added).select("doc_id", "change", F.col("section") + 1, F.col("paragraph") + 1, "text").toDF(
        "doc_id", "change", "section", "paragraph", "text"
    )


def with_next(documents: DataFrame, parts: int) -> DataFrame:
    """(doc_id, text, next_text): each text and that of the next smaller doc_id; after the smallest comes the largest.

    Null texts count as empty. Rows without doc_id come last, rows that repeat
    one stand together. The rows are dealt into ``parts`` ranges of doc_id, and
    only the first text of each range goes to its neighbour.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    width = max(1, round(parts**0.5))
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    bounds = [int(b) for b in bounds]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound < F.col("doc_id")))

    every = F.array(*[F.lit(b).cast("long") for b in bounds]).cast("array<long>")
    coarse = below(F.array(*[F.lit(b).cast("long") for b in bounds[width - 1 :: width]]).cast("array<long>"))
    part = coarse * width + below(F.slice(every, coarse * width + 1, F.lit(width)))
    rows = rows.withColumn("part", F.coalesce(F.when(F.col("doc_id").isNotNull(), part), F.lit(-1)))

    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text"), F.col("text")]
    place = W.partitionBy("part").orderBy(*order)
    # One short row a range: the range that follows it, and then the first text of that.
    ids = rows.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    last = W.orderBy(F.desc("part"))
    follows = ids.select("part", F.coalesce(F.lead("part").over(last), F.max("part").over(W.partitionBy())).alias("follower"))
    heads = rows.join(F.broadcast(ids), (rows.part == ids.part) & rows.doc_id.eqNullSafe(ids.doc_id), "left_semi")
    heads = heads.groupBy("part").agg(F.min_by("text", F.struct(F.xxhash64("text"), "text")).alias("head")).withColumnRenamed("part", "follower")
    heads = follows.join(heads, "follower").select("part", "head")
    rows = rows.withColumn("after", F.lead("text").over(place)).join(heads, "part", "left")
    return rows.select("doc_id", "text", F.coalesce("after", "head").alias("next_text"))


def edited(text: Column, next_text: Column) -> Column:
    """``text`` with its last third replaced by as much of the beginning of ``next_text``."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(next_text, F.lit(1), third))


def fingerprints(documents: DataFrame, parts: int = 64) -> DataFrame:
    """Fingerprint each text and its edited form, and tell how alike the fingerprints are.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document), a row for each input row. See :func:`with_next` for odd rows.
    """
    rows = with_next(documents, parts).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    for text in ("text", "edited", "next_text"):
        rows = with_tree(rows, text).withColumn(f"{text}_nodes", nodes(f"{text}_tree"))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text_tree").alias("fingerprint"),
        fingerprint("edited_tree").alias("edited_fingerprint"),
        likeness("text_nodes", "edited_nodes").alias("near_edited"),
        likeness("text_nodes", "next_text_nodes").alias("near_next"),
    )

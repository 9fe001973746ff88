"""Joins and ranks along time that spread a busy key over tasks.

A staff member, a flight or a reservation may hold a large share of all rows.
These operators cut each key's rows into blocks of time, settle each block by
itself and carry what a block needs to know of earlier ones in one short row
per key and block. No task has to hold all rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div


def time_block(at: Column | str, micros: int) -> Column:
    """Number of the time block of ``micros`` microseconds, counted from 1970, that holds an instant."""
    return floor_div(F.unix_micros(at), micros)


def rank_in_time(rows: DataFrame, key: str, at: str, then: Sequence[Column | str] = (), name: str = "rank",
                 micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Number each key's rows from 1 by ``at`` and, at equal times, by ``then``.

    A row's rank is its place within its block plus the number of the key's
    rows in earlier blocks. ``key`` and ``at`` must not be null. ``rows`` is
    read twice, so write it first if it is costly. Places come before the join,
    which can then use their order instead of sorting all rows again.
    """
    blocked = rows.withColumn("_block", time_block(at, micros))
    earlier = W.partitionBy(key).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    before = blocked.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = before.select(key, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = blocked.withColumn("_place", F.row_number().over(W.partitionBy(key, "_block").orderBy(at, *then)))
    return placed.join(before, [key, "_block"]).select(*rows.columns, (F.col("_before") + F.col("_place")).cast("long").alias(name))


def totals_before(rows: DataFrame, key: str, at: str, then: Sequence[Column | str], sums: dict[str, str] | None = None,
                  minima: dict[str, str] | None = None, micros: int = 30 * MICROS_PER_DAY) -> DataFrame:
    """Add running totals over each key's rows before the row, in the order of ``at`` and ``then``.

    ``sums`` and ``minima`` name the new columns and those they sum up. Before
    a key's first row a sum is 0 and a minimum null. ``key`` and ``at`` must
    not be null. ``rows`` is read twice, so write it first if it is costly.
    """
    blocked = rows.withColumn("_block", time_block(at, micros))
    earlier = W.partitionBy(key).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    within = W.partitionBy(key, "_block").orderBy(at, *then).rowsBetween(W.unboundedPreceding, -1)
    wanted = [(name, c, F.sum) for name, c in (sums or {}).items()] + [(name, c, F.min) for name, c in (minima or {}).items()]

    carried = blocked.groupBy(key, "_block").agg(*[total(c).alias(f"_{name}") for name, c, total in wanted])
    carried = carried.select(key, "_block", *[total(f"_{name}").over(earlier).alias(f"_{name}") for name, _, total in wanted])
    placed = blocked.select("*", *[total(c).over(within).alias(name) for name, c, total in wanted]).join(carried, [key, "_block"])

    def joined(name: str, total) -> Column:
        if total is F.min:
            return F.least(name, f"_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    return placed.select(*rows.columns, *[joined(name, total).alias(name) for name, _, total in wanted])


def latest_before(facts: DataFrame, changes: DataFrame, key: str, at: str, since: str, newest: str,
                  values: Sequence[str], micros: int = MICROS_PER_DAY) -> DataFrame:
    """As-of join: add to each fact the ``values`` of its key's latest change at or before ``at``.

    A change holds from ``since`` until the key's next one; of changes with one
    ``since``, that with the greatest ``newest`` counts. Facts without such a
    change, or with a null key or time, get nulls. Every fact comes back once.
    A fact meets only the changes of its own block and the last one before it.
    """
    block = "_block"
    changes = (
        changes.where(F.col(key).isNotNull() & F.col(since).isNotNull())
        .groupBy(key, F.col(since).alias("_since"))
        .agg(F.max_by(F.struct(*values), F.col(newest)).alias("_values"))
        .withColumn(block, time_block("_since", micros))
    )
    facts = facts.withColumn(block, time_block(at, micros))

    # For each block in which a key has facts, the change that held when the block began.
    last = changes.groupBy(key, block).agg(F.max(F.struct("_since", "_values")).alias("_last"))
    asked = facts.where(F.col(key).isNotNull() & F.col(block).isNotNull()).select(key, block).distinct()
    earlier = W.partitionBy(key).orderBy(block).rowsBetween(W.unboundedPreceding, -1)
    carried = (
        asked.join(last, [key, block], "full")
        .select(key, block, F.last("_last", ignorenulls=True).over(earlier).alias("_last"))
        .where(F.col("_last").isNotNull())
        .select(key, block, "_last._since", "_last._values")
    )

    following = F.lead("_since").over(W.partitionBy(key, block).orderBy("_since"))
    spans = changes.select(carried.columns).unionByName(carried).withColumn("_until", following)
    spans = spans.select(F.col(key).alias("_key"), F.col(block).alias("_at_block"), "_since", "_until", "_values")
    holds = (F.col("_since") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    found = facts.join(spans, (F.col(key) == F.col("_key")) & (F.col(block) == F.col("_at_block")) & holds, "left")
    return found.select(*[c for c in facts.columns if c != block], *[F.col(f"_values.{v}").alias(v) for v in values])


def close_pairs(rows: DataFrame, key: str, at: str, tie: str, micros: int) -> DataFrame:
    """Band join: each pair of a key's rows whose times are less than ``micros`` apart, as structs ``first`` and ``second``.

    The first row is the earlier one or, at equal times, that with the smaller
    ``tie``; rows equal in both make no pair. Blocks are as wide as the gap, so
    a row meets only those of its own block and the next one.
    """
    both = rows.select(key, F.struct(*[c for c in rows.columns if c != key]).alias("second"))
    block = time_block(f"second.{at}", micros)
    seconds = both.withColumn("_block", block)
    firsts = both.withColumn("_block", F.explode(F.array(block, block + 1))).withColumnRenamed("second", "first")
    gap = F.unix_micros(f"second.{at}") - F.unix_micros(f"first.{at}")
    ordered = (gap > 0) | ((gap == 0) & (F.col(f"second.{tie}") > F.col(f"first.{tie}")))
    return firsts.join(seconds, [key, "_block"]).where(ordered & (gap < micros)).select(key, "first", "second")

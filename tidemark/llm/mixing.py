"""Interleaving sources so that every prefix holds them at their target weights.

Documents of a source are dealt into blocks. A source of weight ``w`` owes its
block ``k`` between slot ``k / w`` (its release) and slot ``(k + 1) / w`` (its
deadline); serving the released block with the earliest deadline keeps every
source within one block of its exact share at any time. Weights are whole
numbers of slots per period, so one period's schedule, whose size is a
parameter, serves a corpus of any size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SLOTS = 2048
#: Slots per source in a period that is made longer for many sources, so that many sources still differ in weight.
SOURCE_SLOTS = 4
BLOCK_DOCS = 16
#: Documents ranked together in one task, about.
BUCKET_DOCS = 8192


def slots_per_period(weights: Mapping[str, float], period: int = PERIOD_SLOTS) -> dict[str, int]:
    """Whole slots for each source, one at least, ``period`` in total, nearest to its weight."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources do not fit into a period of {period} slots")
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) if total else 0 for s, w in weights.items()}
    slots = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for i in range(period - sum(slots.values()) if weights else 0):
        slots[by_rest[i % len(by_rest)]] += 1
    return slots


def earliest_deadline_first(slots: Mapping[str, int]) -> list[tuple[str, int]]:
    """The source and block served in each slot of one period."""
    period = sum(slots.values())
    blocks = sorted((k * period // n, -(-(k + 1) * period // n), s, k) for s, n in slots.items() for k in range(n))
    released, served, at = [], [], 0
    for now in range(period):
        while at < len(blocks) and blocks[at][0] <= now:
            heapq.heappush(released, blocks[at][1:])
            at += 1
        _, source, block = heapq.heappop(released)
        served.append((source, block))
    return served


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, temper: float = 0.5, period: int = PERIOD_SLOTS, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` (doc_id, source, ...) with ``mix_slot``, ``mix_rank`` and ``on_target``.

    Reading the rows by ``mix_slot`` and ``mix_rank`` gives the mixture. ``weights``
    maps sources to target weights; without it a source weighs its number of
    documents to the power ``temper``. A NULL source is a source of its own, and
    one without a weight gets one slot per period. All rows are kept: once a source
    has run out its slots stay empty, and ``on_target`` is false from there on.
    Within a source documents come in a fixed pseudo-random order. More sources than
    ``period`` has slots get a longer period.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_rank", "on_target")  # of an earlier mixture
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    total = docs.select(F.count("*")).first()[0]
    bits = max(1, math.ceil(math.log2(max(2, total / BUCKET_DOCS))))
    keyed = docs.withColumns({"mix_source": key, "mix_hash": F.xxhash64("doc_id")})
    keyed = keyed.withColumn("mix_bucket", F.shiftrightunsigned("mix_hash", 64 - bits))

    counts = keyed.groupBy("mix_source", "mix_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("mix_source", "mix_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_before"))

    sizes = {r[0]: r[1] for r in counts.groupBy("mix_source").agg(F.sum("n")).collect()}
    if len(sizes) > period:
        period = SOURCE_SLOTS * len(sizes)
    given = None if weights is None else {"" if s is None else f"={s}": w for s, w in weights.items()}
    slots = slots_per_period({s: n**temper if given is None else given.get(s, 0) for s, n in sizes.items()}, period)
    served = earliest_deadline_first(slots)
    place = {block: slot for slot, block in enumerate(served)}
    first_gap = min((b // slots[s] * period + place[s, b % slots[s]] for s, n in sizes.items() for b in [-(-n // block_docs)]), default=0)

    rank = F.row_number().over(Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_hash", "doc_id")) - 1 + F.col("mix_before")
    table = spark.createDataFrame([(s, k, slots[s], slot) for slot, (s, k) in enumerate(served)], "mix_source string, mix_turn long, mix_turns long, mix_place long")
    per_source = spark.createDataFrame([(s, n) for s, n in slots.items()], "mix_source string, mix_turns long")
    ranked = keyed.join(offsets, ["mix_source", "mix_bucket"]).withColumn("mix_rank", rank)
    blocks = ranked.join(F.broadcast(per_source), "mix_source").withColumn("mix_block", F.expr(f"mix_rank div {block_docs}"))
    blocks = blocks.withColumn("mix_turn", F.col("mix_block") % F.col("mix_turns"))
    placed = blocks.join(F.broadcast(table.drop("mix_turns")), ["mix_source", "mix_turn"])  # one row per slot of a period
    slot = F.expr(f"mix_block div mix_turns * {period}") + F.col("mix_place")
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), slot.alias("mix_slot"), "mix_rank", (slot < first_gap).alias("on_target"))

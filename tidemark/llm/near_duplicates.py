"""Near-duplicate documents by weighted similarity of their five-word shingles.

A text is a bag of shingles in which repeats count. BagMinHash gives it a
signature whose share of agreeing registers is an unbiased estimate of the
weighted Jaccard similarity: every shingle has Poisson processes over a hierarchy
of weight intervals, a text sees the points that lie below its shingle's weight,
and each register keeps the earliest point. Texts that agree in a band of
registers become candidates, and the overlap of their bags decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import stored, text_slices
from tidemark.llm.components import connected_components
from tidemark.session import materialize, new_job_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Estimates vary by 0.04 around the true value; pairs this far below the threshold are not looked at.
ESTIMATE_MARGIN = 0.16
#: Members of a bucket that meet in one task; those of larger ones are dealt to several.
BUSY_BUCKET = 3000
#: Texts, and bytes of text, on either side of the pairs that are compared together.
BLOCK_TEXTS, BLOCK_BYTES = 2000, 8 << 20
#: Size of the table that tells which documents need not be sent: 4 MB of bits whatever their number.
SENT_BITS = 1 << 25
#: Leaders of a bucket in each turn. After the first, few texts are left to compare with many.
LEADERS = (2, 16)
#: Bytes of text signed at a time; the work arrays of a slice are some twenty times as large.
SLICE = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word, followed by zeros if the text has some words but not enough for a shingle."""
    words = (text or "").lower().split()
    # Hashing a word takes less time than looking up its hash, and no memory.
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.pad(hashes, (0, SHINGLE_WORDS - len(words))) if 0 < len(words) < SHINGLE_WORDS else hashes


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle hash and count of every distinct shingle.

    A text of fewer than five words is one shingle; a blank one has none.
    """
    flat = [_word_hashes(text) for text in texts]
    if not any(map(len, flat)):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, doc = np.concatenate(flat), np.repeat(np.arange(len(texts)), list(map(len, flat)))
    last = SHINGLE_WORDS - 1
    rolled = np.zeros(len(hashes) - last, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _GOLDEN + hashes[k : len(hashes) - last + k]
    whole = doc[:-last] == doc[last:]
    doc, shingle = doc[:-last][whole], _mixed(rolled[whole])
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])])
    return doc[first], shingle[first], np.diff(np.r_[first, len(doc)])


def bag_minhash(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of registers per document; rows of documents without shingles are zero."""
    # The weight axis is cut at 0, 1, 2, 4, 8, ...; a shingle has a process on each interval below its count.
    rows, base, width = [np.arange(len(doc))], [np.zeros(len(doc))], [np.ones(len(doc))]
    low = 1
    while (above := np.flatnonzero(count > low)).size:
        rows.append(above)
        base.append(np.full(len(above), float(low)))
        width.append(np.full(len(above), float(low)))
        low *= 2
    row, base, width = (np.concatenate(x) for x in (rows, base, width))
    owner, weight = doc[row], count[row].astype(float)
    seed = _mixed(shingle[row] + base.astype(np.uint64) * _GOLDEN)
    total = np.bincount(doc, count, n_docs)
    best = np.full(n_docs * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    horizon = (np.log(REGISTERS) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        time, at = np.zeros(len(live)), 0
        while len(live):
            at += 1
            draw = _mixed(seed[live] + np.array([at], np.uint64) * _GOLDEN)
            time = time - np.log(((draw >> np.uint64(32)) + np.uint64(1)).astype(float) / 2.0**32) / (REGISTERS * width[live])
            within = time < horizon[owner[live]]
            live, time, draw = live[within], time[within], draw[within]
            height = base[live] + width[live] * (_mixed(draw) >> np.uint64(11)).astype(float) / 2.0**53
            seen = (height < weight[live]) | (base[live] == 0)
            draw = draw[seen]
            register = owner[live[seen]] * REGISTERS + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
            stamp = time[seen].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, register, stamp | _mixed(draw ^ _GOLDEN) >> np.uint64(32))
        # A register that saw no point needs a longer look at its document.
        todo = todo & (best.reshape(n_docs, REGISTERS) == np.iinfo(np.uint64).max).any(1)
        horizon = np.where(todo, 2 * horizon, horizon)
    best[best == np.iinfo(np.uint64).max] = 0
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_docs, REGISTERS)


def packed(registers: np.ndarray) -> np.ndarray:
    """The low byte of every register, seven to a 64-bit integer below a zero byte."""
    wide = np.zeros((len(registers), -(-REGISTERS // 7), 8), np.uint8)
    low = np.pad(registers.astype(np.uint8), ((0, 0), (0, -REGISTERS % 7)))
    wide[:, :, :7] = low.reshape(len(registers), -1, 7)
    return wide.view("<i8")[:, :, 0].astype(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (equal for equal texts), n_bytes, packed signature and band keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            texts = batch["text"].to_pylist()
            doc, shingle, count = bags(texts)
            registers = bag_minhash(doc, shingle, count, len(texts))
            keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_REGISTERS):
                keys = _mixed(keys * _GOLDEN + registers[:, k::BAND_REGISTERS])
            some = np.bincount(doc, minlength=len(texts)) > 0
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(some * BANDS)].astype(np.int32), pa.array(keys[some].ravel().view(np.int64)))
            digest = [xxhash.xxh3_128_digest(text or "") for text in texts]
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digest), n_bytes, pa.array(list(packed(registers)), pa.list_(pa.int64())), lists], names=["doc_id", "text_key", "n_bytes", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, text_key binary, n_bytes long, signature array<long>, bands array<long>")


def _alike(least: float) -> Column:
    """Whether the signatures sig_a and sig_b agree in enough registers."""
    low, high = "35887507618889599L", "36170086419038336L"  # 0x7f and 0x80 in each of seven bytes
    changed = [f"(sig_a[{i}] ^ sig_b[{i}])" for i in range(-(-REGISTERS // 7))]
    # Adding 0x7f carries into a byte's top bit unless its lower bits are zero.
    return F.expr(" + ".join(f"bit_count(((({x} & {low}) + {low}) | {x}) & {high})" for x in changed)) <= (1 - least) * REGISTERS


def _chunks(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The chunk of texts that each class of ``pairs`` (a, b) belongs to: class_id, chunk.

    Classes whose smallest partners have the same smallest partner are one chunk,
    or several if their texts are many or long.
    """
    first = pairs.union(pairs.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
    grouped = first.select(F.col("a").alias("class_id"), "b").join(first.select(F.col("a").alias("b"), F.least("a", "b").alias("label")), "b")
    sized = materialize(grouped.join(classes.select("class_id", "n_bytes"), "class_id"))
    parts = sized.groupBy("label").agg(F.ceil(F.greatest(F.sum("n_bytes") / BLOCK_BYTES, F.count("*") / BLOCK_TEXTS)).alias("parts"))
    return sized.join(parts, "label").select("class_id", F.xxhash64("label", F.pmod(F.xxhash64("class_id"), "parts")).alias("chunk"))


def _mostly(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``docs`` whose doc_id is in ``wanted``, and a few others whose ids share a bit with one that is."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SENT_BITS))
    word, bit = F.shiftright(place, 6).alias("word"), F.pmod(place, F.lit(64)).cast("int").alias("bit")
    bits = wanted.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return docs.select("*", word, bit).join(F.broadcast(bits), "word").where("getbit(bits, bit) = 1").select(*docs.columns)


def _overlapping(pairs: DataFrame, classes: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of classes whose bags of shingles overlap enough: shared counts over joint counts.

    The pairs between two chunks are compared together, so that a text is sent and
    cut into shingles once for many pairs.
    """
    chunks = _chunks(pairs, classes)
    blocks = pairs
    for side in "ab":
        blocks = blocks.join(chunks.select(F.col("class_id").alias(side), F.col("chunk").alias(f"{side}_chunk")), side)
    blocks = blocks.select(F.least("a_chunk", "b_chunk").alias("i"), F.greatest("a_chunk", "b_chunk").alias("j"), "a", "b")
    sent = blocks.select("i", "j", F.col("a").alias("doc_id")).union(blocks.select("i", "j", "b")).distinct()
    # A written table has a known size: while it is small, the documents are read past it and not shuffled.
    # When it is large, few of the others are shuffled.
    sent = stored(sent, "compared")
    sent = sent.join(_mostly(docs.select(F.col("doc_id").cast("long"), "text"), sent), "doc_id")
    rows = sent.selectExpr("i", "j", "doc_id AS a", "CAST(NULL AS LONG) AS b", "coalesce(text, '') AS text").union(blocks.selectExpr("i", "j", "a", "b", "CAST(NULL AS STRING)"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, {}
        for batch in batches:
            kept = []
            for i, j, a, b, text in zip(*(batch[c].to_pylist() for c in "ijab"), batch["text"], strict=True):
                if (i, j) != block:
                    block, held = (i, j), {}
                if b is None:  # the texts of a block come before its pairs
                    _, shingle, count = bags([text.as_py()])
                    held[a] = shingle, count, count.sum()
                    kept.append(False)
                    continue
                (ours, count, n), (theirs, other, m) = held[a], held[b]
                if min(n, m) < least * max(n, m):
                    kept.append(False)
                    continue
                at = np.minimum(theirs.searchsorted(ours), len(theirs) - 1)
                same = theirs[at] == ours
                shared = np.minimum(count[same], other[at[same]]).sum()
                kept.append(bool(shared >= least * (n + m - shared) > 0))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return rows.repartition("i", "j").sortWithinPartitions("i", "j", F.col("b").isNotNull()).mapInArrow(compare, "a long, b long")


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose signatures are alike."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class_id").alias(side), F.col("signature").alias(f"sig_{side}")), side)
    return pairs.where(_alike(least)).select("a", "b")


def _unsettled(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (band, a, group_id) of the buckets that hold more than one group."""
    placed = banded.join(groups.select(F.col("class_id").alias("a"), "group_id"), "a", "left").withColumn("group_id", F.coalesce("group_id", "a"))
    mixed = placed.groupBy("band").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    return materialize(placed.join(mixed.select("band"), "band"))


def _led(members: DataFrame, turn: int) -> DataFrame:
    """Members of a bucket with those of its leaders that are in other groups."""
    hashes = [F.xxhash64(F.lit(turn), F.lit(k), "a", *["band"] * (turn > 0)) for k in range(LEADERS[turn])]
    leader = F.struct(F.col("a").alias("b"), F.col("group_id").alias("other"))
    leaders = members.groupBy("band").agg(F.array_distinct(F.array(*(F.min_by(leader, h) for h in hashes))).alias("leaders"))
    pairs = members.join(leaders, "band").select("a", F.expr("inline(filter(leaders, x -> x.other != group_id))"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _apart(members: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """All pairs with alike signatures that share a bucket but no group.

    The members of a bucket's largest group only meet those of its other groups.
    """
    groups = members.groupBy("band", "group_id").agg(F.count("*").alias("n"))
    buckets = groups.groupBy("band").agg(F.max_by("group_id", F.struct("n", "group_id")).alias("largest"), F.ceil(F.sum("n") / BUSY_BUCKET).alias("parts"))
    signed = members.join(classes.select(F.col("class_id").alias("a"), F.col("signature").alias("sig_a")), "a").join(buckets, "band")
    ours = signed.where("group_id != largest").withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
    theirs = signed.select("band", F.expr("pmod(xxhash64(a), parts)").alias("part"), F.col("a").alias("b"), F.col("group_id").alias("other"), F.col("sig_a").alias("sig_b"))
    met = ours.join(theirs, ["band", "part"]).where(F.expr("group_id < other OR other = largest") & _alike(least))
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _grouped(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias("group_id"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of near duplicates among ``docs`` (doc_id, text), one row per document.

    Returns doc_id, class_id (the smallest doc_id with the same text), n_links
    (links of that class that were verified while grouping; two texts already in one
    group are not compared again), group_id (the smallest doc_id
    reachable by links) and kept (doc_id = group_id). Equal texts are one class and
    are compared once. Within a bucket each text is paired with a few leaders, other ones
    each turn, which joins most of what belongs together. Members of a bucket still in
    different groups are then all compared with each other, however many it holds. Blank
    texts, NULL included, are copies of each other only if they are equal.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "signatures")
    signatures(docs).write.parquet(folder)
    signed = spark.read.parquet(folder)
    classes = signed.groupBy("text_key").agg(F.min("doc_id").alias("class_id"), F.min("n_bytes").alias("n_bytes"), F.min_by("signature", "doc_id").alias("signature"), F.min_by("bands", "doc_id").alias("bands"))
    classes = materialize(classes)

    banded = classes.select(F.col("class_id").alias("a"), F.explode("bands").alias("band"))
    links = spark.createDataFrame([], "a long, b long")
    groups = classes.select("class_id", F.col("class_id").alias("group_id"))
    for turn in range(len(LEADERS) + 1):
        members = _unsettled(banded, groups)
        least = similarity - ESTIMATE_MARGIN
        likely = _likely(_led(members, turn), classes, least) if turn < len(LEADERS) else _apart(members, classes, least)
        found = materialize(_overlapping(materialize(likely), classes, docs, similarity))
        if not found.isEmpty():
            links = links.union(found)
            groups = _grouped(links)

    degree = links.select(F.explode(F.array("a", "b")).alias("class_id")).groupBy("class_id").agg(F.count("*").alias("n_links"))
    named = classes.select("text_key", "class_id").join(groups, "class_id", "left").join(degree, "class_id", "left")
    group = F.coalesce("group_id", "class_id")
    joined = signed.select("doc_id", "text_key").join(named, "text_key")
    return joined.select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("group_id"), (F.col("doc_id") == group).alias("kept"))

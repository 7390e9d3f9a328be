"""Removing byte strings that repeat anywhere in a corpus.

A position of a text starts a repeat when its longest previous factor, the
longest string from there that also starts earlier, has at least ``SPAN`` bytes.
In suffix order that is decided by the nearest entries with a smaller position;
those with a greater one tell the same about later copies.

The suffix order is built in parts that need nothing from each other. The
smallest hash among the 32-byte strings of a window of ``SPAN`` bytes depends on
the window alone, so equal windows share it: suffixes are dealt out by that
anchor. Neighbouring windows with the same anchor form a stretch. Equal stretches
are counted once, and only anchors with several different stretches, which lie
where repeats begin or end, need their bytes sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import squeeze, stretch_out, text_slices
from tidemark.session import materialize, new_job_dir

SPAN = 200
ANCHOR_BYTES = 32
#: Different stretches of one anchor sorted in one task, at most; windows of busier anchors are dealt out one by one.
ANCHOR_STRETCHES = 20_000
SORTED_BYTES = 2 << 20
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
STRETCH = "doc_id long, row_key long, start int, windows int, anchor long, stretch long"


def _slid_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return values if reach == width else np.minimum(values[: reach - width], values[width - reach :])


def stretches(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor hash of every stretch of texts laid end to end."""
    empty = np.empty(0, np.int64)
    if len(data) < SPAN:
        return empty, empty, empty
    hashes, reach = _BYTES[np.frombuffer(data, np.uint8)], 1
    while reach < ANCHOR_BYTES:
        hashes = hashes[:-reach] * np.uint64(0x9E3779B97F4A7C15) + hashes[reach:]
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes, reach = hashes ^ hashes >> np.uint64(29), 2 * reach
    low = np.uint64(0xFFFFFFFF)  # the place breaks ties, so the first of equal strings counts
    least = _slid_minimum(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), SPAN - ANCHOR_BYTES + 1)
    places = (least & low).astype(np.int64)
    owner = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))[: len(places)]
    start = np.flatnonzero(np.arange(len(places)) + SPAN <= ends[owner])
    if not len(start):
        return empty, empty, empty
    place = places[start]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)])
    return start[first], np.diff(np.r_[first, len(start)]), hashes[place[first]].view(np.int64)


def _find_stretches(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [(text or "").encode() for text in batch["text"].to_pylist()]
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            start, windows, anchor = stretches(data, ends)
            digest = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (start + windows + SPAN - 1).tolist(), strict=True))
            digest = np.fromiter(digest, np.uint64, len(start)).view(np.int64)
            doc = np.searchsorted(ends, start, side="right")
            ids, keys = (batch[c].to_numpy(zero_copy_only=False)[doc] if len(doc) else doc for c in ("doc_id", "row_key"))
            begin = np.r_[0, ends[:-1]][doc] if len(doc) else doc
            columns = [ids.astype(np.int64), keys.astype(np.int64), (start - begin).astype(np.int32), windows.astype(np.int32), anchor.astype(np.int64), digest]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "row_key", "start", "windows", "anchor", "stretch"])

    return docs.select("doc_id", "row_key", "text").mapInArrow(find, STRETCH)


def repeats_in_suffix_order(data: np.ndarray, starts: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which of ``starts``, given in order of position, begin ``SPAN`` bytes that occur again.

    ``data`` is followed by ``SPAN`` bytes of padding. Ranks of short prefixes are
    joined to ranks of prefixes twice as long until they cover ``SPAN`` bytes.
    """
    n = len(data) - 8
    rank = np.zeros(n, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | data[k : n + k]
    reach = 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        step = min(reach, SPAN - reach)
        if step == SPAN - reach:
            break
        rank, reach = rank[:-step] << np.uint64(32) | rank[step:], reach + step
    prefix = rank[starts] << np.uint64(32) | rank[starts + step]
    order = np.argsort(prefix, kind="stable")  # suffix order; equal prefixes stay in order of position
    same = prefix[order][1:] == prefix[order][:-1]
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = True  # the previous smaller position shares SPAN bytes
    if not keep_first:
        found[order[:-1][same]] = True  # so does the next one
    return found


def _runs(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of runs of found windows; ``first`` marks where a new stretch begins."""
    at = np.flatnonzero(found)
    opens = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | first[at[1:]]]) if len(at) else at
    return at[opens], at[np.r_[opens[1:], len(at)] - 1] if len(at) else at


def _sort_stretches(rows: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated spans within stretches (anchor, doc_id, row_key, start, windows, bytes) grouped by anchor."""

    def judge(group: list[tuple]) -> pa.RecordBatch:
        group = sorted({r[1:4]: r for r in group}.values(), key=lambda r: r[1:4])  # by position in the corpus
        data = np.frombuffer(b"".join(r[5] for r in group) + bytes(SPAN + 8), np.uint8)
        windows = np.array([r[4] for r in group])
        offset = np.repeat(np.cumsum([0, *(len(r[5]) for r in group[:-1])]), windows)
        owner, first = np.repeat(np.arange(len(group)), windows), np.r_[0, np.cumsum(windows)[:-1]]
        place = np.arange(len(owner)) - first[owner]
        begin, end = _runs(repeats_in_suffix_order(data, offset + place, keep_first), place == 0)
        start = np.array([r[3] for r in group])[owner[begin]] if len(begin) else begin
        keys = np.array([r[2] for r in group], np.int64)[owner[begin]] if len(begin) else begin
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start + place[begin], pa.int32()), pa.array(start + place[end] + SPAN, pa.int32())], names=["row_key", "begin", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "row_key", "start", "windows", "bytes")), strict=True):
                if held > SORTED_BYTES and row[0] != group[-1][0]:
                    yield judge(group)
                    group, held = [], 0
                group.append(row)
                held += len(row[5])
        if group:
            yield judge(group)

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "row_key long, begin int, end int")


def _cut_out(docs: DataFrame, wanted: DataFrame, single: bool) -> DataFrame:
    """The bytes of ``wanted`` stretches, or with ``single`` a digest of each of their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc_id, key, places in zip(batch["text"], batch["doc_id"].to_pylist(), batch["row_key"].to_pylist(), batch["places"].to_pylist(), strict=True):
                data, rows = stretch_out(text.as_py()), []
                for p in places:
                    if single:
                        rows += [(xxhash.xxh3_64_intdigest(data[i : i + SPAN]) - 2**63, doc_id, key, i, 1, b"") for i in range(p["start"], p["start"] + p["windows"])]
                    else:
                        rows.append((p["anchor"], doc_id, key, p["start"], p["windows"], data[p["start"] : p["start"] + p["windows"] + SPAN - 1]))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["anchor", "doc_id", "row_key", "start", "windows", "bytes"])

    places = wanted.groupBy("row_key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("places"))  # of one text
    schema = "anchor long, doc_id long, row_key long, start int, windows int, bytes binary"
    return squeeze(docs).join(places, "row_key").select("text", "doc_id", "row_key", "places").mapInArrow(cut, schema)


def repeated_spans(docs: DataFrame, keep_first: bool) -> DataFrame:
    """Spans (row_key, begin, end) of ``docs`` (doc_id, row_key, text) that occur elsewhere."""
    spark = docs.sparkSession
    folder = new_job_dir(spark, "stretches")
    _find_stretches(docs).write.parquet(folder)
    found = spark.read.parquet(folder)

    # Most anchors occur once. They are dropped first, by a count that moves nothing but anchors.
    repeated = found.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1").select("anchor")
    folder = new_job_dir(spark, "shared-stretches")
    found.join(repeated, "anchor").write.parquet(folder)
    found = spark.read.parquet(folder)

    place = F.struct("doc_id", "row_key", "start")
    stretch = found.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.first("windows").alias("windows"))
    stretch = materialize(stretch)
    kinds = stretch.groupBy("anchor").agg(F.count("*").alias("kinds"))
    shared = stretch.join(kinds, "anchor").select("anchor", "stretch", "n", "windows", "kinds", "first.*")

    copies = found.join(shared.where("n > 1").select("anchor", "stretch", F.struct("doc_id", "row_key", "start").alias("first")), ["anchor", "stretch"])
    if keep_first:
        copies = copies.where(place != F.col("first"))
    whole = copies.select("row_key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + SPAN - 1).alias("end"))

    several = shared.where("kinds > 1")
    spans = whole.unionByName(_sort_stretches(_cut_out(docs, several.where(F.col("kinds") <= ANCHOR_STRETCHES), False), keep_first))
    busy = several.where(F.col("kinds") > ANCHOR_STRETCHES)
    if not busy.isEmpty():
        windows = _cut_out(docs, busy, True).distinct()
        again = windows.groupBy("anchor").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
        windows = windows.join(again, "anchor")
        windows = windows.where(place != F.col("first")) if keep_first else windows
        spans = spans.unionByName(windows.select("row_key", F.col("start").alias("begin"), (F.col("start") + SPAN).alias("end")))
    return spans


def _merged(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def _with_spans(docs: DataFrame, keep_first: bool) -> DataFrame:
    keyed = docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select(F.col("doc_id").cast("long"), F.col("__row_key").alias("row_key"), "text"), keep_first)
    keyed = squeeze(keyed)
    listed = spans.groupBy(F.col("row_key").alias("__row_key")).agg(F.collect_set(F.struct("begin", "end")).alias("__spans"))  # of one text
    return keyed.join(listed, "__row_key", "left").drop("__row_key")


def removal_report(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """What removing repeats leaves of each of ``docs`` (doc_id, text), as UTF-8 bytes.

    Every byte covered by a ``SPAN``-byte string that also starts elsewhere is
    removed; with ``keep_first`` the earliest copy, by doc_id and place, stays. Strings
    are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans and
    kept_sha256. NULL texts are empty; rows equal in all columns are copies.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["__spans"].to_pylist(), strict=True):
                data, cut, digest, at = stretch_out(text.as_py()) or b"", _merged(spans), hashlib.sha256(), 0
                for begin, end in cut:
                    digest.update(data[at:begin])
                    at = end
                digest.update(data[at:])
                rows.append((len(data), sum(e - b for b, e in cut), len(cut), digest.hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_spans(docs.select(F.col("doc_id").cast("long"), "text"), keep_first).select("doc_id", "text", "__spans")
    return rows.mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated spans taken out of ``text``; the first copy stays.

    Characters are never cut: one that a span covers in part is kept. Texts of which
    nothing but white space is left are dropped; other rows and columns are unchanged.
    """

    def cut(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            kept = []
            for text, spans in zip(batch["text"].to_pylist(), batch["__spans"].to_pylist(), strict=True):
                data = stretch_out(text)
                if spans:
                    parts, at = [], 0
                    for begin, end in _merged(spans):
                        while begin < end and data[begin] & 0xC0 == 0x80:
                            begin += 1
                        while end > begin and end < len(data) and data[end] & 0xC0 == 0x80:
                            end -= 1
                        parts.append(data[at:begin])
                        at = end
                    data = b"".join([*parts, data[at:]])
                kept.append(None if data is None else data.decode())
            columns = [pa.array(kept, pa.string()) if c == "text" else batch[c] for c in names]
            gone = pa.array([not (spans and not text.strip()) for text, spans in zip(kept, batch["__spans"].to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(gone)

    names = docs.columns
    return _with_spans(docs, True).select(*names, "__spans").mapInArrow(cut, docs.schema)

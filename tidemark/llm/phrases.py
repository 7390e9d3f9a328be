"""Phrases whose words go together, from a weighted graph of overlapping word sequences.

The graph's nodes are sequences of four words and its edges sequences of five,
weighted by how often they occur. Where a piece of text ends, shorter sequences
remain; they correct the counts. A sequence of fewer words occurs as often as
edges leave the nodes that begin with it, plus the remainders that do. A node
whose whole flow runs on through one edge is part of the longer phrase and is
merged into it.

Text is lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and
into words at spaces and tabs; nothing crosses a piece. Languages are counted
apart, a NULL one as ``und``. NULL and empty texts hold no words. All counts
cover all texts. Only lang and text are read; other columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import stored, text_slices
from tidemark.session import materialize

LONGEST = 5
FEWEST = 100
BEST = 2000
#: Pairs and triples of words are first counted in this many buckets (as a power of
#: two). What falls into a rare bucket is rare, so no phrase runs through it; what is
#: rare itself but falls into a full one is merely counted in vain. Both tables of
#: full buckets take 4 MB whatever the corpus.
BUCKET_BITS = 25
BLOCK = 1 << 20
#: Bytes of text a task looks at at a time, and sequences it holds before it passes them on.
SLICE = 8 << 20
HELD = 500_000

#: Lower case for A-Z, a line break for all that ends a piece, a space for a tab.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 10 + b" ")


class _Numbers(dict):
    """Words and their numbers in order of appearance; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of ``texts``, and all texts as their numbers with a 0 after each piece."""
    numbers = _Numbers({b"\n": 0, b"": 1})
    joined = "\n".join(text for text in texts if text).encode().translate(_PLAIN) + b"\n"
    found = joined.replace(b"\n", b" \n ").split(b" ")
    sequence = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    return list(numbers), sequence[sequence != 1]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for batch in text_slices(batches, "text", SLICE):
        langs = np.array(batch["lang"].to_pylist(), object)
        texts = np.array([*batch["text"].to_pylist(), None], object)[:-1]
        for lang in set(langs):
            yield lang, *_numbered(texts[langs == lang].tolist())


def _buckets(lang: str, words: list[bytes], sequence: np.ndarray) -> dict[int, np.ndarray]:
    """The bucket of each word with the next one, and with the next two; -1 where a piece ends before."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))[sequence]
    open_, mixed, out = sequence > 0, hashes, {}
    for size in (2, 3):
        mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[size - 1 :]
        open_ = open_[:-1] & (sequence[size - 1 :] > 0)
        spread = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out[size] = np.where(open_, (spread >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), -1)
    return out


COUNTED = "lang string, word string, n long, size int, block int, counts binary"
_COUNTED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("size", pa.int32()), ("block", pa.int32()), ("counts", pa.binary())])


def count_words(docs: DataFrame, fewest: int) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Word counts ``(lang, word, n)``, and for pairs and triples which buckets ``fewest`` of them fall into, as bits.

    Every task counts its buckets in an array whose entries stop at their
    type's limit, which is not below ``fewest``; arrays are added up by blocks.
    """
    kind = np.min_scalar_type(fewest)
    limit = np.iinfo(kind).max

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {size: np.zeros(1 << BUCKET_BITS, kind) for size in (2, 3)}
        for lang, words, sequence in _by_language(batches):
            counts = np.bincount(sequence, minlength=len(words))
            counts[:2] = 0
            seen = np.flatnonzero(counts)
            rows = {"lang": [lang] * len(seen), "word": [words[i].decode() for i in seen], "n": counts[seen]}
            yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(len(seen), f.type) for f in _COUNTED], schema=_COUNTED)
            for size, buckets in _buckets(lang, words, sequence).items():
                found, counts = np.unique(buckets[buckets >= 0], return_counts=True)
                tables[size][found] = np.minimum(tables[size][found] + counts, limit)
        for size, table in tables.items():
            for block, part in enumerate(table.reshape(-1, BLOCK)):
                if part.any():
                    row = {"size": size, "block": block, "counts": zstandard.compress(part.tobytes(), 1)}
                    yield pa.RecordBatch.from_pylist([row], schema=_COUNTED)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, np.zeros(BLOCK, np.int64)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (row["size"], row["block"]) != key:
                if key:
                    yield _full(key, total)
                key, total = (row["size"], row["block"]), np.zeros(BLOCK, np.int64)
            total += np.frombuffer(zstandard.decompress(row["counts"]), kind)
        if key:
            yield _full(key, total)

    def _full(key: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(total >= fewest, bitorder="little").tobytes()
        return pa.RecordBatch.from_pylist([{"size": key[0], "block": key[1], "bits": bits}], schema=pa.schema([("size", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())]))

    counted = stored(docs.mapInArrow(count, COUNTED), "phrases")
    blocks = counted.where("block IS NOT NULL").select("size", "block", "counts").repartition("size", "block").sortWithinPartitions("size", "block")
    full = {size: np.zeros((1 << BUCKET_BITS) // 8, np.uint8) for size in (2, 3)}
    for row in blocks.mapInArrow(add_up, "size int, block int, bits binary").toLocalIterator():  # 4 MB for each size at most
        full[row.size].reshape(-1, BLOCK // 8)[row.block] = np.frombuffer(row.bits, np.uint8)
    return counted.where("word IS NOT NULL").groupBy("lang", "word").agg(F.sum("n").alias("n")), full


def count_edges(docs: DataFrame, full: dict[int, np.ndarray], longest: int) -> DataFrame:
    """``(lang, gram, n)``: sequences of ``longest`` words, or of fewer where a piece or a run of common ones ends."""
    shared = docs.sparkSession.sparkContext.broadcast(full)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, bytes]] = Counter()
        for lang, words, sequence in _by_language(batches):
            common = {}
            for size, buckets in _buckets(lang, words, sequence).items():
                bits = shared.value[size]
                common[size] = (buckets >= 0) & ((bits[buckets >> 3] >> (buckets & 7)) & 1).astype(bool)
            pairs, triples = common[2], common[3]
            more = np.zeros(len(pairs) + 1, np.int64)
            for _ in range(longest - 2):  # how many common triples follow from here
                more[: len(triples)] = np.where(triples, 1 + more[1 : len(triples) + 1], 0)
            starts = np.flatnonzero(pairs)
            steps = np.arange(longest)
            padded = np.pad(sequence, (0, longest))
            grams = np.where(steps <= 1 + more[starts, None], padded[starts[:, None] + steps], 0)
            grams, counts = np.unique(grams, axis=0, return_counts=True)
            for gram, n in zip(grams.tolist(), counts.tolist(), strict=True):
                held[lang, b" ".join([words[i] for i in gram if i])] += n
            if len(held) >= HELD:
                yield _sequences(held)
                held.clear()
        yield _sequences(held)

    def _sequences(held: Counter[tuple[str, bytes]]) -> pa.RecordBatch:
        columns = [pa.array([lang for lang, _ in held], pa.string()), pa.array([gram.decode() for _, gram in held], pa.string()), pa.array(held.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = docs.mapInArrow(count, "lang string, gram string, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def phrase_counts(edges: DataFrame, fewest: int) -> DataFrame:
    """``(lang, phrase, size, a)``: sequences of two words and more that occur ``fewest`` times.

    Every edge adds to all nodes and shorter sequences it begins with, and so
    does every remainder at the end of a piece.
    """
    size = F.size(F.split("gram", " "))
    begun = edges.select("lang", "gram", "n", F.explode(F.sequence(F.lit(2), size)).alias("size"))
    phrase = F.expr("substring_index(gram, ' ', size)").alias("phrase")
    return begun.groupBy("lang", phrase, "size").agg(F.sum("n").alias("a")).where(F.col("a") >= fewest)


def merge_paths(counts: DataFrame) -> DataFrame:
    """Leave out every phrase that always occurs within one that is a word longer.

    A phrase inside a much longer one of the same count is also inside one of
    that count that is a single word longer, so one step finds them all.
    """
    longer = counts.where("size > 2")
    heads = longer.select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase"), "a")
    tails = longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"), "a")
    flow = heads.unionByName(tails).groupBy("lang", "phrase").agg(F.max("a").alias("through"))
    return counts.join(flow, ["lang", "phrase"], "left").where("through IS NULL OR through < a").drop("through")


def collocations(docs: DataFrame, longest: int = LONGEST, fewest: int = FEWEST, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two where that makes it least
    surprising: the parts occur ``l`` and ``r`` times among ``n`` words, and the
    score is ``floor(1000 * a * n / (l * r))``, in exact arithmetic. Ties go to
    the more frequent phrase, then to the smaller one in byte order.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, full = count_words(texts, fewest)
    counts = materialize(phrase_counts(count_edges(texts, full, longest), fewest))
    single = words.where(F.col("n") >= fewest).select("lang", F.col("word").alias("part"), F.col("n").alias("f"))
    parts = single.unionByName(counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")))

    cuts = merge_paths(counts).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    cuts = (
        cuts.join(parts.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(total, "lang")
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    over, under = (F.lit(1000).cast("decimal(4,0)") * wide("a")).cast("decimal(23,0)") * wide("n"), wide("l") * wide("r")
    cuts = cuts.withColumn("over", over.cast("decimal(38,0)")).withColumn("under", under.cast("decimal(38,0)")).withColumn("score", F.expr("over div under"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each part of a language are found first, so that no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

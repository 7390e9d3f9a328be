"""Packing documents into token sequences along a space-filling curve.

Documents that share vocabulary lie close together once their hashed token
vectors are projected to a few dimensions. A Hilbert curve through that space
gives every document one sortable key that keeps neighbours near each other, so
a range sort by the key is all it takes to put related documents into the same
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.tokens import word_encoder
from tidemark.session import new_job_dir

SEQUENCE_IDS = 4096
DIMENSIONS, BITS = 4, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations, coarse levels first
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def projections(n_ids: int) -> np.ndarray:
    """A fixed pseudo-random direction in few dimensions for every token id."""
    return np.random.default_rng(20).standard_normal((n_ids, DIMENSIONS)).astype(np.float32)


def curve_keys(texts: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """The curve position of each text's token vector, scaled to unit length."""
    points = np.array([np.ones(len(ids), np.float32) @ directions.take(ids, 0) for ids in texts], np.float64).reshape(-1, DIMENSIONS)
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-12
    return hilbert_keys(((points + 1) * ((1 << BITS) - 1) / 2).round(), BITS)


def encode_with_keys(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id, shard, curve key and token ids (with the end id) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end, directions = np.array([end_id], encoder.dtype).tobytes(), projections(encoder.size)
        for part in text_slices(batches, "text"):
            ids = encoder.encode(part["text"].to_pylist())
            keys = curve_keys([np.frombuffer(x, encoder.dtype) for x in ids], directions)
            width = pa.array([encoder.dtype.itemsize] * len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["shard"], pa.array(keys, pa.int64()), width, pa.array([x + end for x in ids], pa.binary())], names=["doc_id", "shard", "key", "width", "ids"])

    return docs.mapInArrow(encode, "doc_id long, shard string, key long, width int, ids binary")


def pack(docs: DataFrame, vocabulary: str, end_id: int = 2, length: int = SEQUENCE_IDS, shard: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    One row per piece of a document: doc_id, start (the document's ids before it),
    length, ids_crc32, doc_tokens, sequence_id, offset and, with ``with_ids``, the
    ids as little-endian 32-bit integers. Neighbours along the curve are laid end
    to end and cut at ``length``; what is left at the end of a partition is cut at
    powers of two, so no sequence needs padding. NULL and empty texts are packed as
    their end id. ``shard`` names a column whose order is kept: documents are
    packed only with others of nearby shards, in curve order within a shard.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text", (F.col(shard) if shard else F.lit("")).alias("shard"))
    coded = new_job_dir(spark, "encoded")
    encode_with_keys(rows, vocabulary, end_id).write.option("compression", "zstd").parquet(coded)
    ordered = ["shard", "key", "doc_id"]

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        sequence, used, held, out = 0, 0, [], []

        def piece(doc, start, ids, total, number, offset):
            wide = ids.astype("<u4").tobytes()
            return (doc, start, len(ids), zlib.crc32(wide), total, base + number, offset, *([wide] if with_ids else []))

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for doc, width, raw in zip(batch["doc_id"].to_pylist(), batch["width"].to_pylist(), batch["ids"], strict=True):
                ids, start = np.frombuffer(raw.as_buffer(), f"<u{width}"), 0
                while start < len(ids):
                    part = ids[start : start + length - used]
                    held.append((doc, start, part, len(ids), used))
                    start, used = start + len(part), used + len(part)
                    if used == length:
                        out += [piece(d, s, p, n, sequence, o) for d, s, p, n, o in held]
                        sequence, used, held = sequence + 1, 0, []
            if out:
                yield batch_of(out)
                out = []
        room = offset = 0
        for doc, start, ids, total, _ in held:
            while len(ids):
                if not room:  # the largest power of two that what is left can fill
                    room, offset, sequence = 1 << used.bit_length() - 1, 0, sequence + 1
                part, ids = ids[:room], ids[room:]
                out.append(piece(doc, start, part, total, sequence, offset))
                start, room, offset, used = start + len(part), room - len(part), offset + len(part), used - len(part)
        if out:
            yield batch_of(out)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else [])]
    types = [pa.int64()] * 7 + [pa.binary()] * with_ids
    schema = ", ".join(f"`{n}` {'binary' if n == 'ids' else 'long'}" for n in names)
    return spark.read.parquet(coded).repartitionByRange(*ordered).sortWithinPartitions(*ordered).mapInArrow(lay, schema)

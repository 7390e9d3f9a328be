"""Token ids in Arrow files of fixed-size-list batches.

Each file holds the token stream of a run of documents, cut into sequences of
equal length. A batch has two fixed-size-list columns, ``ids`` and ``mask``, so
sequence *i* lies at a known place of a memory-mapped file and can be read
without copying or scanning. Only the last sequence of a file is padded; its
mask is false there. An index file beside it names each document's place.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.tokens import word_encoder
from tidemark.session import materialize

SEQUENCE_IDS = 2048
BATCH_SEQUENCES = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "file string, first_doc long, first_text_hash long, n_docs long, n_tokens long"


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    import pyarrow.fs as fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class _SequenceWriter:
    """Cuts a stream of ids into full batches and writes each as soon as it is full."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self._type = pa.from_numpy_dtype(dtype)
        self._schema = pa.schema([("ids", pa.list_(self._type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._out = pa.ipc.new_file(sink, self._schema)
        self._dtype, self._length, self._held = dtype, length, bytearray()
        self.n_ids = 0

    def add(self, ids: bytes) -> None:
        self._held += ids
        self.n_ids += len(ids) // self._dtype.itemsize
        full = self._length * BATCH_SEQUENCES * self._dtype.itemsize
        while len(self._held) >= full:
            self._write(np.frombuffer(bytes(self._held[:full]), self._dtype))
            del self._held[:full]

    def _write(self, ids: np.ndarray) -> None:
        padded = -len(ids) % self._length
        mask = np.arange(len(ids) + padded) < len(ids)
        columns = [np.pad(ids, (0, padded)), mask]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in columns]
        self._out.write_batch(pa.record_batch(lists, schema=self._schema))

    def close(self) -> None:
        if self._held:
            self._write(np.frombuffer(bytes(self._held), self._dtype))
        self._out.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, length: int = SEQUENCE_IDS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write the files.

    Every text is encoded whole and followed by ``end_id``; NULL and empty texts
    give the end id alone. Rows that repeat a doc_id are written one after the
    other. Each attempt of a task writes files of its own name, and only those of
    finished tasks are listed in the returned manifest, so a lost executor leaves
    no half-written file in use. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "text")
        batch = next(slices, None)
        if batch is None:
            return
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], encoder.dtype).tobytes()
        name = f"{folder}/tokens-{uuid.uuid4().hex}"
        store, path = _open(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        first, n_docs = (batch["doc_id"][0].as_py(), batch["text_hash"][0].as_py()), 0
        with store.open_output_stream(f"{path}.arrow") as data, store.open_output_stream(f"{path}.index") as places:
            out, index = _SequenceWriter(data, encoder.dtype, length), pa.ipc.new_file(places, INDEX)
            while batch is not None:
                starts = []
                for ids in encoder.encode(batch["text"].to_pylist()):
                    starts.append(out.n_ids)
                    out.add(ids + end)
                sizes = np.diff([*starts, out.n_ids])
                index.write_batch(pa.record_batch([batch["doc_id"], pa.array(starts), pa.array(sizes)], schema=INDEX))
                n_docs += batch.num_rows
                batch = next(slices, None)
            out.close()
            index.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": [first[0]], "first_text_hash": [first[1]], "n_docs": [n_docs], "n_tokens": [out.n_ids]})

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_hash")
    return materialize(ordered.mapInArrow(write, MANIFEST))


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Each document's ids, read back from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers. Only the
    batches that hold a document are touched.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "first_text_hash").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist(), strict=True):
                store, path = _open(file)
                with store.open_input_file(f"{path}.arrow") as data, store.open_input_file(f"{path}.index") as places:
                    sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(places)
                    per_batch = sequences.schema.field("ids").type.list_size * BATCH_SEQUENCES
                    at, ids = -1, np.empty(0)
                    for k in range(index.num_record_batches):
                        docs, sums = index.get_batch(k), []
                        for start, size in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
                            crc, end = 0, start + size
                            while start < end:
                                if start // per_batch != at:
                                    at = start // per_batch
                                    ids = sequences.get_batch(at)["ids"].flatten().to_numpy()
                                piece = ids[start - at * per_batch : end - at * per_batch]
                                crc = zlib.crc32(piece.astype("<u4"), crc)
                                start += len(piece)
                            sums.append(crc)
                        starts = pc.add(docs["start"], offset)
                        yield pa.RecordBatch.from_arrays([docs["doc_id"], starts, docs["n_tokens"], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(spark.sparkContext.defaultParallelism, "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

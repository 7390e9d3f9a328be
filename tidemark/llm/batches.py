"""Walking Arrow batches in slices of bounded size inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.session import new_job_dir

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes per slice, one row at least.

    Work arrays are several times as large as the text they describe, so their
    size follows the slice and not the number of rows Spark put in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table, so that what follows reads it again and knows its true size."""
    folder = new_job_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def squeeze(texts: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` with ``column`` compressed, so that a shuffle moves a third of the bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [None if text is None else packer.compress(text.encode()) for text in batch[column].to_pylist()]
            columns = [pa.array(packed, pa.binary()) if name == column else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = StructType([StructField(f.name, BinaryType() if f.name == column else f.dataType) for f in texts.schema])
    return texts.mapInArrow(pack, schema)


def stretch_out(packed: bytes | None) -> bytes | None:
    """The UTF-8 bytes of a text that ``squeeze`` compressed."""
    return None if packed is None else zstandard.decompress(packed)

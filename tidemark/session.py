"""Where jobs keep the files they write, and small file-system helpers.

Jobs that write tables, models or streaming checkpoints place them under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output, as the session configures it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "their tables, models and stream checkpoints"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for small reduced tables (distinct values with counts) that several
    branches of a plan read: the inputs are scanned once, the lineage is cut,
    and a lost executor re-reads the checkpoint instead of the inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run has used, under the shared folder."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    """The size of a file in bytes; 0 when it is absent."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen()) if fs.exists(p) else 0


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (markers, metadata) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        io_utils = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        return str(io_utils.toString(stream, "UTF-8"))
    finally:
        stream.close()

"""Reading the service's tables, as batches or as streams.

A table lives at ``<root>/<name>.parquet``: one file, or a folder of part files
to which new files may be added. Streams read the same files through the file
source, so a stream over a finished table yields exactly its rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import is_dir
from tidemark.sources import csv_files


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's Parquet files or, for passenger tables without any, its CSV files (``<root>/<name>.csv``)."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as missing:
        if name not in csv_files.PASSENGER_TABLES or missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return csv_files.read_passengers(spark, f"{root.rstrip('/')}/{name}.csv", name == "passenger_batches")


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table read as a stream.

    A micro-batch takes all files that have arrived, so that it keeps the whole
    cluster busy; ``files_per_trigger`` makes it smaller. The schema is taken
    from the table once, so the stream never infers it.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def spread(df: DataFrame) -> DataFrame:
    """Give per-row heavy work (JSON and CSV parsing) at least one task per core.

    A large table already arrives in many splits and is returned as it is; a
    table read as fewer splits than the session's parallelism is dealt out
    round-robin first, so its parsing does not run in a single task.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

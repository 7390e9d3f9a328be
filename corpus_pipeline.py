"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns the ones it
keeps, with the same columns; the last returns the packed sequences. ``run``
writes every stage's result as Parquet and reads it again, so a stage never
repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, near_duplicates, packing, repeated_spans, toxicity
from tidemark.llm.queries import TOXIC_SCORE, held_out
from tidemark.llm.tokens import default_vocabulary
from tidemark.session import new_job_dir
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.reject(docs, toxicity.fit(docs, labels), TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one already holds."""
    cut = repeated_spans.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of the mixture, which the written files keep."""
    return mixing.mix(docs).orderBy("mix_slot", "mix_rank", "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed pieces with their ids; each file of the mixture is packed by itself, in order."""
    return packing.pack(docs.withColumn("mixed_part", F.input_file_name()), default_vocabulary(), shard="mixed_part", with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_job_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

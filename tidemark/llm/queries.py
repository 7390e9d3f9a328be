"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    conversation_trie,
    embedding_duplicates,
    fingerprints,
    html_text,
    mixing,
    near_duplicates,
    packing,
    phrases,
    repeated_spans,
    token_files,
    toxicity,
    url_reputation,
    warc,
)
from tidemark.llm.tokens import default_vocabulary
from tidemark.session import new_job_dir
from tidemark.sources.tables import read_table

TOXIC_SCORE = 0.3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id; their labels teach nothing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    docs = read_table(spark, sf_dir, "documents")
    manifest = token_files.write_token_files(docs, new_job_dir(spark, "token-files"), default_vocabulary())
    return token_files.read_token_files(spark, manifest)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 ids, one row per piece."""
    return packing.pack(read_table(spark, sf_dir, "documents"), default_vocabulary())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_hits")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's url.

    Pages have no reviewed outcome here, so one counts as bad when its host's name
    advertises gambling, pills or tracking.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages, URL_RULES, F.col("host").rlike(url_reputation.SPAM_NAMES))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, sf_dir, "pages"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mixture of sources weighted by the root of their size."""
    return mixing.mix(read_table(spark, sf_dir, "documents").select("doc_id", "source", "n_chars"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return fingerprints.compare_versions(fingerprints.with_next(docs))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return embedding_duplicates.link_embeddings(read_table(spark, sf_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings that repeat anywhere."""
    return repeated_spans.removal_report(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives without repeated payloads and report each page as read back."""
    manifest = warc.write_archives(read_table(spark, sf_dir, "pages"), new_job_dir(spark, "warc"))
    records = warc.resolve_revisits(warc.read_archives(manifest, with_html=False))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))


def shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each led by some turns of another one."""
    turns = conversation_trie.turn_table(read_table(spark, sf_dir, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.lead_in(turns))

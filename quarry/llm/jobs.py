"""The operators of this package applied to the `documents` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import contaminated, find_contamination
from quarry.llm.fingerprints import edited_fingerprints
from quarry.llm.licenses import scan_licenses
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import cut_documents, pack
from quarry.llm.personal_data import KINDS, fit_spans, personal_data, spans_text
from quarry.llm.quality import fit_quality
from quarry.llm.shards import assign_shards
from quarry.llm.token_files import read_token_files, with_crc32, write_token_files
from quarry.llm.tokens import vocabulary_text
from quarry.llm.toxicity import ToxicityChain, fit_chain
from quarry.session import scratch_path
from quarry.sources.tables import read_table

N_SHARDS = 40
SEQUENCE_TOKENS = 2048
# Word runs that near-duplicates have in common, in percent of all that either has.
NEAR_DUPLICATE_PERCENT = 85
# Labelled categories in the order of the chain; the last one decides.
CATEGORIES = ("quality", "toxic")
# Documents that score less are taken for badly written.
GOOD_SCORE = 0.3


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that each document carries."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for each document; shards have equal row counts and the corpus's mixture of sources."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_token_files(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum, read back from them."""
    output = output or scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output, vocabulary_text(vocabulary_path))
    return with_crc32(read_token_files(spark, output))


def packed_sequences(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Each token piece of `docs` and its place in a training sequence."""
    return pack(cut_documents(docs, vocabulary_text(vocabulary_path), SEQUENCE_TOKENS).drop("ids"), SEQUENCE_TOKENS)


def document_sequences(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(read_table(spark, data_dir, "documents"), vocabulary_path)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "longest")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether the document stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_PERCENT).drop("text_key")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, beside that of a half rewritten text."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(docs, fit_spans(docs)).select(
        "row.doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """A chain fitted on the labelled documents of the folder."""
    return fit_chain(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), CATEGORIES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities of being well written and of being toxic, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity_chain(spark, data_dir).score(docs).select(
        "row.doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is well written. A fifth of the labels, told by a hash of the id, is held out for tests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("good"))
    return (fit_quality(docs, labels).score(docs).select("row.doc_id", "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))

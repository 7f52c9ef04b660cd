"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the tables; what it returns is saved and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import remove_contaminated
from quarry.llm.jobs import CATEGORIES, packed_sequences
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.personal_data import fit_spans, redact
from quarry.llm.toxicity import fit_chain
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a chain fitted on the labelled ones finds toxic."""
    chain = fit_chain(docs, read_table(spark, data_dir, "labels"), CATEGORIES)
    return chain.score(docs).filter(F.col("p_toxic") < 0.5).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return redact(docs, fit_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place each document's tokens in a training sequence."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

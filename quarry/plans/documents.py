"""Jobs over free-text documents: sparse term counts, TF-IDF weights and word vectors.

A term is a maximal run of Unicode letters or decimal digits in the lower-cased
text; everything else separates terms. Counting is a plain group-by on
(document, term), so a long document is spread over tasks by its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.word_vectors import word_vectors
from quarry.sources.tables import read_table

TERM_PATTERN = r"[\p{L}\p{Nd}]+"
# Parts of the documents, a power of two.
DOCUMENT_PARTS = 16


def tokens(text: Column) -> Column:
    """Terms of a text, in order (an empty array for null or empty text)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0), F.array().cast("array<string>"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (document, term) with its number of occurrences."""
    docs = documents(spark, data_dir)
    return (docs.select("doc_id", F.explode(tokens(F.col("text"))).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n")))


TERM_COUNTS_SQL = (
    "SELECT doc_id, term, count(*) AS n FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), "
    "'[\\p{L}\\p{Nd}]+')) AS term FROM documents) GROUP BY doc_id, term")


def text_features(spark: SparkSession, data_dir: str, min_df: int = 2) -> DataFrame:
    """TF-IDF with idf = ln((N + 1) / (df + 1)); terms in fewer than `min_df` documents dropped.

    Occurrences are shuffled once, by term and part of the documents, which serves the counts per
    document as well as those per term. The parts spread a very frequent term over several tasks.
    """
    docs = documents(spark, data_dir)
    n_docs = docs.count()
    terms = (docs.select("doc_id", F.explode(tokens(F.col("text"))).alias("term"))
             .withColumn("part", F.hash("doc_id").bitwiseAND(F.lit(DOCUMENT_PARTS - 1))).repartition("term", "part"))
    tf = terms.groupBy("term", "part", "doc_id").agg(F.count(F.lit(1)).alias("tf"))
    df = (tf.groupBy("term", "part").agg(F.count(F.lit(1)).alias("n"))
          .groupBy("term").agg(F.sum("n").alias("df"), F.collect_list("part").alias("parts"))
          .where(F.col("df") >= min_df).select("term", "df", F.explode("parts").alias("part")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1)).cast("double"))
    return tf.join(df, ["term", "part"]).select("doc_id", "term", "tf", "df", (F.col("tf") * idf).alias("tfidf"))


TEXT_FEATURES_SQL = (
    f"WITH t AS ({TERM_COUNTS_SQL}), d AS (SELECT term, count(*) AS df FROM t GROUP BY term HAVING count(*) >= 2), "
    "n AS (SELECT count(*) AS n FROM documents) "
    "SELECT t.doc_id, t.term, t.n AS tf, d.df, t.n * ln((n.n + 1) / (d.df + 1)) AS tfidf FROM t JOIN d USING (term), n")


def term_embeddings(spark: SparkSession, data_dir: str, size: int = 32, min_count: int = 1, seed: int = 11) -> DataFrame:
    """Word vectors (skip-gram) of terms seen at least `min_count` times: term, count and the vector as an array."""
    docs = documents(spark, data_dir).select(tokens(F.col("text")).alias("terms"))
    return word_vectors(docs, "terms", size, window=5, seed=seed).where(F.col("n") >= min_count)

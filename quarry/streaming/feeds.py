"""Structured Streaming jobs over arriving loan and payment feeds, and the keyed
result tables they update.

A keyed table is a Parquet folder to which every batch is appended; readers take
the latest row of each key. What a batch holds is therefore never lost, whatever
order batches come in, and appending a batch again changes nothing.

Exact de-duplication of redelivered payment ids keeps one state entry per id in
the stream's checkpoint (no watermark: redeliveries may come months late), and
the day-and-channel aggregate keeps no watermark either, so late rows always
count in their day. On a cluster, set the RocksDB state store provider so that
this state lives on executor disk rather than heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_item, parse_amount
from quarry.sources.tables import latest_per_key

def append_batch(rows: DataFrame, table_dir: str) -> None:
    """Add a batch of new or revised rows to the keyed table."""
    rows.write.mode("append").parquet(table_dir)


def read_keyed_table(spark: SparkSession, table_dir: str, schema: str, key: list[str], version_col: str) -> DataFrame:
    """The row with the greatest version of each key; rows equal in both are copies."""
    return latest_per_key(spark.read.schema(schema).parquet(table_dir), key, version_col)


def _totals_table(totals: DataFrame, schema: str, table_dir: str, checkpoint: str, key: list[str]) -> DataFrame:
    """Keep running totals in a keyed table. They only grow, so the row with the most payments is the latest."""
    spark = totals.sparkSession
    append_batch(spark.createDataFrame([], schema), table_dir)  # so that a feed without rows gives an empty table
    _run(totals.writeStream.outputMode("update").foreachBatch(lambda df, _: append_batch(df, table_dir)), checkpoint)
    return read_keyed_table(spark, table_dir, schema, key, "n_payments")


def _run(stream, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def distinct_payments_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).dropDuplicates(["payment_id"])


def payment_totals(spark: SparkSession, source: str, schema: str, table_dir: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Running per-loan totals of distinct payments, kept in a keyed table."""
    pays = distinct_payments_stream(spark, source, schema, files_per_batch)
    totals = pays.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(parse_amount("amount")).alias("total_paid"),
        F.max("paid_ts").alias("last_paid_ts"))
    return _totals_table(totals, "loan_id bigint, n_payments bigint, total_paid double, last_paid_ts timestamp", table_dir, checkpoint, ["loan_id"])


def daily_channel_totals(spark: SparkSession, source: str, schema: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per UTC day of payment and cleaned channel, counts and sums of distinct payments;
    no watermark, so rows of any lateness still update their day."""
    pays = distinct_payments_stream(spark, source, schema, files_per_batch)
    daily = (pays.select(utc_day(F.col("paid_ts")).alias("pay_day"),
                         F.coalesce(clean_item(F.col("channel")), F.lit("unknown")).alias("channel"),
                         parse_amount("amount").alias("_amt"))
             .groupBy("pay_day", "channel").agg(F.count(F.lit(1)).alias("n_payments"), F.sum("_amt").alias("total_paid")))
    return _totals_table(daily, "pay_day date, channel string, n_payments bigint, total_paid double", table_dir, checkpoint, ["pay_day", "channel"])


def score_stream(spark: SparkSession, source: str, schema: str, scorer, out_dir: str, checkpoint: str,
                 key: list[str], files_per_batch: int | None = None, cutoff: float = 0.5) -> DataFrame:
    """Append `scorer`'s probability and a 0/1 flag for each arriving record; no state.

    The file sink commits each micro-batch once through its checkpoint, so a
    restart neither skips nor repeats a batch. Redelivered copies of a record are
    equal, so the returned view reads each key once.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    src = reader.parquet(source)
    p = scorer({c: F.col(c) for c in src.columns})
    scored = src.select(*key, p.alias("p_bad"), F.when(p.isNotNull(), (p >= F.lit(cutoff)).cast("int")).alias("flag"))
    _run(scored.writeStream.format("parquet").outputMode("append").option("path", out_dir), checkpoint)
    return spark.read.parquet(out_dir).dropDuplicates(key)

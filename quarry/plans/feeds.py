"""Ingest jobs over the delivered loan and payment feeds: validation with a
quarantine, keyed upserts of loan versions, payment roll-ups exported as text,
and the streaming versions of the payment and scoring jobs.

Jobs that write take an output folder; by default each run gets a fresh
folder under the session's checkpoint folder (`spark.checkpoint.dir`), so a
cluster run writes to shared storage. Pass the same folders again to resume.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scorers import stream_default_probability
from quarry.functions.text import parse_amount
from quarry.session import scratch_path
from quarry.sources.tables import LOAN_SCHEMA, PAYMENT_SCHEMA, current_loans, distinct_payments, feed_path
from quarry.streaming import feeds

log = logging.getLogger(__name__)


def _folder(spark: SparkSession, given: str | None, name: str) -> str:
    return (given or scratch_path(spark, name)).rstrip("/")


# ---------------------------------------------------------------- validation with a quarantine

def rejection_reason(c=F.col) -> Column:
    """The first rule a loan row breaks, in rule order, or null for a valid row."""
    rules = [
        ("term", c("term_length").isNull() | ~c("term_length").isin(36.0, 60.0)),
        ("amount", ~(c("loan_amnt") > 0)),
        ("rate", ~((c("int_rate") > 0) & (c("int_rate") <= 100))),
        ("income", c("annual_inc").isNull() | ~(c("annual_inc") > 0)),
        ("dti", c("dti") < 0),
        ("revol", c("revol_util") < 0),
        ("emp", (c("emp_length") < 0) | (c("emp_length") > 10)),
    ]
    out = None
    for reason, broken in reversed(rules):
        cond = F.coalesce(broken, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else F.when(cond, F.lit(reason)).otherwise(out)
    return out


def loan_ingest_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read loans with the declared schema, count exact repeats once, write valid
    rows to `<out>/clean` and invalid ones with their first failing reason to
    `<out>/quarantine`, record read/valid/quarantined counts in `<out>/counts`,
    and return the clean table."""
    out = _folder(spark, out_dir, "loan-ingest")
    raw = spark.read.schema(LOAN_SCHEMA).parquet(f"{data_dir.rstrip('/')}/loans.parquet")
    checked = raw.dropDuplicates(["id", "updated_ts"]).withColumn("reason", rejection_reason())
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/_checked")
    staged = spark.read.parquet(f"{out}/_checked")
    cols = [f.name for f in raw.schema.fields]
    staged.where(F.col("reason").isNull()).select(*cols).write.mode("overwrite").parquet(f"{out}/clean")
    staged.where(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = staged.agg(F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("reason").isNull()).alias("n_valid"),
                        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined")) \
        .crossJoin(raw.agg(F.count(F.lit(1)).alias("n_read")))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    c = spark.read.parquet(f"{out}/counts").first()
    log.info("loans read %d, distinct %d, valid %d, quarantined %d", c["n_read"], c["n_distinct"], c["n_valid"],
             c["n_quarantined"])
    return spark.read.parquet(f"{out}/clean")


_INVALID_SQL = ("term_length IS NULL OR term_length NOT IN (36, 60) OR NOT loan_amnt > 0 OR NOT (int_rate > 0 AND int_rate <= 100) "
                "OR annual_inc IS NULL OR NOT annual_inc > 0 OR coalesce(dti < 0, false) OR coalesce(revol_util < 0, false) "
                "OR coalesce(emp_length < 0 OR emp_length > 10, false)")
LOAN_INGEST_VALIDATE_SQL = f"SELECT DISTINCT ON (id, updated_ts) * FROM loans WHERE NOT ({_INVALID_SQL})"


# ---------------------------------------------------------------- keyed upsert of loan versions

def loan_current_upsert(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                        batch_unit: str = "year") -> DataFrame:
    """Add loans, batch by batch in arrival order (one batch per `batch_unit` of loaded_ts), to a
    table keyed by id, and return the latest updated_ts of each id.

    The result depends neither on batch boundaries nor on their order, and a rerun changes nothing.
    """
    target = _folder(spark, target_dir, "loan-current")
    loans = spark.read.schema(LOAN_SCHEMA).parquet(f"{data_dir.rstrip('/')}/loans.parquet")
    # One row per arrival period: a short list on the driver (years of history).
    periods = sorted((r[0] for r in loans.select(F.date_trunc(batch_unit, "loaded_ts")).distinct().collect()), key=lambda t: (t is None, t or 0))
    arrived = F.col("loaded_ts")
    for start, end in zip(periods, periods[1:] + [None]):
        # Bounds on the column itself let the scan skip files of other periods.
        batch = arrived.isNull() if start is None else arrived >= F.lit(start) if end is None else (arrived >= F.lit(start)) & (arrived < F.lit(end))
        feeds.append_batch(loans.where(batch), target)
    return feeds.read_keyed_table(spark, target, LOAN_SCHEMA, ["id"], "updated_ts")


LOAN_CURRENT_UPSERT_SQL = "SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC) = 1"


# ---------------------------------------------------------------- payment roll-up exported as text

def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    pays = distinct_payments(spark, data_dir).select("loan_id", parse_amount("amount").alias("_amt"))
    per_loan = pays.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.count_if(F.col("_amt").isNull()).alias("n_bad_amounts"),
        F.sum("_amt").alias("total_paid"), F.max("_amt").alias("max_paid"))
    loans = current_loans(spark, data_dir).select("id", "addr_state", "bad_loan")
    return loans.join(per_loan, loans["id"] == per_loan["loan_id"]).select(
        "id", "addr_state", "bad_loan", "n_payments", "n_bad_amounts", "total_paid", "max_paid")


def payment_rollup_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per current loan with payments, payment counts and parsed totals; written as
    comma-delimited text with a header, replacing any earlier output, and returned."""
    out = _folder(spark, out_dir, "payment-rollup")
    rollup = payment_rollup(spark, data_dir)
    rollup.write.mode("overwrite").option("header", True).csv(out)
    return rollup


PAYMENT_ROLLUP_JOIN_SQL = (
    "WITH p AS (SELECT DISTINCT ON (payment_id) loan_id, CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), "
    "'-?[0-9]+(\\.[0-9]+)?') THEN replace(trim(amount), ',', '')::DOUBLE END AS amt FROM loan_payments), "
    "l AS (SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ts DESC) = 1) "
    "SELECT l.id, l.addr_state, l.bad_loan, count(*) AS n_payments, count(*) FILTER (WHERE amt IS NULL) AS n_bad_amounts, "
    "sum(amt) AS total_paid, max(amt) AS max_paid FROM l JOIN p ON p.loan_id = l.id GROUP BY l.id, l.addr_state, l.bad_loan")


# ---------------------------------------------------------------- streaming jobs

def payment_stream_totals(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-loan running totals of distinct payments from the payment feed read as a stream."""
    return feeds.payment_totals(spark, feed_path(data_dir, "loan_payments"), PAYMENT_SCHEMA,
                                _folder(spark, table_dir, "payment-totals"),
                                _folder(spark, checkpoint, "payment-totals-state"), files_per_batch)


PAYMENT_STREAM_TOTALS_SQL = (
    "WITH p AS (SELECT DISTINCT ON (payment_id) loan_id, paid_ts, CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), "
    "'-?[0-9]+(\\.[0-9]+)?') THEN replace(trim(amount), ',', '')::DOUBLE END AS amt FROM loan_payments) "
    "SELECT loan_id, count(*) AS n_payments, sum(amt) AS total_paid, max(paid_ts) AS last_paid_ts FROM p GROUP BY loan_id")


def payment_daily_stream_window(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per UTC pay day and channel, distinct payments counted and summed from the stream."""
    return feeds.daily_channel_totals(spark, feed_path(data_dir, "loan_payments"), PAYMENT_SCHEMA,
                                      _folder(spark, table_dir, "payment-daily"),
                                      _folder(spark, checkpoint, "payment-daily-state"), files_per_batch)


PAYMENT_DAILY_STREAM_WINDOW_SQL = (
    "WITH p AS (SELECT DISTINCT ON (payment_id) (paid_ts AT TIME ZONE 'UTC')::DATE AS pay_day, "
    "coalesce(lower(trim(channel)), 'unknown') AS channel, CASE WHEN regexp_full_match(replace(trim(amount), ',', ''), "
    "'-?[0-9]+(\\.[0-9]+)?') THEN replace(trim(amount), ',', '')::DOUBLE END AS amt FROM loan_payments) "
    "SELECT pay_day, channel, count(*) AS n_payments, sum(amt) AS total_paid FROM p GROUP BY pay_day, channel")


def loan_score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                      files_per_batch: int | None = None, scorer=stream_default_probability) -> DataFrame:
    """Score loan records as they stream in and append (id, updated_ts, p_bad, flag)."""
    return feeds.score_stream(spark, feed_path(data_dir, "loans"), LOAN_SCHEMA, scorer,
                              _folder(spark, out_dir, "loan-scores"), _folder(spark, checkpoint, "loan-scores-state"),
                              ["id", "updated_ts"], files_per_batch)


LOAN_SCORE_STREAM_SQL = (
    "WITH l AS (SELECT DISTINCT ON (id, updated_ts) *, CASE WHEN dti IS NOT NULL AND term_length IS NOT NULL AND "
    "annual_inc IS NOT NULL AND annual_inc > 0 THEN 1 / (1 + exp(-(-3 + 0.1 * int_rate + 0.02 * dti + "
    "0.3 * (term_length = 60)::INT - 0.2 * ln(annual_inc / 50000)))) END AS p FROM loans) "
    "SELECT id, updated_ts, p AS p_bad, CASE WHEN p IS NULL THEN NULL WHEN p >= 0.5 THEN 1 ELSE 0 END AS flag FROM l")

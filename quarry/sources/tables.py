"""Table readers and the de-duplication rules the delivered tables need.

Every reader takes the folder that holds `<name>.parquet` files, so the same
code runs on a laptop folder or an object-store prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest version.

    A `max_by` aggregate merges partial results map-side, so an id with many
    revisions never lands in one task whole. Each column has an aggregate of its
    own, so columns that the caller drops are neither read nor shuffled.
    """
    keys = [key] if isinstance(key, str) else key
    latest = df.groupBy(*keys).agg(*[F.max_by(c, version_col).alias(c) for c in df.columns if c not in keys])
    return latest.select(*df.columns)


def current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loan records: per id, the version with the greatest updated_ts."""
    return latest_per_key(read_table(spark, data_dir, "loans"), "id", "updated_ts")


def distinct_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced homes with exact redeliveries counted once (rows equal in id are copies)."""
    return read_table(spark, data_dir, "homes").dropDuplicates(["id"])


def unpriced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "homes_unpriced")


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with redeliveries counted once (rows equal in payment_id are copies)."""
    return read_table(spark, data_dir, "loan_payments").dropDuplicates(["payment_id"])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Integer and floating columns in table order."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in numeric and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


# Declared schemas of the delivered feeds: ingest reads with these, never an inferred one.
LOAN_SCHEMA = (
    "id bigint, updated_ts timestamp, loaded_ts timestamp, bad_loan int, loan_amnt double, term_length double, "
    "int_rate double, emp_length double, annual_inc double, dti double, delinq_2yrs double, revol_util double, "
    "total_acc double, longest_credit_length double, home_ownership string, purpose string, addr_state string, "
    "verification_status string, emp_title string")
PAYMENT_SCHEMA = "payment_id bigint, loan_id bigint, paid_ts timestamp, loaded_ts timestamp, amount string, channel string"


def feed_path(data_dir: str, name: str) -> str:
    """A glob naming exactly `<name>.parquet`, so that a table delivered as one file
    (not a folder) can also be read as a stream; a folder is listed as usual."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"

"""Loan features as they were known at the time of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import parse_amount
from quarry.sources.tables import read_table


def loan_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment totals of every loan record from the payments known at its time.

    A payment is known once it is both paid and loaded, so its later time alone decides. Records and
    payments form one series per loan; each day of it is added up by itself and starts from the
    totals of the days before, so the series of a loan with very many payments is spread over tasks.
    """
    records = (read_table(spark, data_dir, "loans").groupBy("id", "updated_ts").agg(F.max("bad_loan").alias("bad_loan"))
               .withColumns({"at": F.col("updated_ts"), "is_record": F.lit(1)}))
    copies = read_table(spark, data_dir, "loan_payments").filter("loan_id is not null and paid_ts is not null and loaded_ts is not null")
    payments = (copies.groupBy("payment_id")
                .agg(F.min(F.struct(F.greatest("paid_ts", "loaded_ts").alias("at"), F.col("loan_id").alias("id"), "paid_ts", "amount")).alias("p"))
                .select("p.*", F.lit(0).alias("is_record"), F.lit(1).alias("payment")).withColumn("amount", parse_amount("amount")))
    series = records.unionByName(payments, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    def totals(over) -> dict:
        return {"n_payments": over(F.sum("payment")), "n_reversals": over(F.sum((F.col("amount") < 0).cast("long"))),
                "total_paid": over(F.sum("amount")), "last_paid_ts": over(F.max("paid_ts"))}

    days = series.groupBy("id", "day").agg(*[c.alias(f"day_{name}") for name, c in totals(lambda c: c).items()])
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{name}": (F.max if name == "last_paid_ts" else F.sum)(f"day_{name}").over(earlier)
              for name in ("n_payments", "n_reversals", "total_paid", "last_paid_ts")}
    days = days.select(F.col("id").alias("_id"), F.col("day").alias("_day"), *[c.alias(name) for name, c in before.items()])
    so_far = Window.partitionBy("id", "day").orderBy("at", "is_record").rowsBetween(Window.unboundedPreceding, 0)
    known = series.withColumns(totals(lambda c: c.over(so_far))).filter("is_record = 1")
    known = known.join(days, F.col("id").eqNullSafe(F.col("_id")) & F.col("day").eqNullSafe(F.col("_day")), "left")

    def both(name: str):
        return F.coalesce(F.col(name) + F.col(f"before_{name}"), name, f"before_{name}")

    last = F.greatest("last_paid_ts", "before_last_paid_ts")
    return known.select(
        "id", "updated_ts", "bad_loan", F.coalesce(both("n_payments"), F.lit(0)).cast("long").alias("n_payments"),
        F.coalesce(both("n_reversals"), F.lit(0)).cast("long").alias("n_reversals"), both("total_paid").alias("total_paid"),
        last.alias("last_paid_ts"), ((F.unix_micros("updated_ts") - F.unix_micros(last)) / 86_400_000_000).alias("days_since_paid"))


LOAN_FEATURES_ASOF_SQL = (
    "WITH p AS (SELECT DISTINCT ON (payment_id) payment_id, loan_id, paid_ts, greatest(paid_ts, loaded_ts) AS known_ts, CASE WHEN "
    "regexp_full_match(replace(trim(amount), ',', ''), '-?[0-9]+(\\.[0-9]+)?') THEN replace(trim(amount), ',', '')::DOUBLE END AS amt "
    "FROM loan_payments WHERE paid_ts IS NOT NULL AND loaded_ts IS NOT NULL AND loan_id IS NOT NULL ORDER BY payment_id, known_ts, loan_id, paid_ts, amount NULLS FIRST), "
    "r AS (SELECT id, updated_ts, max(bad_loan) AS bad_loan FROM loans GROUP BY 1, 2) "
    "SELECT r.id, r.updated_ts, r.bad_loan, count(p.known_ts) AS n_payments, count(p.known_ts) FILTER (WHERE amt < 0) AS n_reversals, sum(amt) AS total_paid, "
    "max(paid_ts) AS last_paid_ts, date_diff('microsecond', max(paid_ts), r.updated_ts) / 86400000000 AS days_since_paid "
    "FROM r LEFT JOIN p ON p.loan_id = r.id AND p.known_ts <= r.updated_ts GROUP BY r.id, r.updated_ts, r.bad_loan")

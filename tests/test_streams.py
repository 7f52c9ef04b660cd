"""Streaming and upsert jobs: restarts, redeliveries and reruns do not change results.

Each test builds a landing folder by splitting a delivered table into files in
arrival order, feeds part of it, stops, feeds the rest and restarts on the same
checkpoint; the final table must equal the batch result.
"""

import os
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import feeds as feed_jobs
from quarry.plans import loans
from quarry.sources.tables import LOAN_SCHEMA, PAYMENT_SCHEMA
from quarry.streaming import feeds
from tests.oracle import assert_same


def _land(spark, data_dir, table, landing, parts):
    """Write `table` into `landing` as `parts` files in loaded_ts order; return the paths."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    tiles = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_ts")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part-{p}")
        tiles.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, into):
    os.makedirs(into, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(into, f"{os.path.basename(p)}-{name}"))


def test_payment_totals_survive_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    paths = _land(spark, odd_dir, "loan_payments", os.path.join(work, "parts"), 4)
    src = os.path.join(work, "feed")
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    _feed(paths[:2], src)
    feeds.payment_totals(spark, src, PAYMENT_SCHEMA, table, ck, files_per_batch=1)
    # Redeliver an already-fed file as well as the remaining ones, then restart.
    _feed(paths[2:], src)
    os.link(os.path.join(src, sorted(os.listdir(src))[0]), os.path.join(src, "redelivered.parquet"))
    got = feeds.payment_totals(spark, src, PAYMENT_SCHEMA, table, ck, files_per_batch=1)
    assert_same(got, feed_jobs.PAYMENT_STREAM_TOTALS_SQL, odd_dir)


def test_daily_totals_survive_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    paths = _land(spark, odd_dir, "loan_payments", os.path.join(work, "parts"), 3)
    src = os.path.join(work, "feed")
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    _feed(paths[:1], src)
    feeds.daily_channel_totals(spark, src, PAYMENT_SCHEMA, table, ck, files_per_batch=1)
    _feed(paths[1:], src)
    got = feeds.daily_channel_totals(spark, src, PAYMENT_SCHEMA, table, ck, files_per_batch=1)
    assert_same(got, feed_jobs.PAYMENT_DAILY_STREAM_WINDOW_SQL, odd_dir)


def test_scores_neither_skip_nor_repeat(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    paths = _land(spark, odd_dir, "loans", os.path.join(work, "parts"), 3)
    src, out, ck = os.path.join(work, "feed"), os.path.join(work, "out"), os.path.join(work, "ck")
    _feed(paths[:2], src)
    feeds.score_stream(spark, src, LOAN_SCHEMA, feed_jobs.stream_default_probability, out, ck, ["id", "updated_ts"], 1)
    _feed(paths[2:], src)
    got = feeds.score_stream(spark, src, LOAN_SCHEMA, feed_jobs.stream_default_probability, out, ck,
                             ["id", "updated_ts"], 1)
    assert_same(got, feed_jobs.LOAN_SCORE_STREAM_SQL, odd_dir)


def test_upsert_is_idempotent_and_batch_free(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="quarry-upsert-")
    yearly = feed_jobs.loan_current_upsert(spark, odd_dir, os.path.join(work, "y"), batch_unit="year")
    again = feed_jobs.loan_current_upsert(spark, odd_dir, os.path.join(work, "y"), batch_unit="year")
    monthly = feed_jobs.loan_current_upsert(spark, odd_dir, os.path.join(work, "m"), batch_unit="month")
    for df in (yearly, again, monthly):
        assert_same(df, feed_jobs.LOAN_CURRENT_UPSERT_SQL, odd_dir)


def test_batches_in_any_order_and_twice(spark):
    work = os.path.join(tempfile.mkdtemp(prefix="quarry-keyed-"), "table")
    schema = "id long, version int, v string"
    for rows in ([(1, 5, "new"), (2, 1, "a")], [(1, 3, "old"), (3, 1, "late id")], [(1, 5, "new"), (2, 1, "a")], [(2, 2, None)]):
        feeds.append_batch(spark.createDataFrame(rows, schema), work)
    got = feeds.read_keyed_table(spark, work, schema, ["id"], "version")
    assert sorted(map(tuple, got.collect())) == [(1, 5, "new"), (2, 2, None), (3, 1, "late id")]


def test_unused_loan_columns_are_not_read(spark, odd_dir):
    plan = loans.class_priors(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {"id:bigint,updated_ts:timestamp,bad_loan:int"}


def test_ingest_partitions_distinct_rows(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="quarry-ingest-")
    clean = feed_jobs.loan_ingest_validate(spark, odd_dir, out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    counts = spark.read.parquet(os.path.join(out, "counts")).first()
    assert counts["n_valid"] == clean.count()
    assert counts["n_quarantined"] == quarantine.count()
    assert counts["n_valid"] + counts["n_quarantined"] == counts["n_distinct"]
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    both = clean.select("id", "updated_ts").intersect(quarantine.select("id", "updated_ts"))
    assert both.count() == 0

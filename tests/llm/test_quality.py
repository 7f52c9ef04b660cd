import os
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import RIDGE, fit_quality, least_risk
from tests.conftest import data_root
from tests.llm.rows import SCHEMA, documents, odd_texts


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    got = fit_quality(docs, labels.filter(~held_out)).score(docs).select("row.doc_id", "score")
    got = got.join(labels.filter(held_out), "doc_id").toPandas()
    assert len(got) > 500
    assert (got.score[got.good == 1] >= 0.3).mean() > 0.98
    assert (got.score[got.good == 0] < 0.3).mean() > 0.95


def test_least_risk_is_a_minimum_of_the_stated_risk():
    rng = np.random.default_rng(0)
    # Made-up measures: good rows lie around 1, bad ones around -1.
    good, every = rng.normal(1, 1, (300, 3)), np.concatenate([rng.normal(1, 1, (600, 3)), rng.normal(-1, 1, (400, 3))])
    good, every = (np.concatenate([np.ones((len(x), 1)), x], axis=1) for x in (good, every))

    def risk(w):
        g, e = good @ w, every @ w
        bad = np.mean((1 + e) ** 2) / 4 - 0.6 * np.mean((1 + g) ** 2) / 4
        return 0.6 * np.mean((1 - g) ** 2) / 4 + max(0, bad) + RIDGE * w @ w / 4

    found = least_risk(good.T @ good / len(good), every.T @ every / len(every), 0.6)
    assert all(risk(found) <= risk(found + rng.normal(0, s, 4)) + 1e-9 for s in (0.01, 0.1, 1) for _ in range(100))
    assert np.mean(every[:600] @ found > 0) > 0.85 and np.mean(every[600:] @ found < 0) > 0.85


def test_odd_rows_and_missing_labels(spark):
    rnd = random.Random(1)
    # Made-up junk: words in capitals that end in signs.
    texts = odd_texts() + [" ".join(w.upper() + "%%" if i % 2 else w for w in rnd.choices(["fine", "day", "tree", "river"], k=60)) for i in range(200)]
    docs = documents(spark, texts).selectExpr("*", "0 as score")
    labels = spark.createDataFrame([(i + 9, (i + 1) % 2) for i in range(100)] + [(None, 1), (12, None)], "doc_id long, good int")
    got = {r["row"]["doc_id"]: r["score"] for r in fit_quality(docs, labels).score(docs).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] and got[6] == got[7]
    assert all((got[i + 9] >= 0.5) == (i % 2 == 0) for i in range(200))
    assert {r["score"] for r in fit_quality(docs, labels.limit(0)).score(docs).collect()} == {0.5}
    assert fit_quality(spark.createDataFrame([], SCHEMA), labels).score(docs.limit(0)).count() == 0

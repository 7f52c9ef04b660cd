import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.toxicity import fit_chain, fit_linear
from tests.conftest import data_root
from tests.llm.rows import SCHEMA, documents, odd_texts


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    chain = fit_chain(docs, labels.filter(~held_out), ("quality", "toxic"))
    seen = labels.filter(~held_out).join(docs, "doc_id").select("text")
    new = docs.join(labels.filter(held_out), "doc_id").join(seen, "text", "left_anti")
    got = chain.score(new).select("row.toxic", "row.quality", "p_toxic", "p_quality").toPandas()
    flagged = got.p_toxic >= 0.5
    assert len(got) > 500
    assert (got.toxic[flagged] == 1).mean() > 0.95
    assert flagged[got.toxic == 1].mean() > 0.75
    assert ((got.p_quality >= 0.5) == (got.quality == 1)).mean() > 0.85


def test_odd_rows_and_missing_labels(spark):
    rnd = random.Random(2)
    # Made-up insults stand in for toxic words.
    texts = odd_texts() + [" ".join(rnd.choice(["fine", "day", "tree"] + ["oaf"] * (i % 2)) for _ in range(30)) for i in range(80)]
    docs = documents(spark, texts).selectExpr("*", "0 as p_toxic")
    labels = spark.createDataFrame([(i + 9, 1, i % 2) for i in range(80)] + [(3, None, 1), (None, 1, 1), (4, 1, 0), (4, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    scored = fit_chain(docs, labels, ("quality", "toxic")).score(docs)
    got = {r["row"]["doc_id"]: r["p_toxic"] for r in scored.collect()}
    assert [got[i + 9] >= 0.5 for i in range(80)] == [i % 2 == 1 for i in range(80)]
    assert max(got[i] for i in range(9)) < 0.5
    for d, l in ((docs, labels.limit(0)), (spark.createDataFrame([], SCHEMA), labels)):
        assert fit_chain(d, l, ("quality", "toxic")).score(d).filter("p_toxic > 0").count() == 0


def test_a_fit_holds_few_copies_of_the_terms():
    rng = np.random.default_rng(1)
    terms = np.sort(rng.integers(0, 50_000, (4_000, 400)).astype(np.uint64), axis=1).ravel()
    tracemalloc.start()
    try:
        fit_linear(terms, np.arange(4_001) * 400, rng.normal(size=(4_000, 2)), (np.arange(4_000) % 2).astype(float))
        assert tracemalloc.get_traced_memory()[1] < 3.5 * terms.nbytes
    finally:
        tracemalloc.stop()


def test_a_fit_holds_the_numbers_of_terms_not_the_terms():
    rng = np.random.default_rng(1)
    terms = np.sort(rng.integers(0, 50_000, (12_000, 400)).astype(np.uint64) << np.uint64(40), axis=1)
    more, truth = rng.normal(size=(12_000, 2)), (np.arange(12_000) % 2).astype(float)
    tracemalloc.start()
    try:
        fit_linear(terms.ravel(), np.arange(12_001) * 400, more, truth)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * terms.nbytes
    finally:
        tracemalloc.stop()

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import word_vectors
from quarry.plans.documents import term_embeddings


def test_vocabulary_stays_in_the_tasks(spark, small_dir):
    spark.sparkContext.setJobGroup("vectors", "vectors")
    try:
        vectors = term_embeddings(spark, small_dir)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("vectors")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Reading a table's schema takes a job; training before the result is asked for would take more.
    assert len(jobs) <= 1
    assert vectors.where((F.size("vector") != 32) | F.exists("vector", lambda x: x.isNull() | F.isnan(x))).count() == 0


def test_terms_of_one_topic_are_near_whatever_run_has_them(spark):
    rnd = random.Random(3)
    texts = [([f"t{i % 5}w{rnd.randrange(12)}" for _ in range(30)],) for i in range(600)] + [(None,), ([],), (["lone"],)]
    docs = spark.createDataFrame(texts, "terms array<string>").repartition(3)
    rows = word_vectors.word_vectors(docs, "terms", 16).collect()
    assert sum(r["n"] for r in rows) == 600 * 30 + 1 and len(rows) == 61
    rows = [r for r in rows if r["term"] != "lone"]
    v = np.array([r["vector"] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T - 2 * np.eye(len(v))
    assert np.mean([rows[i]["term"][:2] == rows[j]["term"][:2] for i, j in enumerate(near.argmax(axis=1))]) > 0.9


def test_runs_hold_every_text_once_and_whole(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(word_vectors, "RUN_TERMS", 10)
    sizes = [3, 0, 9, 25, 1, 1, 10, 4, 4, 4]
    batches = [pa.record_batch([pa.array([[str(n)] * n for n in part], pa.list_(pa.string()))], ["terms"]) for part in (sizes[:4], [], sizes[4:])]
    runs = [[len(t) for t in run.to_pylist()] for run in word_vectors._runs(iter(batches))]
    assert [n for run in runs for n in run] == sizes
    assert all(sum(run) <= 10 or sum(n > 0 for n in run) == 1 for run in runs) and len(runs) <= 7

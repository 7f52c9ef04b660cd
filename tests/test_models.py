"""Model jobs without a SQL statement, checked against NumPy or their acceptance laws."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import flowers


def test_flower_pca_matches_numpy(spark, small_dir):
    got = flowers.flower_pca_report(spark, small_dir).orderBy("component").toPandas()
    x = flowers.flowers(spark, small_dir).select(*flowers.MEASURES).toPandas().to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False, ddof=1))
    order = np.argsort(vals)[::-1]
    np.testing.assert_allclose(got["eigenvalue"].to_numpy(), vals[order], rtol=1e-9)
    for i, k in enumerate(order):
        v = vecs[:, k] * np.sign(vecs[np.argmax(np.abs(vecs[:, k])), k])
        np.testing.assert_allclose(got.loc[i, [f"loading_{m}" for m in flowers.MEASURES]].to_numpy(dtype=float), v, atol=1e-9)
    np.testing.assert_allclose(got["cumulative_share"].iloc[-1], 1.0)


def test_flower_network_separates_species(spark, small_dir):
    got = flowers.flower_mlp_binary(spark, small_dir)
    truth = flowers.flowers(spark, small_dir).select("flower_id", (F.col("species") == "rosea").cast("int").alias("y"))
    joined = got.join(truth, "flower_id")
    assert joined.count() == 100
    assert joined.where(F.col("pred") == F.col("y")).count() >= 95
    assert joined.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_low_rank_model_reconstructs_a_rank_two_matrix(spark):
    from quarry.operators import decompose

    # Made-up data for the test: an exactly rank-2 non-negative matrix.
    rng = np.random.default_rng(4)
    a = rng.random((400, 2))
    b = rng.random((2, 6))
    x = a @ b
    df = spark.createDataFrame([tuple(float(v) for v in row) for row in x], ", ".join(f"c{j} double" for j in range(6)))
    p, fitted_b = decompose.low_rank_l2_l1(df, [f"c{j}" for j in range(6)], 2, row_l2=1e-3, col_l1=1e-6, iters=60)
    rel = np.linalg.norm(x - (x @ p) @ fitted_b) / np.linalg.norm(x)
    assert rel < 0.05

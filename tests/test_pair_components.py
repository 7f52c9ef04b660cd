import numpy as np
from pyspark.sql import functions as F

from quarry.operators.decompose import pair_components


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(5, 2, 400)
    table = np.stack([a, -3 * a + rng.normal(0, 1, 400), rng.normal(size=400), 2 * a], axis=1)
    rows = [(i, *[None if (i + j) % 17 == 0 else float(v) for j, v in enumerate(r)]) for i, r in enumerate(table)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double").repartition(3)
    got = pair_components(df, "id", ["a", "b", "c", "d"]).toPandas()
    assert set(zip(got.col_a, got.col_b)) == {("a", "b"), ("b", "d")}  # a and d correlate fully
    for (first, second), part in got.groupby(["col_a", "col_b"]):
        x = np.array([[np.nan if r["abcd".index(c) + 1] is None else r["abcd".index(c) + 1] for c in (first, second)] for r in rows])
        whole = ~np.isnan(x).any(axis=1)
        x = x - x[whole].mean(axis=0)
        axes = np.linalg.svd(x[whole], full_matrices=False)[2]
        axes = axes * np.sign(axes[[0, 1], np.abs(axes).argmax(axis=1)])[:, None]
        part = part.sort_values("id")
        assert np.allclose(part[["comp_1", "comp_2"]].to_numpy(float), np.where(whole[:, None], x @ axes.T, np.nan), equal_nan=True)
    assert pair_components(df.select("id", "a", F.col("c")), "id", ["a", "c"]).count() == 0

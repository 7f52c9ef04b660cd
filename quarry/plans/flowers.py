"""Jobs over the flower measurements: principal components and a small network."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import decompose
from quarry.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def flower_pca_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the sample covariance of the four measurements, their shares
    of variance and unit loadings (largest-magnitude loading positive)."""
    g = decompose.gram(flowers(spark, data_dir), MEASURES)
    vals, vecs = decompose.principal_components(g)
    total = float(np.sum(vals))
    cum = np.cumsum(vals) / total
    rows = [(i + 1, float(vals[i]), float(vals[i] / total), float(cum[i]), *[float(v) for v in vecs[:, i]])
            for i in range(len(vals))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, variance_share double, cumulative_share double, "
                                       + ", ".join(f"loading_{m} double" for m in MEASURES))


def flower_mlp_binary(spark: SparkSession, data_dir: str, hidden: int = 5, seed: int = 1) -> DataFrame:
    """One-hidden-layer network (cross-entropy) telling rosea (1) from glauca (0) on
    the standardised measurements; p is the rosea probability."""
    f = flowers(spark, data_dir).where(F.col("species").isin("glauca", "rosea")) \
        .withColumn("label", (F.col("species") == "rosea").cast("double"))
    raw = VectorAssembler(inputCols=MEASURES, outputCol="_raw").transform(f)
    data = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    mlp = MultilayerPerceptronClassifier(layers=[len(MEASURES), hidden, 2], maxIter=300, seed=seed, tol=1e-8)
    scored = mlp.fit(data).transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("flower_id", p.alias("p"), (p >= 0.5).cast("int").alias("pred"))

"""Jobs over the wide test-bench runs: coded settings c0..c7, 0/1 switches and a
measured run time y (null for runs still to be predicted).

Measured rows split about 70/30 into train and valid by a keyed draw on the
id; unmeasured rows are the test rows to predict.
"""

from __future__ import annotations

import logging
import re

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import FMRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_split, keyed_uniform
from quarry.operators import decompose, network, prep
from quarry.session import scratch_path
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

CODED = [f"c{i}" for i in range(8)]
SPLIT_SEED = 7
NULL_LEVEL = "__null__"


def trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_trials")


def switch_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if re.fullmatch(r"b\d{3}", c)]


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """split = train / valid (about 70/30 by a keyed draw on id) for measured rows, test otherwise."""
    return df.withColumn("split", F.when(F.col("y").isNull(), F.lit("test"))
                         .otherwise(keyed_split("id", seed, {"train": 0.7, "valid": 0.3})))


# ---------------------------------------------------------------- encodings

def shrunken_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each setting by its level's mean run time, shrunk 15% toward the overall mean
    for levels with fewer than 150 measured rows."""
    t = trials(spark, data_dir)
    enc = prep.shrunken_target_encode(t.select("id", "y", *CODED), CODED, "y", lambda_=0.15, threshold=150)
    return enc.select("id", *[f"{c}_Tencode" for c in CODED])


def _shrunk_sql(c: str) -> str:
    return (f"coalesce((SELECT CASE WHEN count(*) >= 150 THEN avg(y) ELSE 0.85 * avg(y) + 0.15 * (SELECT avg(y) FROM wide_trials) END "
            f"FROM wide_trials f WHERE f.y IS NOT NULL AND f.{c} = t.{c}), (SELECT avg(y) FROM wide_trials)) AS {c}_Tencode")


SHRUNKEN_TARGET_ENCODE_SQL = "SELECT id, " + ", ".join(_shrunk_sql(c) for c in CODED) + " FROM wide_trials t"


def perturbed_target_encode(spark: SparkSession, data_dir: str, noise: float = 0.05, seed: int = 3) -> DataFrame:
    """Shrunken encoding of c0 times u ~ U[1 - noise, 1 + noise] on measured rows; a keyed
    draw per id, so the noise does not depend on partitioning."""
    t = trials(spark, data_dir).select("id", "y", "c0")
    enc = prep.shrunken_target_encode(t, ["c0"], "y", lambda_=0.15, threshold=150)
    u = F.lit(1 - noise) + F.lit(2 * noise) * keyed_uniform(F.col("id"), seed, "target-noise")
    return enc.select("id", F.when(F.col("y").isNotNull(), F.col("c0_Tencode") * u)
                      .otherwise(F.col("c0_Tencode")).alias("c0_Tencode"))


# ---------------------------------------------------------------- column screening and projections

def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every input; constant when at most one.

    Values go to long form and are de-duplicated per (column, value) with map-side
    partial aggregation, so only distinct pairs are shuffled."""
    t = trials(spark, data_dir)
    inputs = [c for c in t.columns if c not in ("id", "y")]
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in inputs])
    pairs = t.select(F.explode(items).alias("_e")).select("_e.*").where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = t.sparkSession.createDataFrame([(c,) for c in inputs], "column string")
    return (names.join(counts, "column", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
            .withColumn("constant", F.col("n_distinct") <= 1))


DROP_CONSTANT_COLUMNS_SQL = (
    "SELECT \"column\", n_distinct, n_distinct <= 1 AS constant FROM "
    "(UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (id, y))) FROM wide_trials) ON COLUMNS(*) "
    "INTO NAME \"column\" VALUE n_distinct)")


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred projection of the switches (nulls as 0) on the top two right singular vectors."""
    t = trials(spark, data_dir)
    return decompose.uncentred_projection(t, switch_columns(t), 2, "id", "tsvd_")


def random_projection(spark: SparkSession, data_dir: str, k: int = 10, kind: str = "gaussian", seed: int = 42) -> DataFrame:
    """Switches multiplied by a seeded d x k Gaussian (or sparse signed) random matrix."""
    t = trials(spark, data_dir)
    return decompose.random_projection(t, switch_columns(t), k, "id", seed=seed, kind=kind)


# ---------------------------------------------------------------- models of run time

def _one_hot_features(df: DataFrame, switches: list[str], fit: DataFrame, extra: list[str] = ()):
    """A fitted pipeline: c0..c7 (null as its own level, unseen levels kept) one-hot, plus switches."""
    filled = [F.coalesce(F.col(c), F.lit(NULL_LEVEL)).alias(c) for c in CODED]
    prep_cols = lambda d: d.select("*", *[f.alias(f"_{c}") for f, c in zip(filled, CODED)])
    stages = [StringIndexer(inputCols=[f"_{c}" for c in CODED], outputCols=[f"_{c}_i" for c in CODED], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"_{c}_i" for c in CODED], outputCols=[f"_{c}_v" for c in CODED], dropLast=False,
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"_{c}_v" for c in CODED] + switches + list(extra), outputCol="features",
                              handleInvalid="keep")]
    model = Pipeline(stages=stages).fit(prep_cols(fit))
    return lambda d: model.transform(prep_cols(d))


def factorization_machine(spark: SparkSession, data_dir: str, rank: int = 4, seed: int = 5) -> DataFrame:
    """Factorisation machine over one-hot settings and switches, fitted on train rows.
    The target is standardised by its train mean and sd for the fit and mapped back."""
    t = with_split(trials(spark, data_dir))
    sw = switch_columns(t)
    t = t.na.fill(0, subset=sw)
    train = t.where(F.col("split") == "train")
    st = train.agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s")).first()
    mean, sd = st["m"], (st["s"] or 1.0)
    feats = _one_hot_features(t, sw, train)
    fm = FMRegressor(featuresCol="features", labelCol="_z", predictionCol="_zhat", factorSize=rank, maxIter=300,
                     stepSize=0.01, regParam=0.05, miniBatchFraction=1.0, solver="adamW", seed=seed)
    model = fm.fit(feats(train.withColumn("_z", (F.col("y") - F.lit(mean)) / F.lit(sd))))
    return model.transform(feats(t)).select("id", "split", (F.col("_zhat") * F.lit(sd) + F.lit(mean)).alias("y_pred"))


def wide_encode_stack_submit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shrunken target encoding fitted on train, a penalised linear grid chosen on valid,
    and a network stacked on the linear prediction plus the inputs; test predictions
    are written as one comma-delimited file with a header under `out_dir`."""
    t = with_split(trials(spark, data_dir))
    sw = switch_columns(t)
    t = t.na.fill(0, subset=sw)
    train = t.where(F.col("split") == "train")
    log.info("encoding settings on %d train rows", train.count())
    enc = prep.shrunken_target_encode(t, CODED, "y", fit=train, lambda_=0.15, threshold=150)
    x = [f"{c}_Tencode" for c in CODED] + sw
    vec = VectorAssembler(inputCols=x, outputCol="features", handleInvalid="keep")
    data = vec.transform(enc).checkpoint()
    tr, va = data.where(F.col("split") == "train"), data.where(F.col("split") == "valid")
    best = None
    for alpha in (0.0, 0.5, 1.0):
        for lam in (1e-3, 1e-2, 1e-1):
            m = LinearRegression(featuresCol="features", labelCol="y", regParam=lam, elasticNetParam=alpha).fit(tr)
            err = network.rmse(m.transform(va), "y", "prediction")
            log.info("linear grid alpha=%s lambda=%s valid rmse=%.4f", alpha, lam, err)
            if best is None or err < best[0]:
                best = (err, m)
    lin = best[1].transform(data).withColumnRenamed("prediction", "glm_pred").drop("features")
    net_x = ["glm_pred"] + x
    net = network.train(lin.where(F.col("split") == "train"), net_x, ["y"], hidden=[8], rounds=12, epochs=2,
                        l2=1e-2, valid=lin.where(F.col("split") == "valid"))
    scored = network.predict(lin, net, net_x, ["net_pred"])
    log.info("stacked network valid rmse=%.4f", network.rmse(scored.where(F.col("split") == "valid"), "y", "net_pred"))
    out = scored.select("id", "split", F.coalesce("net_pred", "glm_pred").alias("y_pred"))
    path = (out_dir or scratch_path(spark, "wide-submit")).rstrip("/")
    out.where(F.col("split") == "test").select("id", "y_pred").coalesce(1) \
        .write.mode("overwrite").option("header", True).csv(path)
    log.info("test predictions written to %s", path)
    return out

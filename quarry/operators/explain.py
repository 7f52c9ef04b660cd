"""Model explanation by scenario scoring.

A scorer is a function from a dict of input columns to a prediction column
(see `quarry.functions.scorers`); a fitted pipeline is wrapped the same way by
scoring its transform. Every explanation is one plan: expand rows by a fixed,
small set of scenarios (grid values, masked inputs, coalitions), score once,
and aggregate. Per-row explanations over a fixed number of inputs stay inside
the row (array expressions), so they need no shuffle at all.
"""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.decompose import gram


def _cols(df: DataFrame, overrides: dict[str, Column] | None = None) -> dict[str, Column]:
    cols = {c: F.col(c) for c in df.columns}
    if overrides:
        cols.update(overrides)
    return cols


def grid(df: DataFrame, col: str, resolution: int = 20) -> list[float]:
    """v_i = lo + i (hi - lo) / resolution, i = 0..resolution-1 (hi excluded)."""
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    return [lo + i * (hi - lo) / resolution for i in range(resolution)]


def partial_dependence(df: DataFrame, scorer, x: str, resolution: int = 20) -> DataFrame:
    """Mean and sample sd of predictions with `x` fixed at each grid value."""
    values = grid(df, x, resolution)
    pts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(v).alias("value")) for i, v in enumerate(values)])
    expanded = df.withColumn("_g", F.explode(pts))
    pred = scorer(_cols(expanded, {x: F.col("_g.value")}))
    return (expanded.withColumn("_p", pred)
                    .groupBy(F.col("_g.i").alias("i"), F.col("_g.value").alias("value"))
                    .agg(F.avg("_p").alias("mean_pred"), F.stddev_samp("_p").alias("sd_pred")))


def partial_dependence_2d(df: DataFrame, scorer, x1: str, x2: str, resolution: int = 20) -> DataFrame:
    """Mean prediction over a resolution x resolution grid of two inputs."""
    g1, g2 = grid(df, x1, resolution), grid(df, x2, resolution)
    pts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(a).alias("value_1"), F.lit(b).alias("value_2"))
                    for i, a in enumerate(g1) for j, b in enumerate(g2)])
    expanded = df.withColumn("_g", F.explode(pts))
    pred = scorer(_cols(expanded, {x1: F.col("_g.value_1"), x2: F.col("_g.value_2")}))
    return (expanded.withColumn("_p", pred)
                    .groupBy(F.col("_g.i").alias("i"), F.col("_g.j").alias("j"),
                             F.col("_g.value_1").alias("value_1"), F.col("_g.value_2").alias("value_2"))
                    .agg(F.avg("_p").alias("mean_pred")))


def ice_curves(rows: DataFrame, grid_values: list[float], scorer, x: str, keep: list[str]) -> DataFrame:
    """One curve per row: the prediction with `x` set to each grid value."""
    pts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(v).alias("value")) for i, v in enumerate(grid_values)])
    expanded = rows.withColumn("_g", F.explode(pts))
    pred = scorer(_cols(expanded, {x: F.col("_g.value")}))
    return expanded.select(*keep, F.col("_g.i").alias("i"), F.col("_g.value").alias("value"), pred.alias("prediction"))


def input_means(df: DataFrame, inputs: list[str]) -> dict[str, float]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in inputs]).first()
    return {c: row[c] for c in inputs}


def loco(df: DataFrame, scorer, inputs: list[str], key: str, baseline: dict[str, float] | None = None) -> DataFrame:
    """Leave-one-covariate-out: f(row with the input set to its baseline) - f(row); no refit."""
    base = baseline or input_means(df, inputs)
    f0 = scorer(_cols(df))
    items = F.array(*[F.struct(F.lit(c).alias("input"),
                               (scorer(_cols(df, {c: F.lit(base[c])})) - f0).alias("loco")) for c in inputs])
    return df.select(key, F.explode(items).alias("_l")).select(key, "_l.input", "_l.loco")


def reason_codes(df: DataFrame, scorer, inputs: list[str], key: str, k: int = 2) -> DataFrame:
    """Per row, the k inputs with the lowest and highest contributions (-loco), ties by name.
    The ranking runs inside each row's small array of inputs."""
    base = input_means(df, inputs)
    f0 = scorer(_cols(df))
    contribs = F.array(*[F.struct((f0 - scorer(_cols(df, {c: F.lit(base[c])}))).alias("contribution"),
                                  F.lit(c).alias("input")) for c in inputs])
    asc = F.array_sort(contribs)
    desc = F.array_sort(contribs, lambda a, b: F.when(a["contribution"] > b["contribution"], -1)
                        .when(a["contribution"] < b["contribution"], 1)
                        .when(a["input"] < b["input"], -1).when(a["input"] > b["input"], 1).otherwise(0))
    picks = F.array(
        *[F.struct(F.lit("lowest").alias("direction"), F.lit(r + 1).alias("rank"), F.element_at(asc, r + 1).alias("c"))
          for r in range(min(k, len(inputs)))],
        *[F.struct(F.lit("highest").alias("direction"), F.lit(r + 1).alias("rank"), F.element_at(desc, r + 1).alias("c"))
          for r in range(min(k, len(inputs)))])
    return df.select(key, F.explode(picks).alias("_r")).select(
        key, "_r.direction", F.col("_r.rank").cast("int").alias("rank"), "_r.c.input", "_r.c.contribution")


def loco_ensemble(df: DataFrame, scorers: list, inputs: list[str], key: str) -> DataFrame:
    """Mean and population sd of LOCO across several scorers, computed inside each row."""
    base = input_means(df, inputs)
    items = []
    for c in inputs:
        vals = F.array(*[(s(_cols(df, {c: F.lit(base[c])})) - s(_cols(df))) for s in scorers])
        m = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / F.lit(float(len(scorers)))
        items.append(F.struct(F.lit(c).alias("input"), vals.alias("v"), m.alias("mean_loco")))
    out = df.select(key, F.explode(F.array(*items)).alias("_l")).select(key, "_l.input", "_l.v", "_l.mean_loco")
    var = F.aggregate(F.col("v"), F.lit(0.0), lambda a, v: a + (v - F.col("mean_loco")) * (v - F.col("mean_loco"))) \
        / F.lit(float(len(scorers)))
    return out.select(key, "input", "mean_loco", F.sqrt(var).alias("sd_loco"))


def shapley_values(df: DataFrame, scorer, inputs: list[str], key: str) -> DataFrame:
    """Exact Shapley attributions against a mean baseline: all 2^d coalitions scored per row."""
    base = input_means(df, inputs)
    d = len(inputs)
    value = {}
    for r in range(d + 1):
        for coal in itertools.combinations(inputs, r):
            over = {c: F.lit(base[c]) for c in inputs if c not in coal}
            value[frozenset(coal)] = scorer(_cols(df, over))
    items = []
    for j in inputs:
        others = [c for c in inputs if c != j]
        phi = F.lit(0.0)
        for r in range(d):
            w = math.factorial(r) * math.factorial(d - r - 1) / math.factorial(d)
            for coal in itertools.combinations(others, r):
                s = frozenset(coal)
                phi = phi + F.lit(w) * (value[s | {j}] - value[s])
        items.append(F.struct(F.lit(j).alias("input"), phi.alias("phi")))
    return df.select(key, F.explode(F.array(*items)).alias("_s")).select(key, "_s.input", "_s.phi")


def local_linear(region: DataFrame, target: Column, inputs: list[str], key: str) -> tuple[dict, float, DataFrame]:
    """Least squares of `target` on the inputs (nulls as 0) within a region, its r2 and
    per-row contributions value * coefficient (zero contributions dropped)."""
    d = region.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs],
                      target.alias("_t"))
    g = gram(d, inputs + ["_t"])
    p = len(inputs)
    sxx, sxy, syy = g.cross[:p, :p], g.cross[:p, p], g.cross[p, p]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = g.mean[p] - beta @ g.mean[:p]
    r2 = float(1 - (syy - beta @ sxy) / syy) if syy > 0 else float("nan")
    coef = {c: float(b) for c, b in zip(inputs, beta)}
    items = F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).alias("value"), F.lit(coef[c]).alias("coefficient"))
                      for c in inputs])
    rows = d.select(key, F.explode(items).alias("_c")).select(key, "_c.*") \
        .withColumn("contribution", F.col("value") * F.col("coefficient")).filter(F.col("contribution") != 0) \
        .withColumn("r2", F.lit(r2))
    return {"intercept": float(intercept), **coef}, r2, rows


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
_LEAF = re.compile(r"^(\s*)Predict: (.+)$")


def tree_leaf_rules(model, names: list[str]) -> list[tuple[str, float]]:
    """(rule, prediction) per leaf in left-to-right order, read from the tree's text form."""
    rules, path = [], []
    for line in model.toDebugString.splitlines()[1:]:
        m = _SPLIT.match(line)
        if m:
            depth = len(m.group(1))
            while path and path[-1][0] >= depth:
                path.pop()
            path.append((depth, f"{names[int(m.group(3))]} {m.group(4)} {m.group(5)}"))
            continue
        m = _LEAF.match(line)
        if m:
            rules.append((" AND ".join(p[1] for p in path) or "TRUE", float(m.group(2))))
    return rules


def surrogate_tree(df: DataFrame, target: Column, inputs: list[str], max_depth: int = 3, seed: int = 7):
    """Regression tree of depth <= max_depth fitted to a model's predictions: leaves with
    their rules, sizes and mean prediction, and the share of variance explained."""
    data = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs], target.alias("_f"))
    vec = VectorAssembler(inputCols=inputs, outputCol="_x").transform(data)
    model = DecisionTreeRegressor(featuresCol="_x", labelCol="_f", maxDepth=max_depth, leafCol="_leaf",
                                  minInstancesPerNode=1, seed=seed, maxBins=64).fit(vec)
    scored = model.transform(vec)
    leaves = scored.groupBy(F.col("_leaf").cast("int").alias("leaf_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_f").alias("mean_pred"), F.avg("prediction").alias("_tree_pred"))
    fit = scored.agg(F.var_pop("_f").alias("v"), F.avg(F.pow(F.col("_f") - F.col("prediction"), 2)).alias("e")).first()
    r2 = 1.0 - fit["e"] / fit["v"] if fit["v"] else float("nan")
    return model, leaves.withColumn("r2", F.lit(r2)), tree_leaf_rules(model, inputs)

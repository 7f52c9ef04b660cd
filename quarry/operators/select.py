"""Feature selection statistics computed from level tables.

Inputs are unpivoted to (column, level, target) once, counted with map-side
partial aggregation, and all tests run on the small per-level table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.stats import chi2_sf, normal_two_sided_p, t_two_sided_p
from quarry.operators.ordering import running_totals


@F.pandas_udf(T.DoubleType())
def chi2_pvalue(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(float(s), float(d)) if d and d > 0 and s == s else None for s, d in zip(stat, df)],
                     dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_pvalue(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(float(s), float(d)) if s == s and d > 0 else None for s, d in zip(stat, df)],
                     dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_pvalue(stat: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided_p(float(s)) if s == s else None for s in stat], dtype="float64")


def level_target_counts(df: DataFrame, cols: list[str], y: str, keep_null_levels: bool) -> DataFrame:
    """(column, level, y, n) counts over the unpivoted inputs."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])
    long = df.select(F.col(y).alias("_y"), F.explode(items).alias("_e")).select("_e.column", "_e.level", "_y")
    if not keep_null_levels:
        long = long.filter(F.col("level").isNotNull())
    return long.groupBy("column", "level", "_y").agg(F.count(F.lit(1)).alias("n"))


def chi_square_tests(df: DataFrame, cols: list[str], y: str) -> DataFrame:
    """Chi-square test of each input against the target on its full contingency table
    (zero cells included); Yates correction when df = 1. Rows with a null input are
    left out of that input's table."""
    counts = level_target_counts(df, cols, y, keep_null_levels=False).filter(F.col("_y").isNotNull())
    rows = counts.groupBy("column", "level").agg(F.sum("n").alias("row_n"))
    classes = counts.groupBy("column", "_y").agg(F.sum("n").alias("col_n"))
    totals = counts.groupBy("column").agg(F.sum("n").alias("total"))
    dims = rows.groupBy("column").agg(F.count(F.lit(1)).alias("n_levels")) \
        .join(classes.groupBy("column").agg(F.count(F.lit(1)).alias("n_classes")), "column")
    cells = rows.join(classes, "column")  # every level x class cell, zero cells included
    cells = cells.join(counts, ["column", "level", "_y"], "left").join(totals, "column").join(dims, "column")
    dof = (F.col("n_levels") - 1) * (F.col("n_classes") - 1)
    e = F.col("row_n") * F.col("col_n") / F.col("total")
    o = F.coalesce(F.col("n"), F.lit(0))
    c = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    term = F.pow(F.abs(o - e) - c, 2) / e
    stat = cells.groupBy("column").agg(
        F.first("total").cast("long").alias("n"), F.first("n_levels").cast("long").alias("n_levels"),
        F.sum(term).alias("chi2"), F.first(dof).cast("int").alias("df"))
    return stat.withColumn("p_value", chi2_pvalue(F.col("chi2"), F.col("df").cast("double")))


def gini_scores(binned: DataFrame, cols: list[str], y: str, cutoff: float = 5.0) -> DataFrame:
    """Gini = 100 (2 AUC - 1) of each binned input, where every row scores its bin's
    event rate; inputs below `cutoff` are rejected."""
    counts = level_target_counts(binned, cols, y, keep_null_levels=True)
    per_bin = counts.groupBy("column", "level").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("n")).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("_y") != 1, F.col("n")).otherwise(0)).alias("_neg"))
    rated = per_bin.withColumn("_rate", F.col("_pos") / (F.col("_pos") + F.col("_neg")))
    n_bins = per_bin.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n_bins"))
    # Expand bins back to weighted score rows for the AUC: (column, rate) -> pos/neg counts.
    scored = rated.groupBy("column", "_rate").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    ranked = running_totals(scored, [("_rate", True)], sums=["_q"], groups=["column"], position=None)
    below = F.col("cum__q") - F.col("_q")
    auc = ranked.groupBy("column").agg(
        (F.sum(F.col("_p") * (below + 0.5 * F.col("_q"))) / (F.sum("_p") * F.sum("_q"))).alias("_auc"))
    out = n_bins.join(auc, "column", "left")
    gini = F.lit(100.0) * (F.lit(2.0) * F.col("_auc") - F.lit(1.0))
    return out.select("column", "n_bins", gini.alias("gini"), (gini < F.lit(cutoff)).alias("rejected"))


def split_worth(binned: DataFrame, cols: list[str], segment: str) -> DataFrame:
    """worth = 1 - (weighted mean Gini impurity of a 0/1 segment within bins) /
    (its overall Gini impurity), per binned input."""
    counts = level_target_counts(binned, cols, segment, keep_null_levels=True)
    per_bin = counts.groupBy("column", "level").agg(
        F.sum("n").alias("nb"), F.sum(F.when(F.col("_y") == 1, F.col("n")).otherwise(0)).alias("sb"))
    s = F.col("sb") / F.col("nb")
    within = per_bin.groupBy("column").agg(
        F.sum(F.col("nb") * 2 * s * (1 - s)).alias("_imp"), F.sum("nb").alias("_n"), F.sum("sb").alias("_s"))
    share = F.col("_s") / F.col("_n")
    overall = 2 * share * (1 - share)
    return within.select("column", F.when(overall > 0, F.lit(1.0) - (F.col("_imp") / F.col("_n")) / overall).alias("worth"),
                         share.alias("segment_share"))


def drop_correlated(pairs: DataFrame, cols: list[str], threshold: float = 0.7) -> list[tuple[str, bool, str | None]]:
    """Greedy walk in column order: keep a column unless |r| > threshold with a kept one.

    `pairs` is the (small) pair table of a correlation pass; the walk runs over
    its collected rows, one per column pair.
    """
    strong = {}
    for r in pairs.filter(F.abs(F.coalesce(F.col("r"), F.lit(0.0))) > F.lit(threshold)).select("col_a", "col_b").collect():
        strong.setdefault(r["col_b"], set()).add(r["col_a"])
        strong.setdefault(r["col_a"], set()).add(r["col_b"])
    kept: list[str] = []
    out = []
    for c in cols:
        partner = next((k for k in kept if k in strong.get(c, ())), None)
        if partner is None:
            kept.append(c)
            out.append((c, True, None))
        else:
            out.append((c, False, partner))
    return out


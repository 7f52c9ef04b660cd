"""Profiling reports: every report is a DataFrame computed in a small number of
aggregate passes with map-side partial aggregation."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import exact_quantiles, null_safe_join, running_totals


def with_grand_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Attach the column total as a constant column (a one-row broadcast)."""
    total = df.agg(F.sum(col).alias(name))
    return df.crossJoin(F.broadcast(total))


def unpivot_values(df: DataFrame, cols: list[str], keys: list[str] = (), value_type: str = "double",
                   name: str = "column", value: str = "x") -> DataFrame:
    """Wide to long: (keys..., column, value) with one row per input row and column."""
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in cols])
    return df.select(*keys, F.explode(items).alias("_e")).select(*keys, f"_e.{name}", f"_e.{value}")


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Counts, percents and running totals per level; levels ascending, null last."""
    counts = df.groupBy(F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    counts = with_grand_total(counts, "n", "_all")
    ranked = running_totals(counts, [("level", True)], sums=["n"], position="_pos")
    return ranked.select(
        "level",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "n",
        (F.lit(100.0) * F.col("n") / F.col("_all")).alias("percent"),
        F.col("cum_n").cast("long").alias("cum_n"),
        (F.lit(100.0) * F.col("cum_n") / F.col("_all")).alias("cum_percent"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max, [lo + (i-1)w, lo + iw), last bin closed;
    every bin reported, empty ones with n = 0."""
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / w) + F.lit(1), F.lit(bins))).cast("int")
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(F.broadcast(counts), "bin", "left")
    wcol = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * wcol).alias("lower"),
        (F.col("lo") + F.col("bin") * wcol).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def numeric_describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample sd, min, interpolated quartiles and max per column."""
    spark = df.sparkSession
    long = unpivot_values(df, cols).filter(F.col("x").isNotNull())
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    qw = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                                   for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _ord int")
    out = names.join(moments, "column", "left").join(qw, "column", "left")
    return out.select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean",
        F.when(F.isnan("sd"), None).otherwise(F.col("sd")).alias("sd"),
        "min", "q25", "q50", "q75", "max",
    )


def univariate(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Per group and variable: n, missing, mean, sample sd, bias-corrected skewness and
    kurtosis, min, median and max."""
    long = unpivot_values(df, cols, keys=[by], name="variable")
    m = long.groupBy(by, "variable").agg(
        F.count("x").alias("n"),
        F.count_if(F.col("x").isNull()).alias("n_missing"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("sd"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    n = F.col("n").cast("double")
    sd_ok = F.col("sd").isNotNull() & (F.col("sd") > 0)
    skew = F.when((F.col("n") >= 3) & sd_ok, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        (F.col("n") >= 4) & sd_ok,
        (n + 1) * (n - 1) / ((n - 2) * (n - 3)) * (F.col("_g2") + 3) - 3 * (n - 1) * (n - 1) / ((n - 2) * (n - 3)),
    )
    med = exact_quantiles(df.withColumnRenamed(by, "_grp"), cols, [0.5], groups=["_grp"]) \
        .select(F.col("_grp").alias(by), F.col("column").alias("variable"), F.col("value").alias("median"))
    out = null_safe_join(m, med, [by, "variable"], "left")
    return out.select(
        by, "variable", F.col("n").cast("long").alias("n"), F.col("n_missing").cast("long").alias("n_missing"),
        "mean", F.when(F.isnan("sd"), None).otherwise(F.col("sd")).alias("sd"),
        skew.alias("skewness"), kurt.alias("kurtosis"), "min", "median", "max",
    )


def column_modes(df: DataFrame, cols: list[str], by: list[str] = ()) -> DataFrame:
    """Most frequent non-null value per column (and group), ties to the smallest value.
    Returns (by..., column, mode, n)."""
    by = list(by)
    long = unpivot_values(df, cols, keys=by, value_type="string", value="value").filter(F.col("value").isNotNull())
    counts = long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by, "column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1") \
        .select(*by, "column", F.col("value").alias("mode"), "n")


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pairwise-complete n for every pair (a before b), from one pass of
    masked partial moments. r is null when n < 2 or a column is constant on the pair's rows."""
    from quarry.operators.decompose import pairwise_moments, pairwise_pearson

    n, r = pairwise_pearson(pairwise_moments(df, cols))
    rows = [(a, b, k, int(n[i, j]), None if np.isnan(r[i, j]) else float(r[i, j]))
            for k, (i, j) in enumerate((i, j) for i in range(len(cols)) for j in range(i + 1, len(cols)))
            for a, b in [(cols[i], cols[j])]]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, ord int, n long, r double")


def correlations_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Pearson r of each column with one target, pairwise complete."""
    from quarry.operators.decompose import pairwise_moments, pairwise_pearson

    n, r = pairwise_pearson(pairwise_moments(df, cols + [target]))
    t = len(cols)
    rows = [(c, i, int(n[i, t]), None if np.isnan(r[i, t]) else float(r[i, t])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, ord int, n long, r double")


def level_counts(df: DataFrame) -> DataFrame:
    """Per column, by its place from 0: rows, nulls, literal 'NA' texts and distinct values.

    Every column is read and counted by itself, so that a task holds distinct values of one column
    instead of every row once for each column."""
    def counts(i: int, f) -> DataFrame:
        c = F.col(f"`{f.name}`")
        na = F.count_if(c == F.lit("NA")) if f.dataType.simpleString() == "string" else F.lit(0).cast("long")
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(c.isNull()).alias("n_null"), na.alias("n_na_text"),
                      F.count_distinct(c).alias("n_distinct")).select(F.lit(i).alias("place"), "*")

    return reduce(DataFrame.unionAll, [counts(i, f) for i, f in enumerate(df.schema.fields)])


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, SQL nulls, literal 'NA' texts, missing share and distinct values."""
    names = F.array(*[F.lit(c) for c in df.columns])
    out = level_counts(df).withColumn("column", names[F.col("place")])
    share = (F.col("n_null") + F.col("n_na_text")) / F.col("n_rows")
    return out.select("column", "n_rows", "n_null", "n_na_text",
                      F.when(F.col("n_rows") > 0, share).alias("missing_share"), "n_distinct")


def schema_report(df: DataFrame, rejects: tuple[str, ...] = ("id",), target: str | None = None,
                  min_interval: int = 20, max_levels: int = 20, max_missing: float = 0.5) -> DataFrame:
    """Position, type, kind, counts, measurement level and modelling role of every column."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    def kind(f):
        t = f.dataType.simpleString()
        if t in numeric or t.startswith("decimal"):
            return "numeric"
        if t in ("string", "boolean"):
            return "categorical"
        return "other"

    known = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                               F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(kind(f)).alias("kind"))
                      for i, f in enumerate(df.schema.fields)])
    out = level_counts(df).withColumn("_known", known[F.col("place")]) \
        .select("_known.*", "n_rows", F.col("n_null").alias("n_missing"), F.col("n_distinct").alias("n_levels"))
    lv = (F.when(F.col("n_levels") <= 1, "unary")
          .when(F.col("n_levels") == 2, "binary")
          .when((F.col("kind") == "numeric") & (F.col("n_levels") >= min_interval), "interval")
          .otherwise("nominal"))
    out = out.withColumn("level", lv)
    role = (F.when(F.col("column").isin(list(rejects)), "id")
            .when((F.col("kind") == "other")
                  | (F.col("n_missing") / F.col("n_rows") > max_missing)
                  | (F.col("level") == "unary")
                  | ((F.col("kind") == "categorical") & (F.col("n_levels") > max_levels)), "rejected"))
    if target:
        role = role.when(F.col("column") == target, "target")
    out = out.withColumn("role", role.otherwise("input"))
    return out.select(F.col("position").cast("int"), "column", "data_type", "kind", "n_rows", "n_missing",
                      "n_levels", "level", "role")


def scatter_bins(df: DataFrame, x: str, y: str, color: str, bins: int = 10, mean_name: str = "mean_color") -> DataFrame:
    """Two-way equal-width binning behind a bubble plot: count and mean colour per cell."""
    d = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                  F.col(color).cast("double").alias("c")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    rng = d.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi"))

    def b(v, lo, hi):
        w = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
        return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(
            F.least(F.floor((F.col(v) - F.col(lo)) / w) + 1, F.lit(bins))).cast("int")

    return (d.crossJoin(F.broadcast(rng))
             .groupBy(b("x", "xlo", "xhi").alias("x_bin"), b("y", "ylo", "yhi").alias("y_bin"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("c").alias(mean_name)))

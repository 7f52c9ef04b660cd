"""Feature preparation: imputers, clamps, trims, scalers, binning and encoders.

Fitted statistics are computed in one aggregate pass and applied either as
literals (a handful of numbers per column) or through a join with a level
table (one row per level), so no statistic is ever recomputed per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import exact_quantiles, null_safe_join, quantile_map, running_totals

# Largest number of levels a categorical may have before one-hot style outputs
# (an array per row with one slot per level) are refused.
MAX_ONE_HOT_LEVELS = 10000


def clamp(x: Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest, which skip nulls)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x.isNull(), None).when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    means = column_means(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in cols})


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    m = quantile_map(exact_quantiles(df, cols, [0.5]))
    return {c: m.get((c, 0.5)) for c in cols}


def impute_median(df: DataFrame, cols: list[str], count_col: str | None = None) -> DataFrame:
    med = column_medians(df, cols)
    out = df
    if count_col:
        out = out.withColumn(count_col, sum(F.col(c).isNull().cast("int") for c in cols))
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(med[c]).cast("double")) for c in cols})


def top_value(df: DataFrame, col: str) -> str | None:
    """Most frequent non-null value of one column, ties to the smallest (a top-1 over counts)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).first()
    return None if row is None else row[col]


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    modes = {c: top_value(df, c) for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols})


def percentile_bounds(df: DataFrame, cols: list[str], limit: float) -> dict[str, tuple[float, float]]:
    """Nearest-rank bounds: values at 1-based ranks ceil(n p) and ceil(n (1 - p))."""
    m = quantile_map(exact_quantiles(df, cols, [limit, 1.0 - limit], method="nearest_rank"))
    return {c: (m.get((c, round(limit, 12))), m.get((c, round(1.0 - limit, 12)))) for c in cols}


def winsorize_percentile(df: DataFrame, cols: list[str], limit: float = 0.05, fit: DataFrame | None = None) -> DataFrame:
    bounds = percentile_bounds(fit if fit is not None else df, cols, limit)
    return df.withColumns({c: clamp(F.col(c), *bounds[c]) for c in cols})


def mean_sd(df: DataFrame, cols: list[str], population: bool = True) -> dict[str, tuple[float, float]]:
    sd = F.stddev_pop if population else F.stddev_samp
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[sd(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def winsorize_stddev(df: DataFrame, cols: list[str], k: float = 3.0, fit: DataFrame | None = None) -> DataFrame:
    st = mean_sd(fit if fit is not None else df, cols, population=True)
    out = {}
    for c in cols:
        m, s = st[c]
        if m is None or s is None:
            continue
        out[c] = clamp(F.col(c).cast("double"), m - k * s, m + k * s)
    return df.withColumns(out)


def trim_percentile(df: DataFrame, cols: list[str], limit: float = 0.01) -> DataFrame:
    """Keep rows strictly inside nearest-rank bounds, one column after another;
    each column's bounds come from the rows kept so far."""
    out = df
    for c in cols:
        lo, hi = percentile_bounds(out, [c], limit)[c]
        out = out.filter((F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi)))
    return out


def trim_stddev(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """Keep rows within k population sd of the mean, column after column (nulls dropped)."""
    out = df
    for c in cols:
        m, s = mean_sd(out, [c], population=True)[c]
        out = out.filter(F.abs(F.col(c).cast("double") - F.lit(m)) <= F.lit(k * s))
    return out


def standardize(df: DataFrame, cols: list[str], suffix: str = "_std", ddof: int = 1,
                fit: DataFrame | None = None) -> DataFrame:
    st = mean_sd(fit if fit is not None else df, cols, population=(ddof == 0))
    out = {}
    for c in cols:
        m, s = st[c]
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if (s not in (None, 0.0) and m is not None) else F.lit(None)
        out[f"{c}{suffix}"] = z.cast("double")
    return df.withColumns(out)


def equal_width_edges(df: DataFrame, col: str, bins: int = 5, widen: float = 0.001) -> list[float] | None:
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return None
    r = hi - lo
    if r == 0:
        return [lo - widen, lo]
    edges = [lo + i * r / bins for i in range(bins + 1)]
    edges[0] = lo - widen * r
    return edges


def bin_equal_width(df: DataFrame, col: str, bins: int = 5, widen: float = 0.001) -> DataFrame:
    """Right-closed equal-width bins (e_{k-1}, e_k]; the lowest edge is lowered by
    `widen` times the range so the minimum falls inside."""
    edges = equal_width_edges(df, col, bins, widen)
    if edges is None:
        return df.withColumns({"bin": F.lit(None).cast("int"), "lower": F.lit(None).cast("double"),
                               "upper": F.lit(None).cast("double")})
    x = F.col(col).cast("double")
    k = F.lit(1)
    for e in edges[1:-1]:
        k = k + (x > F.lit(e)).cast("int")
    arr = F.array(*[F.lit(e) for e in edges])
    return df.withColumns({
        "bin": F.when(x.isNotNull(), k).cast("int"),
        "lower": F.when(x.isNotNull(), F.element_at(arr, k)),
        "upper": F.when(x.isNotNull(), F.element_at(arr, k + 1)),
    })


def quantile_cuts(df: DataFrame, cols: list[str], bins: int) -> dict[str, list[float]]:
    probs = [i / bins for i in range(1, bins)]
    m = quantile_map(exact_quantiles(df, cols, probs))
    return {c: [m.get((c, round(p, 12))) for p in probs] for c in cols}


def quantile_bin_expr(x: Column, cuts: list[float | None]) -> Column:
    """1 + number of cut points below x; 0 for null (a bin for missing values)."""
    if any(c is None for c in cuts):
        return F.when(x.isNull(), F.lit(0)).otherwise(F.lit(1))
    k = F.lit(1)
    for c in cuts:
        k = k + (x > F.lit(c)).cast("int")
    return F.when(x.isNull(), F.lit(0)).otherwise(k).cast("int")


def bin_quantile(df: DataFrame, cols: list[str], bins: int = 4, suffix: str = "_bin",
                 fit: DataFrame | None = None) -> DataFrame:
    cuts = quantile_cuts(fit if fit is not None else df, cols, bins)
    return df.withColumns({f"{c}{suffix}": quantile_bin_expr(F.col(c).cast("double"), cuts[c]) for c in cols})


def level_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n"))


def group_rare_levels(df: DataFrame, cols: list[str], cutoff: float = 0.005, other: str = "_OTHER_") -> DataFrame:
    """Replace levels (null included) whose share of rows is below `cutoff` by `other`."""
    total = df.count()
    out = df
    for c in cols:
        rare = (level_counts(df, c).filter(F.col("n") < F.lit(cutoff * total))
                .select(F.col("level").alias(c), F.lit(True).alias(f"_rare_{c}")))
        out = null_safe_join(out, rare, [c], "left")
        out = out.withColumn(c, F.when(F.col(f"_rare_{c}"), F.lit(other)).otherwise(F.col(c))).drop(f"_rare_{c}")
    return out.select(*df.columns)


def frequency_order_index(df: DataFrame, col: str) -> DataFrame:
    """Level table (level, index): count descending, ties by value ascending, numbered from 0."""
    counts = level_counts(df.filter(F.col(col).isNotNull()), col)
    ranked = running_totals(counts.withColumn("_neg", -F.col("n")), [("_neg", True), ("level", True)], position="index")
    return ranked.select("level", F.col("index").cast("double").alias("index"))


def label_encode(df: DataFrame, cols: list[str], suffix: str = "_encoded") -> DataFrame:
    """Most frequent level 0.0, ties alphabetical; null gets the number of levels."""
    out = df
    for c in cols:
        table = frequency_order_index(df, c).cache()
        n_levels = table.count()
        out = out.join(table.withColumnRenamed("level", c).withColumnRenamed("index", f"{c}{suffix}"), c, "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(float(n_levels))))
    return out


def sorted_levels(df: DataFrame, col: str) -> list[str]:
    levels = [r[0] for r in df.filter(F.col(col).isNotNull()).select(col).distinct()
              .orderBy(col).limit(MAX_ONE_HOT_LEVELS + 1).collect()]
    if len(levels) > MAX_ONE_HOT_LEVELS:
        raise ValueError(f"{col} has more than {MAX_ONE_HOT_LEVELS} levels; one-hot output refused")
    return levels


def one_hot_array(x: Column, levels: list[str]) -> Column:
    """Int array with 1 at the row's level; all zeros for null or an unlisted level."""
    return F.array(*[F.coalesce((x == F.lit(v)).cast("int"), F.lit(0)) for v in levels])


def deviation_codes(x: Column, levels: list[str]) -> Column:
    """Effect coding: one slot per non-reference level (the last level is the reference,
    coded -1 everywhere); null codes all zeros."""
    ref = levels[-1]
    slots = []
    for v in levels[:-1]:
        slots.append(F.when(x.isNull(), 0).when(x == F.lit(ref), -1).when(x == F.lit(v), 1).otherwise(0))
    return F.array(*slots) if slots else F.array().cast("array<int>")


def level_stat_table(df: DataFrame, col: str, y: str, stat: str = "mean") -> DataFrame:
    """(level, n, value) for a target statistic per level (null is its own level)."""
    if stat == "mean":
        return df.groupBy(F.col(col).alias("level")).agg(F.count(F.col(y)).alias("n"), F.avg(F.col(y).cast("double")).alias("value"))
    if stat == "median":
        q = exact_quantiles(df.withColumnRenamed(col, "level"), [y], [0.5], groups=["level"])
        return q.select("level", "n", "value")
    raise ValueError(stat)


def target_encode(df: DataFrame, col: str, y: str, out: str, fit: DataFrame | None = None,
                  stat: str = "mean", default: float | None = None) -> DataFrame:
    """Replace a level by a target statistic of its level fitted on `fit`; levels unseen
    in the fit get `default` (the overall statistic when not given)."""
    fit = fit if fit is not None else df
    table = level_stat_table(fit, col, y, stat).select(F.col("level").alias(col), F.col("value").alias(out))
    if default is None:
        if stat == "mean":
            default = fit.agg(F.avg(F.col(y).cast("double"))).first()[0]
        else:
            default = column_medians(fit, [y])[y]
    joined = null_safe_join(df, table, [col], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default).cast("double")))


def shrunken_target_encode(df: DataFrame, cols: list[str], y: str, fit: DataFrame | None = None,
                           lambda_: float = 0.15, threshold: int = 150, suffix: str = "_Tencode") -> DataFrame:
    """Level mean when the level has at least `threshold` fitted rows, else
    (1 - lambda) level mean + lambda overall mean; null and unseen levels get the
    overall mean. Rows with a null target count in neither n nor any mean.

    All columns' level statistics come from one pass over the fit rows in long form.
    """
    fit = (fit if fit is not None else df).filter(F.col(y).isNotNull())
    overall = fit.agg(F.avg(F.col(y).cast("double"))).first()[0]
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])
    long = fit.select(F.col(y).cast("double").alias("_y"), F.explode(items).alias("_e")).select("_e.column", "_e.level", "_y")
    stats = (long.filter(F.col("level").isNotNull()).groupBy("column", "level")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m")))
    enc = F.when(F.col("n") >= threshold, F.col("m")).otherwise(
        F.lit(1 - lambda_) * F.col("m") + F.lit(lambda_ * overall))
    table = stats.select("column", "level", enc.alias("enc")).cache()
    out = df
    for c in cols:
        t = table.filter(F.col("column") == c).select(F.col("level").alias(c), F.col("enc").alias(f"{c}{suffix}"))
        out = out.join(t, out[c].cast("string") == t[c], "left").drop(t[c])
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(overall)))
    return out


def weight_of_evidence(df: DataFrame, col: str, y: str) -> DataFrame:
    """Per level: goods, bads, woe = ln((g/G)/(b/B)) and information value."""
    counts = df.groupBy(F.col(col)).agg(
        F.count_if(F.col(y) == 0).alias("n_good"), F.count_if(F.col(y) == 1).alias("n_bad"))
    tot = counts.agg(F.sum("n_good").alias("_G"), F.sum("n_bad").alias("_B"))
    c = counts.crossJoin(F.broadcast(tot))
    g = F.try_divide(F.col("n_good").cast("double"), F.col("_G"))
    b = F.try_divide(F.col("n_bad").cast("double"), F.col("_B"))
    woe = F.when((F.col("n_good") > 0) & (F.col("n_bad") > 0), F.log(g / b))
    return c.select(col, F.col("n_good").cast("long"), F.col("n_bad").cast("long"), woe.alias("woe"),
                    ((g - b) * woe).alias("iv"))


def level_blup(fit: DataFrame, col: str, y: str) -> DataFrame:
    """Best linear unbiased prediction of `y` for each level of `col`: a table of col, blup and the overall `mean`.

    Levels are pulled to the mean the more, the fewer rows they have and the less levels differ
    from one another; where a variance can't be told, all get the mean. Null is a level of its own.
    """
    levels = fit.filter(F.col(y).isNotNull()).groupBy(col).agg(
        F.count(y).cast("double").alias("n"), F.avg(F.col(y).cast("double")).alias("m"), F.var_pop(y).alias("v"))
    whole = levels.agg(
        F.count(F.lit(1)).alias("k"), F.expr("sum(n * m) / sum(n)").alias("mean"),
        F.expr("try_divide(sum(n * v), sum(n) - count(1))").alias("within"),
        F.expr("try_divide(sum(n) - sum(n * n) / sum(n), count(1) - 1)").alias("n0"))
    levels = levels.crossJoin(F.broadcast(whole))  # one row
    among = levels.agg(F.expr("greatest(try_divide(try_divide(sum(n * pow(m - mean, 2)), max(k) - 1) - max(within), max(n0)), 0D)").alias("among"))
    pulled = F.expr("mean + coalesce((m - mean) * try_divide(n * among, n * among + within), 0)")
    return levels.crossJoin(F.broadcast(among)).select(col, pulled.alias("blup"), "mean")

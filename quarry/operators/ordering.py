"""Order-dependent aggregates that stay distributed.

Two building blocks serve every positional operator in the library:

* `running_totals` numbers rows in a total order and accumulates columns along
  it. Range boundaries are sampled once and turned into a deterministic bucket
  expression; each bucket is ordered by a window in its own task, and the
  totals of earlier buckets are added back from a small offsets table (one row
  per bucket and group). No step runs the whole table through one task, and a
  heavily repeated sort value is spread over buckets by the caller's tie-break.

* `exact_quantiles` finds exact order statistics. A quantile sketch brackets
  each target rank; only values inside the bracket are counted, collapsed to
  distinct values with multiplicities, so a value repeated in a third of the
  rows is one row of work. If the sketch's guarantee ever misses, the affected
  keys are recomputed without a bracket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on `keys` where null keys match null keys; the right keys are dropped."""
    if not keys:
        r = F.broadcast(right) if broadcast_right else right
        return left.crossJoin(r) if how == "inner" else left.join(r, F.lit(True), how)
    # Both sides are re-projected under fresh names so that a join of a frame with
    # its own aggregate never resolves a column to the wrong side.
    lcols = left.columns
    lrenamed = left.select(*[F.col(c).alias(f"__l_{c}") for c in lcols])
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    out = lrenamed.join(renamed, cond, how)
    extra = [c for c in right.columns if c not in keys]
    return out.select(*[F.col(f"__l_{c}").alias(c) for c in lcols], *[F.col(f"__r_{c}").alias(c) for c in extra])


def _order_key(df: DataFrame, order: list[tuple[str, bool]]) -> Column:
    """A struct that sorts like `order`, nulls last in every direction."""
    fields = []
    for i, (name, ascending) in enumerate(order):
        dt = df.schema[name].dataType
        c = F.col(name)
        if not ascending:
            if not isinstance(dt, _NUMERIC):
                raise ValueError(f"descending order needs a numeric column: {name}")
            c = -c
        if isinstance(dt, _NUMERIC):
            default = F.lit(0).cast(dt)
        elif isinstance(dt, T.StringType):
            default = F.lit("")
        elif isinstance(dt, T.BooleanType):
            default = F.lit(False)
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            default = F.lit(0).cast("timestamp").cast(dt)
        else:
            raise ValueError(f"unsupported order column type {dt.simpleString()}: {name}")
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(F.coalesce(c, default).alias(f"v{i}"))
    return F.struct(*fields)


def _sampled_bounds(keyed: DataFrame, n_ranges: int, seed: int, n: int) -> list[tuple]:
    if n_ranges <= 1:
        return []
    if n <= n_ranges:
        return []
    per_range = 40
    fraction = min(1.0, n_ranges * per_range / n)
    rows = keyed.select("_k").sample(False, fraction, seed).collect()
    keys = sorted(tuple(r["_k"]) for r in rows)
    if len(keys) < 2:
        return []
    step = len(keys) / n_ranges
    picked = {keys[int(step * j)] for j in range(1, n_ranges) if int(step * j) < len(keys)}
    return sorted(picked)


def _bucket_expr(key_type: T.StructType, bounds: list[tuple]) -> Column:
    """How many of the sorted `bounds` lie below `_k`, found by binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        bound = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(bounds[middle], key_type.fields)])
        return F.when(F.col("_k") > bound, search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def running_totals(
    df: DataFrame,
    order: list[tuple[str, bool]],
    sums: list[str] | tuple[str, ...] = (),
    groups: list[str] | tuple[str, ...] = (),
    position: str | None = "position",
    n_ranges: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add a 0-based `position` and inclusive running sums `cum_<col>` along `order`.

    `order` is a list of (column, ascending) pairs that must form a total order
    within each group (add a unique tie-break column). Totals restart per group.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = list(groups)
    keyed = df.withColumn("_k", _order_key(df, [(g, True) for g in groups] + list(order)))
    bounds = _sampled_bounds(keyed, n_ranges, seed, keyed.count())
    key_type = keyed.schema["_k"].dataType
    keyed = keyed.withColumn("_b", _bucket_expr(key_type, bounds))

    totals = keyed.groupBy("_b", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(F.col(s)).alias(f"_tot_{s}") for s in sums]
    )
    prior = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *groups,
        F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_tot_{s}").over(prior), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )
    # Without groups the offsets table has one row per range: a proven bound.
    joined = null_safe_join(keyed, offsets, ["_b", *groups], "inner", broadcast_right=not groups)
    w = Window.partitionBy("_b", *groups).orderBy("_k")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    if position:
        out = out.withColumn(position, F.col("_off_rows") + F.row_number().over(w) - F.lit(1))
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.sum(F.col(s)).over(upto))
    return out.drop("_k", "_b", "_off_rows", *[f"_off_{s}" for s in sums])


def with_position(df: DataFrame, order: list[tuple[str, bool]], name: str = "position") -> DataFrame:
    """0-based position of each row in a total order, computed without a single-task sort."""
    return running_totals(df, order, position=name)


def _long_values(df: DataFrame, cols: list[str], groups: list[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])
    return (df.select(*groups, F.explode(items).alias("_e"))
              .select(*groups, "_e.column", "_e.x")
              .filter(F.col("x").isNotNull()))


def _rank_targets(n: Column, p: Column, method: str) -> tuple[Column, Column, Column]:
    if method == "linear":
        h = (n - F.lit(1)).cast("double") * p
        k0 = F.floor(h).cast("long")
        k1 = F.least(k0 + F.lit(1), n - F.lit(1))
        return k0, k1, h - k0
    if method == "nearest_rank":
        k = F.greatest(F.ceil(n.cast("double") * p - F.lit(1e-9)), F.lit(1)).cast("long") - F.lit(1)
        return k, k, F.lit(0.0)
    raise ValueError(method)


def _select_ranks(long: DataFrame, targets: DataFrame, keys: list[str], broadcast: bool = False) -> DataFrame:
    """For each key row of `targets` (keys, p, lo, hi, k0, k1, frac) pick the values at ranks k0, k1."""
    joined = null_safe_join(long, targets, [k for k in keys if k != "p"], "inner",
                            broadcast_right=broadcast)
    below = F.col("x") < F.col("lo")
    v = F.when(below, F.lit(float("-inf"))).otherwise(F.col("x"))
    counted = (joined.filter(F.col("x") <= F.col("hi"))
                     .groupBy(*keys, v.alias("v"), below.alias("_below"))
                     .agg(F.count(F.lit(1)).alias("_c"),
                          F.first("k0").alias("k0"), F.first("k1").alias("k1")))
    w = Window.partitionBy(*keys).orderBy(F.col("_below").desc(), "v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_end", F.sum("_c").over(w) - F.lit(1)).withColumn("_start", F.col("_end") - F.col("_c") + F.lit(1))
    hit0 = (F.col("k0") >= F.col("_start")) & (F.col("k0") <= F.col("_end"))
    hit1 = (F.col("k1") >= F.col("_start")) & (F.col("k1") <= F.col("_end"))
    return ranked.groupBy(*keys).agg(
        F.max(F.when(hit0 & ~F.col("_below"), F.col("v"))).alias("x0"),
        F.max(F.when(hit1 & ~F.col("_below"), F.col("v"))).alias("x1"),
        F.max(hit0 & F.col("_below")).alias("_miss0"),
        F.max(hit1 & F.col("_below")).alias("_miss1"),
    )


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    groups: list[str] | tuple[str, ...] = (),
    method: str = "linear",
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles of each column (optionally per group) over non-null values.

    method 'linear': x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]),
    h = (n - 1) p over ascending values (0-based). method 'nearest_rank': the
    value at 1-based rank ceil(n p). Returns (groups..., column, p, n, value);
    columns without values are absent.
    """
    groups = list(groups)
    spark = df.sparkSession
    long = _long_values(df, cols, groups)
    ps = sorted(set(float(p) for p in probs))
    margin = 3.0 / accuracy
    lo_ps = [max(0.0, p - margin) for p in ps]
    hi_ps = [min(1.0, p + margin) for p in ps]
    stats = long.groupBy(*groups, "column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", lo_ps + hi_ps, accuracy).alias("_br"),
    )
    per_p = F.array(*[
        F.struct(F.lit(p).alias("p"), F.col("_br")[i].alias("lo"), F.col("_br")[len(ps) + i].alias("hi"))
        for i, p in enumerate(ps)
    ])
    targets = stats.select(*groups, "column", "n", F.explode(per_p).alias("_t")).select(*groups, "column", "n", "_t.*")
    k0, k1, frac = _rank_targets(F.col("n"), F.col("p"), method)
    targets = targets.select(*groups, "column", "n", "p", "lo", "hi",
                             k0.alias("k0"), k1.alias("k1"), frac.alias("frac"))
    keys = [*groups, "column", "p"]
    value = (F.col("x0") + F.col("frac") * (F.col("x1") - F.col("x0"))).alias("value")
    ok = F.col("x0").isNotNull() & F.col("x1").isNotNull() & ~F.col("_miss0") & ~F.col("_miss1")

    if not groups:
        # One row per (column, p): a proven bound, so the targets travel as a broadcast.
        tlocal = spark.createDataFrame(targets.collect(), targets.schema)
        picked = _select_ranks(long, tlocal.drop("n", "frac"), keys, broadcast=True)
        result = null_safe_join(tlocal.select(*keys, "n", "frac"), picked, keys, "left", broadcast_right=True)
        rows = result.collect()
        good = spark.createDataFrame(rows, result.schema).filter(ok) if rows else result.limit(0)
        failed = [r for r in rows if r["x0"] is None or r["x1"] is None or r["_miss0"] or r["_miss1"]]
        if failed:
            wide = null_safe_join(tlocal, spark.createDataFrame([tuple(r[k] for k in keys) for r in failed],
                                                                tlocal.select(*keys).schema), keys, "inner",
                                  broadcast_right=True) \
                .withColumn("lo", F.lit(float("-inf"))).withColumn("hi", F.lit(float("inf")))
            repicked = _select_ranks(long, wide.drop("n", "frac"), keys, broadcast=True)
            redo = null_safe_join(wide.select(*keys, "n", "frac"), repicked, keys, "left", broadcast_right=True)
            good = good.unionByName(redo)
        return good.select(*keys, "n", value)

    targets = targets.cache()  # one row per (group, column, p)
    picked = _select_ranks(long, targets.drop("n", "frac"), keys)
    result = null_safe_join(targets.select(*keys, "n", "frac"), picked, keys, "left").cache()
    if result.filter(~ok).limit(1).count():
        failed = result.filter(~ok).select(*keys)
        wide = (null_safe_join(targets.drop("lo", "hi"), failed, keys, "inner")
                .withColumn("lo", F.lit(float("-inf"))).withColumn("hi", F.lit(float("inf"))))
        repicked = _select_ranks(long, wide.drop("n", "frac"), keys)
        redo = null_safe_join(wide.select(*keys, "n", "frac"), repicked, keys, "left")
        result = result.filter(ok).unionByName(redo)
    return result.select(*keys, "n", value)


def quantile_map(qdf: DataFrame) -> dict:
    """Collect a global quantile table (one row per column and p) into {(column, p): value}."""
    return {(r["column"], round(float(r["p"]), 12)): r["value"] for r in qdf.collect()}

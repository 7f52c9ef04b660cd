"""Jobs over residential sales (priced homes and homes still to be priced).

Priced homes are read with exact redeliveries counted once. Explanation jobs
take a scorer; the fixed price formula in `quarry.functions.scorers` stands in
for a fitted model so that each explanation has a closed-form check.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform
from quarry.functions.scorers import apply_scorer, price_formula, second_price_formula
from quarry.operators import assess, decompose, explain, linear, prep, profile, select, wrangle
from quarry.operators.ordering import null_safe_join, running_totals
from quarry.session import scratch_path
from quarry.sources.tables import distinct_homes, numeric_columns, read_table, unpriced_homes

SIZE_MEASURES = ["gr_liv_area", "total_bsmt_sf", "first_flr_sf", "garage_area"]
REGRESSION_INPUTS = ["gr_liv_area", "overall_qual", "year_built", "garage_cars", "total_bsmt_sf"]
EXPLAIN_INPUTS = ["gr_liv_area", "overall_qual", "garage_cars"]
DISTINCT_HOMES_SQL = "SELECT DISTINCT ON (id) * FROM homes"


def _with_homes(sql: str) -> str:
    return f"WITH h AS ({DISTINCT_HOMES_SQL}) {sql}"


_PRED_SQL = "exp(11 + 0.0004 * coalesce(gr_liv_area, 0) + 0.1 * coalesce(overall_qual, 0) + 0.05 * least(coalesce(garage_cars, 0), 3))"


def _inputs(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=("id", "sale_price"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_scorer(distinct_homes(spark, data_dir), price_formula(), "predicted")


# ---------------------------------------------------------------- assessment of a price prediction

def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the unweighted mean of the predictions present in two prediction tables."""
    homes = distinct_homes(spark, data_dir)
    t1 = apply_scorer(homes, price_formula(), "pred").select("id", F.lit(1).alias("_t"), "pred")
    t2 = apply_scorer(homes, second_price_formula(), "pred").select("id", F.lit(2).alias("_t"), "pred")
    return t1.unionByName(t2).groupBy("id").agg(
        F.max(F.when(F.col("_t") == 1, F.col("pred"))).alias("pred_1"),
        F.max(F.when(F.col("_t") == 2, F.col("pred"))).alias("pred_2"),
        F.avg("pred").alias("blend"))


BLEND_PREDICTIONS_SQL = _with_homes(
    f"SELECT id, {_PRED_SQL} AS pred_1, exp(11.5 + 0.00045 * coalesce(gr_liv_area, 0) + 0.08 * coalesce(overall_qual, 0)) AS pred_2, "
    f"({_PRED_SQL} + exp(11.5 + 0.00045 * coalesce(gr_liv_area, 0) + 0.08 * coalesce(overall_qual, 0))) / 2 AS blend FROM h")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return assess.regression_metrics(_scored(spark, data_dir), "sale_price", "predicted", by="yr_sold")


_METRICS_SQL = ("count(*) AS n, avg(power(sale_price - p, 2)) AS mse, sqrt(avg(power(sale_price - p, 2))) AS rmse, "
                "sqrt(avg(power(ln(1 + p) - ln(1 + sale_price), 2))) AS rmsle, "
                "CASE WHEN var_pop(sale_price) > 0 THEN 1 - sum(power(sale_price - p, 2)) / (var_pop(sale_price) * count(*)) END AS r2, "
                "100 * avg(abs(sale_price - p) / abs(sale_price)) AS mape")
REGRESSION_METRICS_SQL = _with_homes(
    f"SELECT 'all' AS grp, {_METRICS_SQL} FROM (SELECT *, {_PRED_SQL} AS p FROM h) "
    f"UNION ALL SELECT yr_sold::VARCHAR, {_METRICS_SQL} FROM (SELECT *, {_PRED_SQL} AS p FROM h) GROUP BY yr_sold")


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted by rank of prediction, with 100 equal-count bucket means."""
    d = _scored(spark, data_dir).select("id", "sale_price", "predicted")
    n = d.count()
    pos = running_totals(d, [("predicted", True), ("id", True)], position="position")
    b = pos.withColumn("bucket", (F.floor(F.lit(100) * F.col("position") / F.lit(n)) + 1).cast("int"))
    means = b.groupBy("bucket").agg(F.avg("sale_price").alias("bucket_mean_actual"),
                                    F.avg("predicted").alias("bucket_mean_predicted"))
    return b.join(F.broadcast(means), "bucket").select(  # at most 100 buckets
        "position", "id", "sale_price", "predicted", "bucket", "bucket_mean_actual", "bucket_mean_predicted")


RANKED_PREDICTIONS_SQL = _with_homes(
    "SELECT position, id, sale_price, predicted, bucket, avg(sale_price) OVER (PARTITION BY bucket) AS bucket_mean_actual, "
    "avg(predicted) OVER (PARTITION BY bucket) AS bucket_mean_predicted FROM "
    "(SELECT *, (floor(100 * position / count(*) OVER ()) + 1)::INT AS bucket FROM "
    f"(SELECT id, sale_price, {_PRED_SQL} AS predicted, row_number() OVER (ORDER BY {_PRED_SQL}, id) - 1 AS position FROM h))")


def residual_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _scored(spark, data_dir).withColumn("_r", F.col("sale_price") - F.col("predicted"))
    return d.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_r").alias("mean_residual"), F.stddev_samp("_r").alias("sd_residual"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs("_r") / F.col("sale_price"))).alias("mean_abs_pct_error"),
        F.avg((F.col("_r") > 0).cast("double")).alias("share_over"))


RESIDUAL_ANALYSIS_SQL = _with_homes(
    "SELECT neighborhood, count(*) AS n, avg(r) AS mean_residual, stddev_samp(r) AS sd_residual, sqrt(avg(r * r)) AS rmse, "
    "100 * avg(abs(r) / sale_price) AS mean_abs_pct_error, avg((r > 0)::DOUBLE) AS share_over FROM "
    f"(SELECT *, sale_price - {_PRED_SQL} AS r FROM h) GROUP BY neighborhood")


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes with the smallest and largest actual and predicted price (ties to the smallest id)."""
    d = _scored(spark, data_dir)
    row = F.struct("id", "sale_price", "predicted")
    agg = d.agg(
        F.min_by(row, F.struct("sale_price", "id")).alias("min_actual"),
        F.max_by(row, F.struct("sale_price", (-F.col("id")).alias("nid"))).alias("max_actual"),
        F.min_by(row, F.struct("predicted", "id")).alias("min_predicted"),
        F.max_by(row, F.struct("predicted", (-F.col("id")).alias("nid"))).alias("max_predicted"))
    items = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("r"))
                      for k in ("min_actual", "max_actual", "min_predicted", "max_predicted")])
    out = agg.select(F.explode(items).alias("_k")).select("_k.kind", "_k.r.*")
    return out.withColumn("pct_error", F.lit(100.0) * (F.col("predicted") - F.col("sale_price")) / F.col("sale_price"))


PREDICTION_RANGE_SQL = _with_homes(
    f"SELECT kind, id, sale_price, predicted, 100 * (predicted - sale_price) / sale_price AS pct_error FROM ("
    f"(SELECT 'min_actual' AS kind, id, sale_price, {_PRED_SQL} AS predicted FROM h ORDER BY sale_price, id LIMIT 1) UNION ALL "
    f"(SELECT 'max_actual', id, sale_price, {_PRED_SQL} FROM h ORDER BY sale_price DESC, id LIMIT 1) UNION ALL "
    f"(SELECT 'min_predicted', id, sale_price, {_PRED_SQL} FROM h ORDER BY {_PRED_SQL}, id LIMIT 1) UNION ALL "
    f"(SELECT 'max_predicted', id, sale_price, {_PRED_SQL} FROM h ORDER BY {_PRED_SQL} DESC, id LIMIT 1))")


# ---------------------------------------------------------------- profiling and wrangling

ROW_STAT_COLUMNS = ["lot_frontage", "mas_vnr_area", "wood_deck_sf", "open_porch_sf"]


def row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample sd across four area columns of each row, skipping missing values."""
    homes = read_table(spark, data_dir, "homes")
    vals = F.array_compact(F.array(*[F.col(c).cast("double") for c in ROW_STAT_COLUMNS]))
    d = homes.select("id", vals.alias("_v"))
    n = F.size("_v")
    mean = F.aggregate("_v", F.lit(0.0), lambda a, v: a + v) / n
    d = d.select("id", "_v", n.cast("int").alias("n_present"), F.when(n > 0, mean).alias("row_mean"))
    ss = F.aggregate("_v", F.lit(0.0), lambda a, v: a + (v - F.col("row_mean")) * (v - F.col("row_mean")))
    return d.select("id", "n_present", "row_mean", F.when(F.col("n_present") >= 2, F.sqrt(ss / (F.col("n_present") - 1))).alias("row_sd"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_table(spark, data_dir, "homes"))


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.scatter_bins(read_table(spark, data_dir, "homes"), "gr_liv_area", "sale_price", "overall_qual",
                                bins=10, mean_name="mean_overall_qual")


SCATTER_BINS_SQL = (
    "WITH d AS (SELECT gr_liv_area::DOUBLE AS x, sale_price AS y, overall_qual AS c FROM homes WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL), "
    "r AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM d) "
    "SELECT (CASE WHEN xhi = xlo THEN 1 ELSE least(floor((x - xlo) / ((xhi - xlo) / 10.0)) + 1, 10) END)::INT AS x_bin, "
    "(CASE WHEN yhi = ylo THEN 1 ELSE least(floor((y - ylo) / ((yhi - ylo) / 10.0)) + 1, 10) END)::INT AS y_bin, "
    "count(*) AS n, avg(c) AS mean_overall_qual FROM d, r GROUP BY 1, 2")


def homes_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    return wrangle.melt(homes, ["id"], numeric_columns(homes, exclude=("id",)))


def homes_ragged_append(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = read_table(spark, data_dir, "homes")
    return wrangle.append_ragged({"homes": homes, "homes_unpriced": unpriced_homes(spark, data_dir)}, homes.columns)


def homes_repeat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = read_table(spark, data_dir, "homes")
    return wrangle.multiset_set_equality(homes, homes.dropDuplicates())


def house_bottom_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest floor(n/10) sales, ties by id, with their 0-based position."""
    homes = distinct_homes(spark, data_dir).select("id", "sale_price")
    n = homes.count()
    pos = running_totals(homes, [("sale_price", True), ("id", True)], position="position")
    return pos.filter(F.col("position") < F.lit(n // 10)).select("id", "sale_price", "position")


HOUSE_BOTTOM_TENTH_SQL = _with_homes(
    "SELECT id, sale_price, position FROM (SELECT id, sale_price, row_number() OVER (ORDER BY sale_price, id) - 1 AS position, "
    "count(*) OVER () AS n FROM h) WHERE position < n // 10")


def decile_rows(homes: DataFrame) -> DataFrame:
    """The homes at sorted positions 0, i*floor(n/10) (i = 1..9) and n - 1, labelled 0..90, 99."""
    spark = homes.sparkSession
    n = homes.count()
    step = n // 10
    labels = [(0, 0)] + [(10 * i, i * step) for i in range(1, 10)] + [(99, n - 1)]
    lab = spark.createDataFrame(labels, "percentile int, position long")
    pos = running_totals(homes, [("sale_price", True), ("id", True)], position="position")
    return pos.join(F.broadcast(lab), "position")  # eleven labels


def house_quantile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir).select("id", "sale_price")
    return decile_rows(homes).select("percentile", "position", "id", "sale_price")


HOUSE_QUANTILE_ROWS_SQL = _with_homes(
    "SELECT l.percentile, o.position, o.id, o.sale_price FROM (SELECT id, sale_price, row_number() OVER (ORDER BY sale_price, id) - 1 AS position, "
    "count(*) OVER () AS n FROM h) o JOIN (SELECT 0 AS percentile, 0 AS k UNION ALL SELECT 10 * i, i FROM range(1, 10) t(i) "
    "UNION ALL SELECT 99, -1) l ON o.position = CASE WHEN l.k = -1 THEN o.n - 1 ELSE l.k * (o.n // 10) END")


def trim_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir).select("id", "lot_area", "gr_liv_area", "sale_price")
    return prep.trim_percentile(homes, ["lot_area", "gr_liv_area"], limit=0.01)


def trim_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir).select("id", "sale_price", "lot_area")
    return prep.trim_stddev(homes, ["sale_price", "lot_area"], k=3.0)


TRIM_STDDEV_SQL = _with_homes(
    "SELECT id, sale_price, lot_area FROM (SELECT *, avg(lot_area) OVER () AS m, stddev_pop(lot_area) OVER () AS s FROM "
    "(SELECT id, sale_price, lot_area FROM h WHERE abs(sale_price - (SELECT avg(sale_price) FROM h)) <= 3 * (SELECT stddev_pop(sale_price) FROM h))) "
    "WHERE lot_area IS NOT NULL AND abs(lot_area - m) <= 3 * s")


# ---------------------------------------------------------------- encoders

def _both_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_homes(spark, data_dir).withColumn("source", F.lit("homes")).unionByName(
        unpriced_homes(spark, data_dir).withColumn("source", F.lit("homes_unpriced")), allowMissingColumns=True)


def target_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = distinct_homes(spark, data_dir)
    both = _both_tables(spark, data_dir).select("id", "source", "neighborhood")
    return prep.target_encode(both, "neighborhood", "sale_price", "neighborhood_mean", fit=fit) \
        .select("id", "source", "neighborhood", "neighborhood_mean")


TARGET_MEAN_ENCODE_SQL = _with_homes(
    "SELECT b.id, b.source, b.neighborhood, coalesce(m.v, (SELECT avg(sale_price) FROM h)) AS neighborhood_mean FROM "
    "(SELECT id, 'homes' AS source, neighborhood FROM h UNION ALL SELECT id, 'homes_unpriced', neighborhood FROM homes_unpriced) b "
    "LEFT JOIN (SELECT neighborhood, avg(sale_price) AS v FROM h GROUP BY 1) m ON b.neighborhood = m.neighborhood")


def level_blup_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's neighbourhood as its best linear unbiased prediction of the sale price."""
    blup = prep.level_blup(distinct_homes(spark, data_dir), "neighborhood", "sale_price")
    both = _both_tables(spark, data_dir).select("id", "neighborhood")
    mean = blup.agg(F.max("mean").alias("mean"))  # one row
    return (null_safe_join(both, blup.drop("mean"), ["neighborhood"], "left").crossJoin(F.broadcast(mean))
            .select("id", "neighborhood", F.coalesce("blup", "mean").alias("blup")))


LEVEL_BLUP_ENCODE_SQL = _with_homes(
    ", l AS (SELECT neighborhood, count(*)::DOUBLE AS n, avg(sale_price) AS m, var_pop(sale_price) AS v FROM h GROUP BY 1), "
    "w AS (SELECT count(*) AS k, sum(n * m) / sum(n) AS mean, sum(n * v) / (sum(n) - count(*)) AS inside, "
    "(sum(n) - sum(n * n) / sum(n)) / (count(*) - 1) AS n0 FROM l), "
    "b AS (SELECT greatest((sum(n * (m - mean) ** 2) / (max(k) - 1) - max(inside)) / max(n0), 0) AS among FROM l, w) "
    "SELECT a.id, a.neighborhood, coalesce(mean + (m - mean) * n * among / (n * among + inside), mean) AS blup "
    "FROM (SELECT id, neighborhood FROM h UNION ALL SELECT id, neighborhood FROM homes_unpriced) a "
    "CROSS JOIN w CROSS JOIN b LEFT JOIN l ON l.neighborhood IS NOT DISTINCT FROM a.neighborhood")


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced and unpriced homes next to each other by rank of living area."""
    priced = distinct_homes(spark, data_dir).select(F.col("id").alias("id_priced"), F.col("gr_liv_area").alias("area_priced"))
    unpriced = unpriced_homes(spark, data_dir).select(F.col("id").alias("id_unpriced"), F.col("gr_liv_area").alias("area_unpriced"))
    return wrangle.side_by_side(priced, unpriced, [("area_priced", True), ("id_priced", True)], [("area_unpriced", True), ("id_unpriced", True)])


SIDE_BY_SIDE_SQL = _with_homes(
    "SELECT position, id_priced, area_priced, id_unpriced, area_unpriced FROM "
    "(SELECT row_number() OVER (ORDER BY gr_liv_area NULLS LAST, id NULLS LAST) - 1 AS position, id AS id_priced, gr_liv_area AS area_priced FROM h) "
    "FULL JOIN (SELECT row_number() OVER (ORDER BY gr_liv_area NULLS LAST, id NULLS LAST) - 1 AS position, id AS id_unpriced, "
    "gr_liv_area AS area_unpriced FROM homes_unpriced) USING (position)")


def level_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = distinct_homes(spark, data_dir)
    both = _both_tables(spark, data_dir).select("id", "source", "neighborhood")
    return prep.target_encode(both, "neighborhood", "sale_price", "neighborhood_median", fit=fit, stat="median") \
        .select("id", "source", "neighborhood_median")


LEVEL_MEDIAN_ENCODE_SQL = _with_homes(
    "SELECT b.id, b.source, coalesce(m.v, (SELECT median(sale_price) FROM h)) AS neighborhood_median FROM "
    "(SELECT id, 'homes' AS source, neighborhood FROM h UNION ALL SELECT id, 'homes_unpriced', neighborhood FROM homes_unpriced) b "
    "LEFT JOIN (SELECT neighborhood, median(sale_price) AS v FROM h GROUP BY 1) m ON b.neighborhood = m.neighborhood")


def one_hot_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over the levels present in both priced and unpriced homes."""
    priced, unpriced = distinct_homes(spark, data_dir), unpriced_homes(spark, data_dir)
    both = _both_tables(spark, data_dir)
    out = {}
    for c in ("ms_zoning", "kitchen_qual"):
        shared = sorted(set(prep.sorted_levels(priced, c)) & set(prep.sorted_levels(unpriced, c)))
        out[f"{c}_onehot"] = prep.one_hot_array(F.col(c), shared)
    return both.select("id", "source", *[v.alias(k) for k, v in out.items()])


POLY_TERMS = [(a, b, c) for deg in (1, 2, 3) for (a, b, c) in sorted(
    [(a, b, deg - a - b) for a in range(deg + 1) for b in range(deg + 1 - a)], reverse=True)]


def polynomial_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 19 monomials of (gr_liv_area, overall_qual, garage_area) up to degree three."""
    homes = distinct_homes(spark, data_dir)
    x = [F.col(c).cast("double") for c in ("gr_liv_area", "overall_qual", "garage_area")]
    terms = []
    for a, b, c in POLY_TERMS:
        t = F.lit(1.0)
        for v, e in zip(x, (a, b, c)):
            if e:
                t = t * F.pow(v, F.lit(float(e)))
        terms.append(t)
    anynull = x[0].isNull() | x[1].isNull() | x[2].isNull()
    return homes.select("id", F.when(~anynull, F.array(*terms)).alias("terms"))


# ---------------------------------------------------------------- correlation-driven selection

def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    t = profile.correlations_with(homes, _inputs(homes), "sale_price")
    w = Window.orderBy(F.col("r").isNull(), F.abs("r").desc(), "ord")  # one row per input column
    return t.select("column", "n", "r", F.row_number().over(w).cast("int").alias("rank"))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = read_table(spark, data_dir, "homes")
    cols = _inputs(homes)
    pairs = profile.pairwise_correlations(homes, cols)
    order = {c: i for i, c in enumerate(cols)}
    spark_map = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    r = F.coalesce(F.col("r"), F.lit(0.0))
    w = Window.orderBy(F.abs(r).desc(), spark_map[F.col("col_a")], spark_map[F.col("col_b")])  # one row per pair
    return pairs.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", r.alias("r"), F.abs(r).alias("abs_r"))


def drop_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    cols = _inputs(homes)
    decisions = select.drop_correlated(profile.pairwise_correlations(homes, cols), cols, threshold)
    return spark.createDataFrame(decisions, "column string, kept boolean, because_of string")


def correlated_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the input pairs with 0.5 < |r| < 1, one row per home and pair."""
    homes = distinct_homes(spark, data_dir)
    cols = _inputs(homes)
    pairs = profile.pairwise_correlations(homes, cols)
    chosen = pairs.filter((F.abs("r") > 0.5) & (F.abs("r") < 1.0)).orderBy("ord").collect()  # at most d(d-1)/2 pairs
    if not chosen:
        return spark.createDataFrame([], "id long, col_a string, col_b string, r double, product double")
    items = F.array(*[F.struct(F.lit(p["col_a"]).alias("col_a"), F.lit(p["col_b"]).alias("col_b"), F.lit(p["r"]).alias("r"),
                               (F.col(p["col_a"]).cast("double") * F.col(p["col_b"]).cast("double")).alias("product"))
                      for p in chosen])
    return homes.select("id", F.explode(items).alias("_p")).select("id", "_p.*")


def correlated_pair_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both principal components of every strongly correlated pair of inputs, one row per home and pair."""
    homes = distinct_homes(spark, data_dir)
    return decompose.pair_components(homes, "id", _inputs(homes))


# ---------------------------------------------------------------- decompositions

def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _, _, _ = decompose.pca_scores(distinct_homes(spark, data_dir), SIZE_MEASURES, 2, "id")
    return scores


def pca_back_project(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    scores, vals, vecs, g = decompose.pca_scores(homes, SIZE_MEASURES, 2, "id")
    return scores.select("id", *[(F.lit(float(g.mean[j])) + F.col("pca_1") * F.lit(float(vecs[j, 0]))
                                  + F.col("pca_2") * F.lit(float(vecs[j, 1]))).alias(f"{c}_hat")
                                 for j, c in enumerate(SIZE_MEASURES)])


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    scores, vals, vecs, g = decompose.pca_scores(homes, SIZE_MEASURES, 2, "id")
    # The sum of squared scores of component k is (n - 1) times its eigenvalue.
    return scores.select("id", *[(F.col(f"pca_{k + 1}") / F.lit(math.sqrt((g.n - 1) * vals[k]))).alias(f"svd_{k + 1}")
                                 for k in range(2)])


# ---------------------------------------------------------------- linear models

def _log_price(homes: DataFrame) -> DataFrame:
    return homes.withColumn("log_price", F.log("sale_price"))


def ols_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = linear.ols_report(_log_price(distinct_homes(spark, data_dir)), REGRESSION_INPUTS, "log_price")
    return spark.createDataFrame(table, "term string, estimate double, std_error double, t_value double, p_value double, n long, r2 double")


def gd_regression(spark: SparkSession, data_dir: str, lambda_: float = 0.0, penalize_intercept: bool = True,
                  history_path: str | None = None) -> DataFrame:
    """Batch gradient descent from zero; the loss after every step is written to
    `history_path` (default: a fresh scratch folder)."""
    terms, est, steps, losses = linear.gradient_descent(
        _log_price(distinct_homes(spark, data_dir)), REGRESSION_INPUTS, "log_price", lambda_=lambda_,
        penalize_intercept=penalize_intercept)
    spark.createDataFrame([(i, float(v)) for i, v in enumerate(losses)], "step int, loss double") \
        .write.mode("overwrite").parquet(history_path or scratch_path(spark, "descent-loss"))
    return spark.createDataFrame([(t, float(b), int(steps), float(losses[-1])) for t, b in zip(terms, est)],
                                 "term string, estimate double, steps int, loss double")


def sgd_regression(spark: SparkSession, data_dir: str, seed: int = 7, steps: int = 2000) -> DataFrame:
    terms, est, _ = linear.minibatch_descent(_log_price(distinct_homes(spark, data_dir)), "id", REGRESSION_INPUTS,
                                             "log_price", batch=1000, steps=steps, seed=seed)
    return spark.createDataFrame([(t, float(b)) for t, b in zip(terms, est)], "term string, estimate double")


def regression_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.simple_regression_limits(distinct_homes(spark, data_dir), "gr_liv_area", "sale_price", "id", alpha=0.10)


def _standardized_problem(homes: DataFrame, inputs: list[str], y: str):
    mats, shift = linear.augmented_gram(homes, inputs, y)
    m = mats[0]
    n = int(m[0, 0])
    p = len(inputs)
    # Centre by the data means: shifted means are m[0, 1:] / n.
    u = m[0, 1:] / n
    cen = m[1:, 1:] - n * np.outer(u, u)
    sd = np.sqrt(np.diag(cen)[:p] / n)
    # A constant input has no scale; its column becomes 0, and so does its coefficient.
    scale = np.where(sd > 0, sd, np.inf)
    g = cen[:p, :p] / np.outer(scale, scale)
    c = cen[:p, p] / scale
    return g, c, n, sd, cen


def elastic_net_path(spark: SparkSession, data_dir: str, alpha: float = 0.5, n_lambda: int = 10) -> DataFrame:
    """Coefficients on the standardised scale along lambda_i = lambda_max * 0.001^(i/9)."""
    homes = _log_price(distinct_homes(spark, data_dir))
    inputs = _inputs(distinct_homes(spark, data_dir))
    g, c, n, _, _ = _standardized_problem(homes, inputs, "log_price")
    lam_max = float(np.max(np.abs(c)) / (n * alpha))
    rows, b = [], np.zeros(len(inputs))
    for i in range(n_lambda):
        lam = lam_max * 0.001 ** (i / (n_lambda - 1))
        b = np.zeros(len(inputs)) if i == 0 else linear.coordinate_descent(g, c, n, lam, alpha, start=b)
        rows += [(i, lam, t, float(v)) for t, v in zip(inputs, b)]
    return spark.createDataFrame(rows, "lambda_index int, lambda double, term string, coefficient double")


def lasso_cv(spark: SparkSession, data_dir: str, folds: int = 5, n_lambda: int = 100, seed: int = 11) -> DataFrame:
    """Lasso on standardised inputs; lambda chosen by five-fold CV over a path, then refit on all rows."""
    homes = _log_price(distinct_homes(spark, data_dir))
    inputs = _inputs(distinct_homes(spark, data_dir))
    homes = decompose.complete_rows(homes, inputs + ["log_price"])
    # Standardise once with the statistics of all used rows.
    st = homes.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(inputs)]).first()
    keep = [c for i, c in enumerate(inputs) if st[f"s{i}"]]
    z = homes.select("id", *[((F.col(c).cast("double") - F.lit(st[f"m{inputs.index(c)}"])) / F.lit(st[f"s{inputs.index(c)}"])).alias(c)
                             for c in keep], "log_price",
                     F.floor(keyed_uniform(F.col("id"), seed, "fold") * folds).cast("int").alias("_fold"))
    mats, shift = linear.augmented_gram(z, keep, "log_price", group="_fold")
    raws = {f: linear.raw_moments(m, shift) for f, m in mats.items()}
    total = sum(raws.values())
    p = len(keep)

    def fit(raw, lam, start=None):
        n = raw[0, 0]
        mx = raw[0, 1:p + 1] / n
        my = raw[0, -1] / n
        g = raw[1:p + 1, 1:p + 1] - n * np.outer(mx, mx)
        c = raw[1:p + 1, -1] - n * mx * my
        b = linear.coordinate_descent(g, c, n, lam, 1.0, start=start)
        return b, my - b @ mx

    def mse(raw, b, b0):
        w = np.concatenate([[b0], b])
        xtx, xty, yy, n = raw[:p + 1, :p + 1], raw[:p + 1, -1], raw[-1, -1], raw[0, 0]
        return (yy - 2 * w @ xty + w @ xtx @ w) / n

    n_all = total[0, 0]
    mx, my = total[0, 1:p + 1] / n_all, total[0, -1] / n_all
    c_all = total[1:p + 1, -1] - n_all * mx * my
    lam_max = float(np.max(np.abs(c_all)) / n_all)
    path = [lam_max * (1e-4) ** (i / (n_lambda - 1)) for i in range(n_lambda)]
    errs = np.zeros(len(path))
    for f in raws:
        rest = total - raws[f]
        warm = None
        for i, lam in enumerate(path):
            warm, b0 = fit(rest, lam, warm)
            errs[i] += mse(raws[f], warm, b0) / len(raws)
    best = path[int(np.argmin(errs))]
    b, _ = fit(total, best)
    coef = dict(zip(keep, b))
    return spark.createDataFrame([(t, float(coef.get(t, 0.0)), best) for t in inputs],
                                 "term string, coefficient double, chosen_lambda double")


def forward_select(spark: SparkSession, data_dir: str, entry: float = 0.05) -> DataFrame:
    """Forward stepwise OLS of log price on train rows (id mod 10 >= 3) by partial F-test,
    each step scored by MSE on the validation rows (id mod 10 in 0, 1, 2)."""
    homes0 = distinct_homes(spark, data_dir)
    cands = _inputs(homes0)
    homes = decompose.complete_rows(_log_price(homes0), cands + ["log_price"]) \
        .withColumn("_valid", F.pmod(F.col("id"), F.lit(10)) < 3)
    mats, shift = linear.augmented_gram(homes, cands, "log_price", group="_valid")
    tr = linear.raw_moments(mats[False], shift)
    va = linear.raw_moments(mats[True], shift) if True in mats else None
    p = len(cands)
    y = p + 1

    def fit(idx):
        cols = [0] + [1 + j for j in idx]
        a = tr[np.ix_(cols, cols)]
        beta = np.linalg.lstsq(a, tr[cols, y], rcond=None)[0]
        rss = float(tr[y, y] - 2 * beta @ tr[cols, y] + beta @ a @ beta)
        return cols, beta, rss

    def valid_mse(cols, beta):
        if va is None or va[0, 0] == 0:
            return None
        a = va[np.ix_(cols, cols)]
        return float((va[y, y] - 2 * beta @ va[cols, y] + beta @ a @ beta) / va[0, 0])

    chosen: list[int] = []
    cols, beta, rss = fit(chosen)
    rows = [(0, None, None, valid_mse(cols, beta))]
    n = tr[0, 0]
    while len(chosen) < p:
        best = None
        for j in range(p):
            if j in chosen:
                continue
            c2, b2, rss2 = fit(chosen + [j])
            dof = n - len(c2)
            if dof <= 0 or rss2 <= 0:
                continue
            fstat = (rss - rss2) / (rss2 / dof)
            pv = linear.t_two_sided_p(math.sqrt(max(fstat, 0.0)), dof)
            # All candidates of a step have the same degrees of freedom, so the largest F has the
            # smallest p-value, also where p-values are too small to be told apart.
            if best is None or fstat > best[0]:
                best = (fstat, pv, j, c2, b2, rss2)
        if best is None or best[1] >= entry:
            break
        _, pv, j, cols, beta, rss = best
        chosen.append(j)
        rows.append((len(chosen), cands[j], pv, valid_mse(cols, beta)))
    mses = [r[3] for r in rows]
    pick = int(np.nanargmin([m if m is not None else np.inf for m in mses]))
    rows = [(s, a, None if pv is None else float(pv), None if m is None else float(m)) for s, a, pv, m in rows]
    return spark.createDataFrame([(s, a, pv, m, i == pick) for i, (s, a, pv, m) in enumerate(rows)],
                                 "step int, added string, p_value double, valid_mse double, chosen boolean")


# ---------------------------------------------------------------- explanations of a price model

def partial_dependence(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return explain.partial_dependence(distinct_homes(spark, data_dir), scorer or price_formula(), "gr_liv_area", 20)


def partial_dependence_2d(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return explain.partial_dependence_2d(distinct_homes(spark, data_dir), scorer or price_formula(),
                                         "gr_liv_area", "overall_qual", 20)


def ice_curves(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    homes = distinct_homes(spark, data_dir)
    rows = decile_rows(homes)
    return explain.ice_curves(rows, explain.grid(homes, "gr_liv_area", 20), scorer or price_formula(), "gr_liv_area",
                              ["percentile", "id"])


def loco(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return explain.loco(distinct_homes(spark, data_dir), scorer or price_formula(), EXPLAIN_INPUTS, "id")


def reason_codes(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return explain.reason_codes(distinct_homes(spark, data_dir), scorer or price_formula(), EXPLAIN_INPUTS, "id", k=2)


def loco_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    scorers = [price_formula(liv_coef=0.0004 * (0.9 + 0.02 * m)) for m in range(10)]
    return explain.loco_ensemble(distinct_homes(spark, data_dir), scorers, EXPLAIN_INPUTS, "id")


def shapley_values(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    return explain.shapley_values(distinct_homes(spark, data_dir), scorer or price_formula(), EXPLAIN_INPUTS, "id")


def what_if(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Rescore the decile homes with overall quality set to 10 and with 500 more square feet."""
    scorer = scorer or price_formula()
    rows = decile_rows(distinct_homes(spark, data_dir))
    before = scorer({c: F.col(c) for c in rows.columns})
    scen = {
        "top_quality": {"overall_qual": F.lit(10)},
        "bigger": {"gr_liv_area": F.coalesce(F.col("gr_liv_area"), F.lit(0)) + F.lit(500)},
    }
    items = F.array(*[F.struct(F.lit(k).alias("scenario"), scorer({**{c: F.col(c) for c in rows.columns}, **v}).alias("after"))
                      for k, v in scen.items()])
    out = rows.select("id", "sale_price", before.alias("before"), F.explode(items).alias("_s"))
    return out.select("id", "_s.scenario", "before", "_s.after",
                      (F.lit(100.0) * (F.col("_s.after") - F.col("before")) / F.col("before")).alias("pct_change"),
                      (F.lit(100.0) * (F.col("before") - F.col("sale_price")) / F.col("sale_price")).alias("pct_error_before"))


def lime_surrogate(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Least-squares fit of ln f on three inputs within the cheapest tenth, with reason codes."""
    scorer = scorer or price_formula()
    homes = distinct_homes(spark, data_dir)
    n = homes.count()
    region = running_totals(homes, [("sale_price", True), ("id", True)], position="_pos").filter(F.col("_pos") < n // 10)
    target = F.log(scorer({c: F.col(c) for c in region.columns}))
    _, _, rows = explain.local_linear(region.withColumn("_lt", target), F.col("_lt"), EXPLAIN_INPUTS, "id")
    return rows.select("id", "input", "value", "coefficient", "contribution", "r2")


SURROGATE_INPUTS = ["gr_liv_area", "overall_qual", "garage_cars", "lot_area", "year_built"]


def surrogate_tree(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    scorer = scorer or price_formula()
    homes = distinct_homes(spark, data_dir)
    target = scorer({c: F.col(c) for c in homes.columns})
    _, leaves, rules = explain.surrogate_tree(homes, target, SURROGATE_INPUTS, max_depth=3)
    rule_df = spark.createDataFrame([(i, r, p) for i, (r, p) in enumerate(rules)], "leaf_id int, rule string, _p double")
    return leaves.join(rule_df, "leaf_id", "left").select("leaf_id", "rule", "n", "mean_pred", "r2")



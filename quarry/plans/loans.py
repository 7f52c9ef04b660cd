"""Jobs over the loan application records.

Most jobs start from the current version of each application (per id, the
row with the greatest updated_ts), taken with a partial `max_by` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_split
from quarry.functions.scorers import default_probability
from quarry.functions.text import clean_free_text, clean_level, words
from quarry.operators import assess, prep, profile, sampling, select, wrangle
from quarry.operators.ordering import running_totals
from quarry.session import scratch_path
from quarry.sources.tables import current_loans, numeric_columns, read_table

LOAN_NUMERICS = ["term_length", "emp_length", "annual_inc", "dti", "delinq_2yrs", "revol_util",
                 "total_acc", "longest_credit_length"]
CORRELATION_COLUMNS = ["bad_loan", "loan_amnt", "term_length", "int_rate", "emp_length", "annual_inc", "dti",
                       "delinq_2yrs", "revol_util", "total_acc", "longest_credit_length"]

CURRENT_LOANS_SQL = ("SELECT * FROM loans QUALIFY row_number() OVER "
                     "(PARTITION BY id ORDER BY updated_ts DESC) = 1")


def _with_current(sql: str) -> str:
    return f"WITH current_loans AS ({CURRENT_LOANS_SQL}) {sql}"


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


# ---------------------------------------------------------------- profiling

def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each bad_loan class among current loans."""
    counts = current_loans(spark, data_dir).groupBy("bad_loan").agg(F.count(F.lit(1)).alias("n"))
    counts = profile.with_grand_total(counts, "n", "_all")
    return counts.select("bad_loan", "n", (F.col("n") / F.col("_all")).alias("share"))


CLASS_PRIORS_SQL = _with_current(
    "SELECT bad_loan, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM current_loans GROUP BY bad_loan")


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purpose against default: good, bad and total counts with the bad rate."""
    cur = current_loans(spark, data_dir)
    out = cur.groupBy("purpose").agg(
        F.count_if(F.col("bad_loan") == 0).alias("n_good"),
        F.count_if(F.col("bad_loan") == 1).alias("n_bad"),
        F.count(F.lit(1)).alias("n_total"))
    return out.withColumn("bad_rate", F.col("n_bad") / F.col("n_total"))


CROSSTAB_COUNTS_SQL = _with_current(
    "SELECT purpose, count(*) FILTER (WHERE bad_loan = 0) AS n_good, count(*) FILTER (WHERE bad_loan = 1) AS n_bad, "
    "count(*) AS n_total, count(*) FILTER (WHERE bad_loan = 1) / count(*) AS bad_rate FROM current_loans GROUP BY purpose")


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way frequency table of verification_status over all delivered rows."""
    return profile.frequency_table(_loans(spark, data_dir), "verification_status")


FREQUENCY_TABLE_SQL = (
    "WITH c AS (SELECT verification_status AS level, count(*) AS n FROM loans GROUP BY 1), "
    "o AS (SELECT level, n, row_number() OVER (ORDER BY level ASC NULLS LAST) AS position, sum(n) OVER () AS total FROM c) "
    "SELECT level, position::INT AS position, n, 100.0 * n / total AS percent, "
    "sum(n) OVER (ORDER BY position)::BIGINT AS cum_n, 100.0 * sum(n) OVER (ORDER BY position) / total AS cum_percent FROM o")


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of annual income, empty bins included."""
    return profile.histogram(_loans(spark, data_dir), "annual_inc", bins=20)


HISTOGRAM_BINS_SQL = (
    "WITH v AS (SELECT annual_inc AS x FROM loans WHERE annual_inc IS NOT NULL), "
    "r AS (SELECT min(x) AS lo, max(x) AS hi FROM v), "
    "b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 20.0)) + 1, 20) END::INT AS bin, "
    "count(*) AS n FROM v, r GROUP BY 1), "
    "g AS (SELECT range::INT AS bin FROM range(1, 21)) "
    "SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS lower, lo + g.bin * ((hi - lo) / 20.0) AS upper, "
    "coalesce(b.n, 0)::BIGINT AS n FROM g CROSS JOIN r LEFT JOIN b ON g.bin = b.bin")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of every numeric loan column (all rows)."""
    loans = _loans(spark, data_dir)
    return profile.numeric_describe(loans, numeric_columns(loans, exclude=("id",)))


NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM loans" for c in CORRELATION_COLUMNS)


def univariate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, extremes and median of int_rate and annual_inc per cleaned home-ownership group."""
    loans = _loans(spark, data_dir).withColumn("home_ownership", clean_level("home_ownership"))
    return profile.univariate(loans, ["int_rate", "annual_inc"], "home_ownership")


UNIVARIATE_BY_GROUP_SQL = (
    "WITH l AS (SELECT upper(trim(home_ownership)) AS home_ownership, 'int_rate' AS variable, int_rate AS x FROM loans "
    "UNION ALL SELECT upper(trim(home_ownership)), 'annual_inc', annual_inc FROM loans), "
    "m AS (SELECT home_ownership, variable, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, "
    "stddev_samp(x) AS sd, min(x) AS min, median(x) AS median, max(x) AS max FROM l GROUP BY 1, 2), "
    "z AS (SELECT l.home_ownership, l.variable, sum(power((x - mean) / sd, 3)) AS s3, sum(power((x - mean) / sd, 4)) AS s4 "
    "FROM l JOIN m USING (home_ownership, variable) WHERE x IS NOT NULL AND sd > 0 GROUP BY 1, 2) "
    "SELECT m.home_ownership, m.variable, n, n_missing, mean, sd, "
    "CASE WHEN n >= 3 AND sd > 0 THEN n / ((n - 1) * (n - 2)) * s3 END AS skewness, "
    "CASE WHEN n >= 4 AND sd > 0 THEN n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * s4 - 3 * (n - 1) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis, "
    "min, median, max FROM m LEFT JOIN z USING (home_ownership, variable)")


def column_profile_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(_loans(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, kind, missing and level counts, measurement level and role of each loan column."""
    return profile.schema_report(_loans(spark, data_dir), rejects=("id",), target="bad_loan")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric loan columns over all rows."""
    return profile.pairwise_correlations(_loans(spark, data_dir), CORRELATION_COLUMNS).drop("ord")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM loans"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])


def state_totals_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state loan totals, kept only for states carrying more than 2% of all lent money."""
    cur = current_loans(spark, data_dir)
    per = cur.groupBy("addr_state").agg(F.count(F.lit(1)).alias("n_loans"), F.sum("loan_amnt").alias("total_amnt"),
                                        F.avg("int_rate").alias("mean_rate"))
    per = profile.with_grand_total(per, "total_amnt", "_all")
    return per.select("addr_state", "n_loans", "total_amnt", "mean_rate",
                      (F.col("total_amnt") / F.col("_all")).alias("share")).filter(F.col("share") > 0.02)


STATE_TOTALS_HAVING_SQL = _with_current(
    "SELECT * FROM (SELECT addr_state, count(*) AS n_loans, sum(loan_amnt) AS total_amnt, avg(int_rate) AS mean_rate, "
    "sum(loan_amnt) / sum(sum(loan_amnt)) OVER () AS share FROM current_loans GROUP BY addr_state) WHERE share > 0.02")


def state_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent purpose and cleaned home ownership per state (ties to the smallest value)."""
    cur = current_loans(spark, data_dir).withColumn("home_ownership", clean_level("home_ownership"))
    modes = profile.column_modes(cur, ["purpose", "home_ownership"], by=["addr_state"])
    return modes.groupBy("addr_state").agg(
        F.max(F.when(F.col("column") == "purpose", F.col("mode"))).alias("purpose_mode"),
        F.max(F.when(F.col("column") == "purpose", F.col("n"))).alias("purpose_n"),
        F.max(F.when(F.col("column") == "home_ownership", F.col("mode"))).alias("home_mode"),
        F.max(F.when(F.col("column") == "home_ownership", F.col("n"))).alias("home_n"))


STATE_MODES_SQL = _with_current(
    "SELECT p.addr_state, p.v AS purpose_mode, p.n AS purpose_n, h.v AS home_mode, h.n AS home_n FROM "
    "(SELECT addr_state, purpose AS v, count(*) AS n FROM current_loans WHERE purpose IS NOT NULL GROUP BY 1, 2 "
    " QUALIFY row_number() OVER (PARTITION BY addr_state ORDER BY count(*) DESC, purpose) = 1) p "
    "FULL JOIN (SELECT addr_state, upper(trim(home_ownership)) AS v, count(*) AS n FROM current_loans "
    " WHERE home_ownership IS NOT NULL GROUP BY 1, 2 "
    " QUALIFY row_number() OVER (PARTITION BY addr_state ORDER BY count(*) DESC, upper(trim(home_ownership))) = 1) h "
    "USING (addr_state)")


def summary_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state summary turned sideways: one row per measure, a state -> value map."""
    cur = current_loans(spark, data_dir)
    summary = cur.groupBy("addr_state").agg(F.count(F.lit(1)).alias("n_loans"), F.avg("int_rate").alias("mean_rate"),
                                            F.avg("loan_amnt").alias("mean_amnt"))
    return wrangle.transpose_to_map(summary, "addr_state", ["n_loans", "mean_rate", "mean_amnt"])


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round int_rate to 1 decimal, dti to 0 and annual_inc to thousands, ties to even."""
    cur = current_loans(spark, data_dir)
    return cur.select("id", F.bround("int_rate", 1).alias("int_rate_r"), F.bround("dti", 0).alias("dti_r"),
                      F.bround("annual_inc", -3).alias("annual_inc_r"))


ROUND_HALF_EVEN_SQL = _with_current(
    "SELECT id, round_even(int_rate::VARCHAR::DECIMAL(38, 10), 1)::DOUBLE AS int_rate_r, "
    "round_even(dti::VARCHAR::DECIMAL(38, 10), 0)::DOUBLE AS dti_r, "
    "round_even(annual_inc::VARCHAR::DECIMAL(38, 10), -3)::DOUBLE AS annual_inc_r FROM current_loans")


def emp_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned job title with its word count and first and last words."""
    cur = current_loans(spark, data_dir).select("id", clean_free_text("emp_title").alias("clean"))
    w = words(F.col("clean"))
    n = F.coalesce(F.size(w), F.lit(0))
    return cur.select("id", "clean", n.cast("int").alias("n_words"),
                      F.when(n > 0, F.element_at(w, 1)).alias("first_word"),
                      F.when(n > 0, F.element_at(w, -1)).alias("last_word"))


EMP_TITLE_TOKENS_SQL = _with_current(
    "SELECT id, clean, coalesce(len(ws), 0)::INT AS n_words, "
    "CASE WHEN len(ws) > 0 THEN ws[1] END AS first_word, CASE WHEN len(ws) > 0 THEN ws[-1] END AS last_word FROM "
    "(SELECT id, clean, list_filter(string_split(clean, ' '), lambda w: w <> '') AS ws FROM "
    "(SELECT id, lower(regexp_replace(trim(regexp_replace(emp_title, '[^\\pL\\pN ]+', ' ', 'g')), ' +', ' ', 'g')) AS clean "
    "FROM current_loans))")


# ---------------------------------------------------------------- wrangling

def loan_update_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set rate 20 and term 36 on long, high-rate loans (judged on old values), then insert two literal rows."""
    cur = current_loans(spark, data_dir).select("id", "int_rate", "term_length")
    hit = (F.col("term_length") == 60) & (F.col("int_rate") > 20)
    upd = wrangle.update_where(cur, hit, {"int_rate": F.lit(20.0), "term_length": F.lit(36.0)}, flag="updated")
    return wrangle.insert_rows(upd, [(-1, 7.5, 36.0, False), (-2, None, None, False)])


LOAN_UPDATE_INSERT_SQL = _with_current(
    "SELECT id, CASE WHEN term_length = 60 AND int_rate > 20 THEN 20.0 ELSE int_rate END AS int_rate, "
    "CASE WHEN term_length = 60 AND int_rate > 20 THEN 36.0 ELSE term_length END AS term_length, "
    "coalesce(term_length = 60 AND int_rate > 20, false) AS updated FROM current_loans "
    "UNION ALL SELECT -1, 7.5, 36.0, false UNION ALL SELECT -2, NULL, NULL, false")


def loan_rate_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 100..199 of current loans by rate descending (nulls last), ties by id."""
    cur = current_loans(spark, data_dir).select("id", "int_rate", "loan_amnt")
    out = wrangle.slice_rows(cur, 100, 200, [("int_rate", False), ("id", True)])
    return out.select("position", "id", "int_rate", "loan_amnt")


LOAN_RATE_SLICE_SQL = _with_current(
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY int_rate DESC NULLS LAST, id) - 1 AS position, id, int_rate, loan_amnt "
    "FROM current_loans) WHERE position >= 100 AND position < 200")


def top_loans_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred largest current loans by amount with every loan tied at the cut."""
    cur = current_loans(spark, data_dir).select("id", "loan_amnt", "int_rate", "addr_state")
    return wrangle.top_n_with_ties(cur, "loan_amnt", 100).select("id", "loan_amnt", "int_rate", "addr_state", "rank")


TOP_LOANS_WITH_TIES_SQL = _with_current(
    "SELECT id, loan_amnt, int_rate, addr_state, rank FROM (SELECT *, rank() OVER (ORDER BY loan_amnt DESC) AS rank FROM current_loans "
    "WHERE loan_amnt IS NOT NULL) WHERE loan_amnt >= (SELECT min(loan_amnt) FROM (SELECT loan_amnt FROM current_loans "
    "WHERE loan_amnt IS NOT NULL ORDER BY loan_amnt DESC LIMIT 100))")


def loan_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that changed between the first and the latest version of each revised loan."""
    loans = _loans(spark, data_dir).dropDuplicates(["id", "updated_ts"])
    compare = [c for c in loans.columns if c not in ("id", "updated_ts", "loaded_ts")]
    return wrangle.version_diff(loans, "id", "updated_ts", compare)


def level_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean home ownership, map ANY and NONE to OTHER, and count rows per stored value."""
    counts = _loans(spark, data_dir).groupBy(F.col("home_ownership").alias("original")).agg(F.count(F.lit(1)).alias("n"))
    cleaned = clean_level("original")
    recoded = F.when(cleaned.isin("ANY", "NONE"), F.lit("OTHER")).otherwise(cleaned)
    return counts.select("original", recoded.alias("recoded"), "n",
                         F.coalesce(recoded != F.col("original"), F.lit(False)).alias("changed"))


LEVEL_RECODE_SQL = (
    "SELECT original, recoded, n, coalesce(recoded <> original, false) AS changed FROM "
    "(SELECT home_ownership AS original, CASE WHEN upper(trim(home_ownership)) IN ('ANY', 'NONE') THEN 'OTHER' "
    "ELSE upper(trim(home_ownership)) END AS recoded, count(*) AS n FROM loans GROUP BY 1, 2)")


def rare_level_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool purpose and state levels under 0.5% of current loans into '_OTHER_'."""
    cur = current_loans(spark, data_dir).select("id", "purpose", "addr_state")
    return prep.group_rare_levels(cur, ["purpose", "addr_state"], cutoff=0.005)


RARE_LEVEL_GROUP_SQL = _with_current(
    "SELECT id, CASE WHEN count(*) OVER (PARTITION BY purpose) < 0.005 * count(*) OVER () THEN '_OTHER_' ELSE purpose END AS purpose, "
    "CASE WHEN count(*) OVER (PARTITION BY addr_state) < 0.005 * count(*) OVER () THEN '_OTHER_' ELSE addr_state END AS addr_state "
    "FROM current_loans")


# ---------------------------------------------------------------- encoders

def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered level indexes of purpose and cleaned home ownership."""
    cur = current_loans(spark, data_dir).select("id", "purpose", clean_level("home_ownership").alias("home_ownership"))
    out = prep.label_encode(cur, ["purpose", "home_ownership"])
    return out.select("id", "purpose_encoded", "home_ownership_encoded")


LABEL_ENCODE_SQL = _with_current(
    "SELECT id, coalesce(p.idx, (SELECT count(DISTINCT purpose) FROM current_loans))::DOUBLE AS purpose_encoded, "
    "coalesce(h.idx, (SELECT count(DISTINCT upper(trim(home_ownership))) FROM current_loans))::DOUBLE AS home_ownership_encoded "
    "FROM current_loans c "
    "LEFT JOIN (SELECT purpose, row_number() OVER (ORDER BY count(*) DESC, purpose) - 1 AS idx FROM current_loans "
    " WHERE purpose IS NOT NULL GROUP BY purpose) p USING (purpose) "
    "LEFT JOIN (SELECT upper(trim(home_ownership)) AS ho, row_number() OVER (ORDER BY count(*) DESC, upper(trim(home_ownership))) - 1 AS idx "
    " FROM current_loans WHERE home_ownership IS NOT NULL GROUP BY 1) h ON h.ho = upper(trim(c.home_ownership))")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned home ownership as a sorted level list and a 0/1 indicator array."""
    cur = current_loans(spark, data_dir).select("id", clean_level("home_ownership").alias("h"))
    levels = prep.sorted_levels(cur, "h")
    return cur.select("id", F.array(*[F.lit(v) for v in levels]).alias("levels"),
                      prep.one_hot_array(F.col("h"), levels).alias("indicators"))


def deviation_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect coding of cleaned home ownership, the last sorted level as reference."""
    cur = current_loans(spark, data_dir).select("id", clean_level("home_ownership").alias("h"))
    levels = prep.sorted_levels(cur, "h")
    return cur.select("id", prep.deviation_codes(F.col("h"), levels).alias("codes"))


def target_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace purpose by the default rate of its level (null is its own level)."""
    cur = current_loans(spark, data_dir).select("id", "purpose", "bad_loan")
    return prep.target_encode(cur, "purpose", "bad_loan", "purpose_rate").select("id", "purpose", "purpose_rate")


TARGET_RATE_ENCODE_SQL = _with_current(
    "SELECT id, purpose, avg(bad_loan) OVER (PARTITION BY purpose) AS purpose_rate FROM current_loans")


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence and information value of each purpose level."""
    cur = current_loans(spark, data_dir)
    return prep.weight_of_evidence(cur, "purpose", "bad_loan")


WOE_ENCODE_SQL = _with_current(
    "SELECT purpose, g AS n_good, b AS n_bad, CASE WHEN g > 0 AND b > 0 THEN ln((g / gg) / (b / bb)) END AS woe, "
    "(g / gg - b / bb) * CASE WHEN g > 0 AND b > 0 THEN ln((g / gg) / (b / bb)) END AS iv FROM "
    "(SELECT purpose, count(*) FILTER (WHERE bad_loan = 0) AS g, count(*) FILTER (WHERE bad_loan = 1) AS b, "
    "sum(count(*) FILTER (WHERE bad_loan = 0)) OVER () AS gg, sum(count(*) FILTER (WHERE bad_loan = 1)) OVER () AS bb "
    "FROM current_loans GROUP BY purpose)")


# ---------------------------------------------------------------- imputers, clamps, scalers, bins

def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", *LOAN_NUMERICS)
    return prep.impute_mean(cur, LOAN_NUMERICS)


IMPUTE_MEAN_SQL = _with_current(
    "SELECT id, " + ", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in LOAN_NUMERICS) + " FROM current_loans")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", *LOAN_NUMERICS)
    return prep.impute_median(cur, LOAN_NUMERICS, count_col="n_filled").select("id", *LOAN_NUMERICS, F.col("n_filled").cast("int"))


IMPUTE_MEDIAN_SQL = _with_current(
    "SELECT id, " + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM current_loans)) AS {c}" for c in LOAN_NUMERICS)
    + ", (" + " + ".join(f"({c} IS NULL)::INT" for c in LOAN_NUMERICS) + ")::INT AS n_filled FROM current_loans")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "verification_status", "emp_title")
    return prep.impute_mode(cur, ["verification_status", "emp_title"])


IMPUTE_MODE_SQL = _with_current(
    "SELECT id, coalesce(verification_status, (SELECT verification_status FROM current_loans WHERE verification_status IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS verification_status, "
    "coalesce(emp_title, (SELECT emp_title FROM current_loans WHERE emp_title IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) "
    "AS emp_title FROM current_loans")


def winsorize_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "annual_inc", "revol_util")
    return prep.winsorize_percentile(cur, ["annual_inc", "revol_util"], limit=0.05)


def _nearest_rank_sql(c: str, p: str) -> str:
    return (f"(SELECT {c} FROM (SELECT {c}, row_number() OVER (ORDER BY {c}) AS r, count(*) OVER () AS n FROM current_loans "
            f"WHERE {c} IS NOT NULL) WHERE r = ceil(n * {p}))")


WINSORIZE_PERCENTILE_SQL = _with_current(
    "SELECT id, " + ", ".join(
        f"CASE WHEN {c} < {_nearest_rank_sql(c, '0.05')} THEN {_nearest_rank_sql(c, '0.05')} "
        f"WHEN {c} > {_nearest_rank_sql(c, '0.95')} THEN {_nearest_rank_sql(c, '0.95')} ELSE {c} END AS {c}"
        for c in ("annual_inc", "revol_util")) + " FROM current_loans")


def winsorize_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["annual_inc", "revol_util", "dti"]
    cur = current_loans(spark, data_dir).select("id", *cols)
    return prep.winsorize_stddev(cur, cols, k=3.0)


WINSORIZE_STDDEV_SQL = _with_current(
    "SELECT id, " + ", ".join(
        f"CASE WHEN {c} < avg({c}) OVER () - 3 * stddev_pop({c}) OVER () THEN avg({c}) OVER () - 3 * stddev_pop({c}) OVER () "
        f"WHEN {c} > avg({c}) OVER () + 3 * stddev_pop({c}) OVER () THEN avg({c}) OVER () + 3 * stddev_pop({c}) OVER () "
        f"ELSE {c} END AS {c}" for c in ("annual_inc", "revol_util", "dti")) + " FROM current_loans")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["loan_amnt", "int_rate", "annual_inc", "dti"]
    cur = current_loans(spark, data_dir).select("id", *cols)
    return prep.standardize(cur, cols).select("id", *[f"{c}_std" for c in cols])


STANDARDIZE_SQL = _with_current(
    "SELECT id, " + ", ".join(
        f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}_std"
        for c in ("loan_amnt", "int_rate", "annual_inc", "dti")) + " FROM current_loans")


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "int_rate")
    return prep.bin_equal_width(cur, "int_rate", bins=5)


BIN_EQUAL_WIDTH_SQL = _with_current(
    "SELECT id, int_rate, CASE WHEN int_rate IS NOT NULL THEN k END::INT AS bin, "
    "CASE WHEN int_rate IS NOT NULL THEN e[k] END AS lower, CASE WHEN int_rate IS NOT NULL THEN e[k + 1] END AS upper FROM "
    "(SELECT id, int_rate, e, CASE WHEN len(e) = 2 THEN 1 ELSE 1 + (int_rate > e[2])::INT + (int_rate > e[3])::INT "
    "+ (int_rate > e[4])::INT + (int_rate > e[5])::INT END AS k FROM current_loans, "
    "(SELECT CASE WHEN hi = lo THEN [lo - 0.001, lo] ELSE [lo - 0.001 * (hi - lo), lo + 1 * (hi - lo) / 5, lo + 2 * (hi - lo) / 5, "
    "lo + 3 * (hi - lo) / 5, lo + 4 * (hi - lo) / 5, lo + 5 * (hi - lo) / 5] END AS e FROM "
    "(SELECT min(int_rate) AS lo, max(int_rate) AS hi FROM current_loans)))")


def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "annual_inc")
    return prep.bin_quantile(cur, ["annual_inc"], bins=4, suffix="_bin").select(
        "id", "annual_inc", F.col("annual_inc_bin").alias("bin"))


BIN_QUANTILE_SQL = _with_current(
    "SELECT id, annual_inc, (CASE WHEN annual_inc IS NULL THEN 0 WHEN annual_inc <= q[1] THEN 1 WHEN annual_inc <= q[2] THEN 2 "
    "WHEN annual_inc <= q[3] THEN 3 ELSE 4 END)::INT AS bin FROM current_loans, "
    "(SELECT quantile_cont(annual_inc, [0.25, 0.5, 0.75]) AS q FROM current_loans)")


# ---------------------------------------------------------------- sampling and weights

def keyed_random_split(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id")
    return cur.select("id", keyed_split(F.col("id"), seed, {"train": 0.7, "valid": 0.3}).alias("split"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "bad_loan")
    return sampling.stratified_split(cur, "id", "bad_loan", {"train": 0.4, "valid": 0.3, "test": 0.3}, seed=seed) \
        .select("id", "bad_loan", "split")


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "bad_loan")
    return sampling.oversample_minority(cur, "id", "bad_loan", seed=seed)


def undersample_majority(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "bad_loan")
    return sampling.undersample_majority(cur, "id", "bad_loan", seed=seed)


def inverse_prior_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "bad_loan")
    return sampling.inverse_prior_weights(cur, "bad_loan").select("id", "bad_loan", "weight")


INVERSE_PRIOR_WEIGHTS_SQL = _with_current(
    "SELECT id, bad_loan, count(*) OVER () / count(*) OVER (PARTITION BY bad_loan) AS weight FROM current_loans")


# ---------------------------------------------------------------- assessment of fixed scores

def _home_group() -> F.Column:
    return F.coalesce(clean_level("home_ownership"), F.lit("MISSING"))


def roc_auc(spark: SparkSession, data_dir: str, curve_path: str | None = None) -> DataFrame:
    """AUC of int_rate as a default score overall ('ALL') and per cleaned home-ownership group.
    The ROC points per group are written to `curve_path` (default: a fresh scratch folder)."""
    cur = current_loans(spark, data_dir).select("bad_loan", "int_rate", _home_group().alias("grp"))
    both = cur.unionByName(cur.withColumn("grp", F.lit("ALL")))
    assess.roc_curve(both, "bad_loan", "int_rate", ["grp"]).write.mode("overwrite").parquet(curve_path or scratch_path(spark, "roc-curve"))
    return assess.auc_by_group(both, "bad_loan", "int_rate", ["grp"])


def _auc_sql(source: str, group: str, score: str) -> str:
    return (f"SELECT {group} AS grp, count(*) AS n, count(*) FILTER (WHERE bad_loan = 1) AS n_pos, "
            f"CASE WHEN count(*) FILTER (WHERE bad_loan = 1) > 0 AND count(*) FILTER (WHERE bad_loan <> 1) > 0 THEN "
            f"(sum(rk) FILTER (WHERE bad_loan = 1) - count(*) FILTER (WHERE bad_loan = 1) * (count(*) FILTER (WHERE bad_loan = 1) + 1) / 2.0) "
            f"/ (count(*) FILTER (WHERE bad_loan = 1) * count(*) FILTER (WHERE bad_loan <> 1)) END AS auc FROM "
            f"(SELECT *, rank() OVER (PARTITION BY {group} ORDER BY {score}) + (count(*) OVER (PARTITION BY {group}, {score}) - 1) / 2.0 AS rk "
            f"FROM {source}) GROUP BY {group}")


ROC_AUC_SQL = _with_current(
    "SELECT * FROM (" + _auc_sql("(SELECT bad_loan, int_rate, coalesce(upper(trim(home_ownership)), 'MISSING') AS g FROM current_loans "
                                 "WHERE int_rate IS NOT NULL)", "g", "int_rate")
    + ") UNION ALL SELECT * FROM (" + _auc_sql("(SELECT bad_loan, int_rate, 'ALL' AS g FROM current_loans WHERE int_rate IS NOT NULL)",
                                               "g", "int_rate") + ")")


def _scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir)
    return cur.withColumn("p", default_probability(F.col("int_rate"), F.col("dti")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return assess.classification_metrics(_scored_loans(spark, data_dir), "bad_loan", "p", [0.3, 0.5])


_P_SQL = "1 / (1 + exp(-(-3 + 0.1 * int_rate + 0.02 * dti)))"
CLASSIFICATION_METRICS_SQL = _with_current(
    f"SELECT c AS cutoff, count(*) FILTER (WHERE p >= c AND bad_loan = 1) AS tp, count(*) FILTER (WHERE p >= c AND bad_loan <> 1) AS fp, "
    f"count(*) FILTER (WHERE p < c AND bad_loan <> 1) AS tn, count(*) FILTER (WHERE p < c AND bad_loan = 1) AS fn, "
    f"(count(*) FILTER (WHERE p >= c AND bad_loan = 1) + count(*) FILTER (WHERE p < c AND bad_loan <> 1)) / count(*) AS accuracy, "
    f"1 - (count(*) FILTER (WHERE p >= c AND bad_loan = 1) + count(*) FILTER (WHERE p < c AND bad_loan <> 1)) / count(*) AS misclassification, "
    f"avg(-(bad_loan * ln(p) + (1 - bad_loan) * ln(1 - p))) AS log_loss "
    f"FROM (SELECT bad_loan, {_P_SQL} AS p FROM current_loans WHERE dti IS NOT NULL AND int_rate IS NOT NULL), "
    f"(SELECT unnest([0.3, 0.5]) AS c) GROUP BY c")


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).select("id", "int_rate", "bad_loan")
    return assess.lift_table(cur, "bad_loan", "int_rate", "id", bins=20)


LIFT_TABLE_SQL = _with_current(
    "SELECT bin, n_rows, n_events, n_events / n_rows AS event_rate, "
    "(n_events / n_rows) / (sum(n_events) OVER () / sum(n_rows) OVER ()) AS lift, "
    "sum(n_events) OVER (ORDER BY bin)::BIGINT AS cum_events, sum(n_events) OVER (ORDER BY bin) / sum(n_events) OVER () AS cum_gain, "
    "(sum(n_events) OVER (ORDER BY bin) / sum(n_rows) OVER (ORDER BY bin)) / (sum(n_events) OVER () / sum(n_rows) OVER ()) AS cum_lift, "
    "min_score, max_score FROM (SELECT bin, count(*) AS n_rows, count(*) FILTER (WHERE bad_loan = 1) AS n_events, "
    "min(int_rate) AS min_score, max(int_rate) AS max_score FROM "
    "(SELECT (floor(20 * (row_number() OVER (ORDER BY int_rate DESC, id) - 1) / count(*) OVER ()) + 1)::INT AS bin, "
    "int_rate, bad_loan FROM current_loans WHERE int_rate IS NOT NULL) GROUP BY bin)")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of int_rate, dti and revol_util on train and valid rows; champion by valid AUC."""
    cur = current_loans(spark, data_dir)
    split = F.when(F.pmod(F.col("id"), F.lit(10)).isin(0, 1, 2), F.lit("valid")).otherwise(F.lit("train"))
    items = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("score"))
                      for m in ("int_rate", "dti", "revol_util")])
    long = cur.select("bad_loan", split.alias("split"), F.explode(items).alias("_m")).select("bad_loan", "split", "_m.*")
    aucs = assess.auc_by_group(long, "bad_loan", "score", ["model", "split"]).drop("n_pos")
    best = (aucs.filter(F.col("split") == "valid").filter(F.col("auc").isNotNull())
                .orderBy(F.col("auc").desc(), F.col("model").asc()).limit(1).select(F.col("model").alias("_champ")))
    out = aucs.join(F.broadcast(best), F.lit(True), "left")  # at most one champion row
    return out.select("model", "split", "n", "auc", (F.col("model") == F.col("_champ")).alias("champion"))


def disparate_impact(spark: SparkSession, data_dir: str, reference: str = "MORTGAGE") -> DataFrame:
    """Decline, approval-ratio and error rates of the fixed rule p >= 0.3 per home-ownership group."""
    d = _scored_loans(spark, data_dir).filter(F.col("p").isNotNull()).select(
        clean_level("home_ownership").alias("grp"), "bad_loan", (F.col("p") >= 0.3).alias("dec"))
    per = d.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("dec").cast("double")).alias("decline_rate"),
        F.try_divide(F.count_if(F.col("dec") & (F.col("bad_loan") == 0)).cast("double"),
                     F.count_if(F.col("bad_loan") == 0)).alias("fpr"),
        F.try_divide(F.count_if(~F.col("dec") & (F.col("bad_loan") == 1)).cast("double"),
                     F.count_if(F.col("bad_loan") == 1)).alias("fnr"))
    ref = per.filter(F.col("grp") == reference).select(F.col("decline_rate").alias("_rd"), F.col("fpr").alias("_rf"))
    out = per.join(F.broadcast(ref), F.lit(True), "left")  # one reference row
    appr = F.when((F.lit(1.0) - F.col("_rd")) != 0, (F.lit(1.0) - F.col("decline_rate")) / (F.lit(1.0) - F.col("_rd")))
    fratio = F.when(F.col("_rf") != 0, F.col("fpr") / F.col("_rf"))
    return out.select("grp", "n", "decline_rate", appr.alias("approval_ratio"), "fpr", fratio.alias("fpr_ratio"), "fnr")


DISPARATE_IMPACT_SQL = (
    f"WITH current_loans AS ({CURRENT_LOANS_SQL}), "
    "g AS (SELECT upper(trim(home_ownership)) AS grp, count(*) AS n, avg((p >= 0.3)::DOUBLE) AS decline_rate, "
    "count(*) FILTER (WHERE p >= 0.3 AND bad_loan = 0) / nullif(count(*) FILTER (WHERE bad_loan = 0), 0) AS fpr, "
    "count(*) FILTER (WHERE p < 0.3 AND bad_loan = 1) / nullif(count(*) FILTER (WHERE bad_loan = 1), 0) AS fnr "
    f"FROM (SELECT *, {_P_SQL} AS p FROM current_loans WHERE dti IS NOT NULL AND int_rate IS NOT NULL) GROUP BY 1) "
    "SELECT g.grp, g.n, g.decline_rate, CASE WHEN 1 - r.decline_rate <> 0 THEN (1 - g.decline_rate) / (1 - r.decline_rate) END AS approval_ratio, "
    "g.fpr, CASE WHEN r.fpr <> 0 THEN g.fpr / r.fpr END AS fpr_ratio, g.fnr FROM g LEFT JOIN (SELECT * FROM g WHERE grp = 'MORTGAGE') r ON true")


# ---------------------------------------------------------------- feature selection

def chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_loans(spark, data_dir).withColumn("home_ownership", clean_level("home_ownership"))
    return select.chi_square_tests(cur, ["home_ownership", "purpose", "verification_status", "addr_state"], "bad_loan")


def gini_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    nums = ["int_rate", "dti", "annual_inc", "revol_util"]
    cur = current_loans(spark, data_dir).withColumn("home_ownership", clean_level("home_ownership"))
    binned = prep.bin_quantile(cur, nums, bins=4, suffix="")
    return select.gini_scores(binned, nums + ["purpose", "home_ownership"], "bad_loan", cutoff=5.0)


def segment_profile(spark: SparkSession, data_dir: str, min_worth: float = 0.01, top: int = 10) -> DataFrame:
    """Which inputs best separate the 60-month segment, by share of Gini impurity removed."""
    nums = ["int_rate", "loan_amnt", "annual_inc", "dti", "revol_util", "emp_length"]
    cats = ["purpose", "home_ownership", "verification_status", "addr_state"]
    cur = current_loans(spark, data_dir).withColumn("home_ownership", clean_level("home_ownership")) \
        .withColumn("_seg", F.coalesce((F.col("term_length") == 60).cast("int"), F.lit(0)))
    binned = prep.bin_quantile(cur, nums, bins=8, suffix="")
    worth = select.split_worth(binned, nums + cats, "_seg").filter(F.col("worth") >= min_worth)
    ranked = worth.orderBy(F.col("worth").desc(), F.col("column").asc()).limit(top)
    ranked = running_totals(ranked.withColumn("_nw", -F.col("worth")), [("_nw", True), ("column", True)],
                            position="_r", n_ranges=1)
    return ranked.select((F.col("_r") + 1).cast("int").alias("rank"), "column", "worth", "segment_share")


# ---------------------------------------------------------------- joins with payments

def loan_payment_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of current loans and per-loan payment totals, clashing names kept apart."""
    left = current_loans(spark, data_dir).select("id", F.col("loaded_ts").alias("loaded_ts_loan"))
    pays = read_table(spark, data_dir, "loan_payments")
    right = pays.groupBy(F.col("loan_id").alias("id")).agg(
        F.count_distinct("payment_id").alias("n_payments"), F.max("loaded_ts").alias("loaded_ts_pay"))
    j = left.withColumn("_l", F.lit(True)).join(right.withColumn("_r", F.lit(True)), "id", "full")
    kind = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    return j.select("id", kind.alias("kind"), "loaded_ts_loan", "loaded_ts_pay", "n_payments")


LOAN_PAYMENT_JOINS_SQL = _with_current(
    "SELECT coalesce(l.id, r.id) AS id, CASE WHEN l.id IS NOT NULL AND r.id IS NOT NULL THEN 'both' WHEN l.id IS NOT NULL THEN 'left_only' "
    "ELSE 'right_only' END AS kind, l.loaded_ts AS loaded_ts_loan, r.loaded_ts_pay, r.n_payments FROM current_loans l FULL JOIN "
    "(SELECT loan_id AS id, count(DISTINCT payment_id) AS n_payments, max(loaded_ts) AS loaded_ts_pay FROM loan_payments GROUP BY 1) r "
    "ON l.id = r.id")


def loan_payment_match_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential match-merge of current loans and their payments by id."""
    left = current_loans(spark, data_dir).select("id", "loan_amnt", "addr_state")
    right = read_table(spark, data_dir, "loan_payments").dropDuplicates(["payment_id"]) \
        .select(F.col("loan_id").alias("id"), "payment_id", "amount", "paid_ts")
    merged = wrangle.match_merge(left, right, "id", [("id", True)], [("paid_ts", True), ("payment_id", True)])
    return merged.select("id", "loan_amnt", "addr_state", "payment_id", "amount", "in_left", "in_right")


def payment_gaps_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous payment of the same loan and the days since it, in paid_ts order."""
    pays = read_table(spark, data_dir, "loan_payments").dropDuplicates(["payment_id"]) \
        .select("payment_id", "loan_id", "paid_ts")
    w = Window.partitionBy("loan_id").orderBy("paid_ts", "payment_id")
    prev_id = F.lag("payment_id").over(w)
    prev_ts = F.lag("paid_ts").over(w)
    out = pays.select("payment_id", "loan_id", "paid_ts", prev_id.alias("prev_payment_id"), prev_ts.alias("prev_paid_ts"))
    gap = (F.unix_micros(F.col("paid_ts")) - F.unix_micros(F.col("prev_paid_ts"))) / F.lit(86400.0 * 1e6)
    return out.withColumn("gap_days", gap)


PAYMENT_GAPS_LAG_SQL = (
    "SELECT payment_id, loan_id, paid_ts, lag(payment_id) OVER w AS prev_payment_id, lag(paid_ts) OVER w AS prev_paid_ts, "
    "(epoch_us(paid_ts) - epoch_us(lag(paid_ts) OVER w)) / 86400e6 AS gap_days FROM "
    "(SELECT DISTINCT ON (payment_id) * FROM loan_payments) WINDOW w AS (PARTITION BY loan_id ORDER BY paid_ts, payment_id)")

"""Jobs over bank accounts and the services they take up, visit by visit.

Service names compare trimmed and lower-cased. Baskets (an account's set of
services) are bounded by the product range, so per-account arrays stay small;
first/last rows and per-account counts are partial aggregates, never windows
over whole accounts.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_item
from quarry.operators import baskets
from quarry.operators.ordering import with_position
from quarry.session import scratch_path
from quarry.sources.tables import read_table

# The product range of the bank, in the column order of the account matrix.
SERVICES = ["checking", "savings", "debit_card", "credit_card", "term_deposit", "money_market", "retirement",
            "home_equity", "auto_loan", "mortgage", "personal_loan", "brokerage", "safe_box", "overdraft", "trust"]

ITEMSET_SUPPORT = 0.05
ITEMSET_MAX_SIZE = 4
RULE_CONFIDENCE = 0.1
RULES_KEPT = 200
SEQUENCE_SUPPORT = 0.02
SEQUENCE_MAX_LENGTH = 3

CLEAN_VISITS_SQL = ("SELECT account, lower(trim(service)) AS service, visit FROM (SELECT DISTINCT * FROM bank_visits) "
                    "WHERE visit IS NOT NULL")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_visits")


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats once, rows without a visit skipped, service cleaned."""
    return (visits(spark, data_dir).dropDuplicates().where(F.col("visit").isNotNull())
            .select("account", clean_item(F.col("service")).alias("service"), "visit"))


def account_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.baskets(visits(spark, data_dir), "account", "service")


# ---------------------------------------------------------------- item sets and rules

def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of 1-4 services held together by at least 5% of accounts."""
    return baskets.frequent_itemsets(account_baskets(spark, data_dir), ITEMSET_SUPPORT, ITEMSET_MAX_SIZE)


_BASKETS_SQL = "SELECT account, list_sort(list(DISTINCT lower(trim(service)))) AS items FROM bank_visits GROUP BY account"
_SETS_SQL = (
    "WITH b AS (" + _BASKETS_SQL + "), n AS (SELECT count(*) AS n FROM b), "
    "u AS (SELECT DISTINCT unnest(items) AS i FROM b), "
    "c AS (SELECT list_sort(list_value(i)) AS items FROM u "
    "      UNION ALL SELECT list_value(a.i, b.i) FROM u a JOIN u b ON a.i < b.i "
    "      UNION ALL SELECT list_value(a.i, b.i, c.i) FROM u a JOIN u b ON a.i < b.i JOIN u c ON b.i < c.i "
    "      UNION ALL SELECT list_value(a.i, b.i, c.i, d.i) FROM u a JOIN u b ON a.i < b.i JOIN u c ON b.i < c.i "
    "                JOIN u d ON c.i < d.i), "
    "f AS (SELECT c.items, len(c.items)::INT AS size, count(*) AS n_baskets FROM c JOIN b ON list_has_all(b.items, c.items) "
    "      GROUP BY c.items) "
    "SELECT items, size, n_baskets, n_baskets / n.n AS support FROM f, n WHERE n_baskets >= 0.05 * n.n")
FREQUENT_ITEMSETS_SQL = _SETS_SQL

_RULES_SQL = (
    "WITH s AS (" + _SETS_SQL + "), n AS (SELECT count(DISTINCT account) AS n FROM bank_visits), "
    "r AS (SELECT a.items AS antecedent, list_filter(s.items, lambda x: NOT list_contains(a.items, x)) AS consequent, "
    "      s.n_baskets AS n_ab, a.n_baskets AS n_a FROM s JOIN s a ON list_has_all(s.items, a.items) AND a.size < s.size), "
    "q AS (SELECT r.*, b.n_baskets AS n_b FROM r JOIN s b ON b.items = r.consequent) "
    "SELECT antecedent, consequent, n_ab / n.n AS support, n_ab / n_a AS confidence, "
    "(n_ab * n.n)::DOUBLE / (n_a * n_b)::DOUBLE AS lift, n_ab AS n_baskets FROM q, n WHERE n_ab >= 0.1 * n_a "
    "ORDER BY lift DESC, support DESC, array_to_string(antecedent, ','), array_to_string(consequent, ',') LIMIT 200")


def kept_rules(spark: SparkSession, data_dir: str, itemsets: DataFrame | None = None,
               n_baskets: int | None = None) -> DataFrame:
    """The 200 rules with highest lift among rules of confidence >= 0.1 over the frequent sets."""
    if itemsets is None:
        itemsets = frequent_itemsets(spark, data_dir)
    if n_baskets is None:
        n_baskets = visits(spark, data_dir).select("account").distinct().count()
    rules = baskets.association_rules(itemsets, n_baskets, RULE_CONFIDENCE)
    return baskets.top_rules(rules, RULES_KEPT)


def basket_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the kept rules whose antecedent and consequent it fully holds."""
    return baskets.rule_matches(account_baskets(spark, data_dir), "account", kept_rules(spark, data_dir), RULES_KEPT)


BASKET_RULE_MATCHES_SQL = (
    "WITH b AS (" + _BASKETS_SQL + "), k AS (" + _RULES_SQL + ") "
    "SELECT b.account, k.antecedent, k.consequent, k.confidence, k.lift FROM b JOIN k "
    "ON list_has_all(b.items, list_concat(k.antecedent, k.consequent))")


def bank_basket_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mine frequent sets and rules, write the sets and each account's matching kept
    rules as tables under `out_dir` (a fresh folder under the checkpoint folder by
    default), and return the kept rules.

    The itemsets table is written first and read back, so rules and matches are
    derived from one materialised copy instead of re-running the miner.
    """
    out = (out_dir or scratch_path(spark, "bank-basket-rules")).rstrip("/")
    account_sets = account_baskets(spark, data_dir)
    baskets.frequent_itemsets(account_sets, ITEMSET_SUPPORT, ITEMSET_MAX_SIZE) \
        .write.mode("overwrite").parquet(f"{out}/frequent_itemsets")
    itemsets = spark.read.parquet(f"{out}/frequent_itemsets")
    n = account_sets.count()
    baskets.top_rules(baskets.association_rules(itemsets, n, RULE_CONFIDENCE), RULES_KEPT) \
        .write.mode("overwrite").parquet(f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    baskets.rule_matches(account_sets, "account", rules, RULES_KEPT).write.mode("overwrite").parquet(f"{out}/account_rules")
    return rules


BANK_BASKET_RULES_SQL = _RULES_SQL


# ---------------------------------------------------------------- sequences

def sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered patterns of up to three services taken at increasing visits by >= 2% of accounts."""
    seq = baskets.sequences(visits(spark, data_dir), "account", "service", "visit")
    return baskets.sequential_patterns(seq, SEQUENCE_SUPPORT, SEQUENCE_MAX_LENGTH)


SEQUENCE_PATTERNS_SQL = (
    f"WITH v AS ({CLEAN_VISITS_SQL}), n AS (SELECT count(DISTINCT account) AS n FROM v), "
    "p AS (SELECT DISTINCT account, [service] AS pattern FROM v "
    "      UNION SELECT DISTINCT a.account, [a.service, b.service] FROM v a JOIN v b ON a.account = b.account AND a.visit < b.visit "
    "      UNION SELECT DISTINCT a.account, [a.service, b.service, c.service] FROM v a "
    "            JOIN v b ON a.account = b.account AND a.visit < b.visit JOIN v c ON b.account = c.account AND b.visit < c.visit) "
    "SELECT pattern, len(pattern)::INT AS length, count(*) AS n_accounts, count(*) / any_value(n.n) AS support "
    "FROM p, n GROUP BY pattern HAVING count(*) >= 0.02 * any_value(n.n)")


# ---------------------------------------------------------------- first, last and counted rows

def visit_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last (visit, service) of each account; ties in visit by service."""
    v = clean_visits(spark, data_dir)
    ends = v.groupBy("account").agg(F.min(F.struct("visit", "service")).alias("first"),
                                    F.max(F.struct("visit", "service")).alias("last"))
    both = F.array(F.struct(F.lit("first").alias("which"), F.col("first").alias("r")),
                   F.struct(F.lit("last").alias("which"), F.col("last").alias("r")))
    return ends.select("account", F.explode(both).alias("_e")).select(
        "account", "_e.which", F.col("_e.r.service").alias("service"), F.col("_e.r.visit").alias("visit"))


VISIT_FIRST_LAST_SQL = (
    f"WITH v AS ({CLEAN_VISITS_SQL}) "
    "SELECT account, 'first' AS which, arg_min(service, (visit, service)) AS service, min(visit) AS visit FROM v GROUP BY account "
    "UNION ALL SELECT account, 'last', arg_max(service, (visit, service)), max(visit) FROM v GROUP BY account")


def visit_last_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last row (greatest visit, then service), its row count, and a
    1-based account number in account order."""
    v = clean_visits(spark, data_dir)
    last = v.groupBy("account").agg(F.max(F.struct("visit", "service")).alias("_l"), F.count(F.lit(1)).alias("n_rows"))
    numbered = with_position(last, [("account", True)], name="_pos")
    return numbered.select("account", (F.col("_pos") + 1).alias("account_no"), F.col("_l.service").alias("service"),
                           F.col("_l.visit").alias("visit"), "n_rows")


VISIT_LAST_COUNTER_SQL = (
    f"WITH v AS ({CLEAN_VISITS_SQL}), a AS (SELECT account, arg_max(service, (visit, service)) AS service, "
    "max(visit) AS visit, count(*) AS n_rows FROM v GROUP BY account) "
    "SELECT account, row_number() OVER (ORDER BY account) AS account_no, service, visit, n_rows FROM a")


# ---------------------------------------------------------------- account by service matrix

def account_service_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with a 0/1 column per service of the product range."""
    v = visits(spark, data_dir).select("account", clean_item(F.col("service")).alias("service"))
    wide = v.groupBy("account").pivot("service", SERVICES).agg(F.max(F.lit(1)))
    return wide.select("account", *[F.coalesce(F.col(s), F.lit(0)).cast("int").alias(s) for s in SERVICES])


ACCOUNT_SERVICE_MATRIX_SQL = (
    "SELECT account, " + ", ".join(
        f"max(CASE WHEN lower(trim(service)) = '{s}' THEN 1 ELSE 0 END)::INT AS {s}" for s in SERVICES)
    + " FROM bank_visits GROUP BY account")


def nmf_factors(spark: SparkSession, data_dir: str, rank: int = 3, seed: int = 5) -> DataFrame:
    """Non-negative factors of the account-by-service 0/1 matrix.

    Every cell of the matrix (zeros included) is a rating for Spark's
    alternating least squares with non-negativity, so the fit is a non-negative
    factorisation under squared loss. Returns each service's weight on each
    factor and the factor it loads on most (its service group).
    """
    m = account_service_matrix(spark, data_dir)
    # ALS wants int ids: number the accounts densely (distributed, no single-task sort).
    m = with_position(m, [("account", True)], name="_row")
    cells = m.select(F.col("_row").cast("int").alias("account"),
                     F.posexplode(F.array(*[F.col(s) for s in SERVICES])).alias("svc", "held"))
    als = ALS(rank=rank, maxIter=15, regParam=0.01, nonnegative=True, userCol="account", itemCol="svc",
              ratingCol="held", seed=seed, coldStartStrategy="drop")
    model = als.fit(cells.select("account", "svc", F.col("held").cast("float")))
    names = F.array(*[F.lit(s) for s in SERVICES])
    f = model.itemFactors.select(F.col("id").alias("svc"), "features")
    long = f.select(names[F.col("svc")].alias("service"), F.posexplode("features").alias("factor", "weight"))
    best = long.groupBy("service").agg(F.max_by("factor", "weight").alias("group"))
    return long.join(best, "service").select("service", (F.col("factor") + 1).alias("factor"), "weight",
                                             (F.col("group") + 1).alias("group"))

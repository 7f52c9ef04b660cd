"""Market-basket and sequence mining over (entity, item) rows.

Frequent item sets come from Spark ML's parallel FP-growth and sequential
patterns from its PrefixSpan; rules, supports and per-entity matches are plain
DataFrame joins and aggregates. Support thresholds are applied once more as an
exact decimal comparison, so a count sitting exactly on the threshold is kept
the same way on every engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_item

KEY_SEP = "\u001f"


def baskets(df: DataFrame, entity: str, item: str) -> DataFrame:
    """One row per entity with the sorted set of its cleaned items."""
    return df.groupBy(entity).agg(F.array_sort(F.collect_set(clean_item(F.col(item)))).alias("items"))


def _at_least(count: Column, share: float, total: Column) -> Column:
    return count.cast("decimal(38,0)") >= F.lit(Decimal(str(share))) * total.cast("decimal(38,0)")


def _loose(share: float) -> float:
    # The miners round share * n up; a slightly lower share never drops a set that
    # meets the exact threshold, which `_at_least` then applies.
    return max(share * (1 - 1e-9) - 1e-12, 0.0)


def frequent_itemsets(basket_df: DataFrame, min_support: float, max_size: int) -> DataFrame:
    """items (sorted), size, n_baskets and support of every set held by at least
    `min_support` of the baskets, up to `max_size` items."""
    n = basket_df.count()
    fp = FPGrowth(itemsCol="items", minSupport=_loose(min_support), minConfidence=1.0)
    sets = fp.fit(basket_df.select("items")).freqItemsets
    return (sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                        F.col("freq").cast("long").alias("n_baskets"))
            .where((F.col("size") <= max_size) & _at_least(F.col("n_baskets"), min_support, F.lit(n)))
            .withColumn("support", F.col("n_baskets") / F.lit(float(n))))


def _key(items: Column) -> Column:
    return F.array_join(items, KEY_SEP)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """All rules A -> B with A, B non-empty and disjoint and A u B frequent.

    Each frequent set of k >= 2 items yields its 2^k - 2 splits (k is bounded by
    the set-size limit); supports of both sides are looked up by joining the
    itemsets table on a key of the sorted items. lift = n(AB) N / (n(A) n(B)),
    which equals confidence / support(B) and is symmetric in A and B.
    """
    split = (itemsets.where(F.col("size") >= 2)
             .withColumn("_mask", F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size) - 2"))))
             .select(F.expr("filter(items, (x, i) -> shiftright(_mask, i) & 1 = 1)").alias("antecedent"),
                     F.expr("filter(items, (x, i) -> shiftright(_mask, i) & 1 = 0)").alias("consequent"),
                     F.col("n_baskets").alias("n_ab")))
    side = itemsets.select(_key(F.col("items")).alias("_k"), F.col("n_baskets"))
    rules = (split.join(side.withColumnRenamed("n_baskets", "n_a").withColumnRenamed("_k", "_ka"),
                        _key(F.col("antecedent")) == F.col("_ka"))
             .join(side.withColumnRenamed("n_baskets", "n_b").withColumnRenamed("_k", "_kb"),
                   _key(F.col("consequent")) == F.col("_kb")))
    conf = F.col("n_ab") / F.col("n_a")
    lift = (F.col("n_ab") * F.lit(n_baskets)).cast("double") / (F.col("n_a") * F.col("n_b")).cast("double")
    return (rules.select("antecedent", "consequent", (F.col("n_ab") / F.lit(float(n_baskets))).alias("support"),
                         conf.alias("confidence"), lift.alias("lift"), F.col("n_ab").alias("n_baskets"))
            .where(F.col("n_ab").cast("decimal(38,0)") >= F.lit(Decimal(str(min_confidence))) * F.col("n_a").cast("decimal(38,0)")))


def top_rules(rules: DataFrame, k: int) -> DataFrame:
    """The k rules with highest lift, then support, then antecedent and consequent
    text (sorted items joined by commas). A top-k, not a full sort."""
    return rules.orderBy(F.col("lift").desc(), F.col("support").desc(), F.array_join("antecedent", ","),
                         F.array_join("consequent", ",")).limit(k)


def rule_matches(basket_df: DataFrame, entity: str, rules: DataFrame, k_bound: int) -> DataFrame:
    """Per entity, the rules whose antecedent and consequent items it holds.

    `rules` has at most `k_bound` rows (a top-k); they are folded into one array
    row, broadcast, and tested against each basket with array functions, so the
    baskets are never shuffled.
    """
    packed = rules.limit(k_bound).agg(F.collect_list(F.struct(
        "antecedent", "consequent", "confidence", "lift")).alias("_rules"))
    hit = F.filter("_rules", lambda r: F.size(F.array_except(F.array_union(r["antecedent"], r["consequent"]),
                                                              F.col("items"))) == 0)
    return (basket_df.crossJoin(F.broadcast(packed))
            .select(entity, F.explode(hit).alias("_r"))
            .select(entity, "_r.antecedent", "_r.consequent", "_r.confidence", "_r.lift"))


def sequences(df: DataFrame, entity: str, item: str, order: str) -> DataFrame:
    """Per entity, its cleaned items grouped by order value, as a list of sorted
    item sets in ascending order (the input PrefixSpan expects)."""
    steps = (df.where(F.col(order).isNotNull())
             .select(entity, order, clean_item(F.col(item)).alias("_i"))
             .groupBy(entity, order).agg(F.array_sort(F.collect_set("_i")).alias("_set")))
    return steps.groupBy(entity).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_set").alias("s")))),
                    lambda x: x["s"]).alias("sequence"))


def sequential_patterns(seq_df: DataFrame, min_support: float, max_length: int) -> DataFrame:
    """Patterns of single items at strictly increasing steps (gaps allowed) held by
    at least `min_support` of the sequences: pattern, length, n_accounts, support."""
    n = seq_df.count()
    ps = PrefixSpan(minSupport=_loose(min_support), maxPatternLength=max_length, sequenceCol="sequence")
    found = ps.findFrequentSequentialPatterns(seq_df.select("sequence"))
    single = found.where(F.forall("sequence", lambda s: F.size(s) == 1))
    return (single.select(F.transform("sequence", lambda s: s[0]).alias("pattern"), F.col("freq").cast("long").alias("n_accounts"))
            .withColumn("length", F.size("pattern").cast("int"))
            .where((F.col("length") <= max_length) & _at_least(F.col("n_accounts"), min_support, F.lit(n)))
            .select("pattern", "length", "n_accounts", (F.col("n_accounts") / F.lit(float(n))).alias("support")))

"""Table wrangling: updates, inserts, positional slices, top-n with ties,
match-merge, version comparison, transposition and equality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals, with_position


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column], flag: str | None = None) -> DataFrame:
    """Set several columns where `predicate` holds, judged on the old row for all of them."""
    out = df.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    out = out.withColumns({c: F.when(F.col("_hit"), v).otherwise(F.col(c)) for c, v in values.items()})
    if flag:
        out = out.withColumn(flag, F.col("_hit"))
    return out.drop("_hit")


def insert_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Append literal rows with the table's schema."""
    return df.unionByName(df.sparkSession.createDataFrame(rows, df.schema))


def slice_rows(df: DataFrame, start: int, stop: int, order: list[tuple[str, bool]], position: str = "position") -> DataFrame:
    """Rows at 0-based positions [start, stop) of a total order (nulls last)."""
    ranked = running_totals(df, order, position=position)
    return ranked.filter((F.col(position) >= start) & (F.col(position) < stop))


def top_n_with_ties(df: DataFrame, col: str, n: int, rank: str = "rank") -> DataFrame:
    """Rows whose value is at least the n-th largest (ties counted separately), with
    rank = 1 + number of rows strictly larger.

    Only values strictly above the cut can raise a rank, and fewer than n rows
    hold them, so the rank table is a broadcast of at most n rows however many
    rows share the cut value.
    """
    top = df.select(col).filter(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(n)
    cut = top.agg(F.min(col)).first()[0]
    if cut is None:
        return df.limit(0).withColumn(rank, F.lit(None).cast("long"))
    above = top.filter(F.col(col) >= F.lit(cut)).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    larger = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)  # at most n rows
    ranks = above.select(col, (F.lit(1) + F.coalesce(F.sum("_c").over(larger), F.lit(0))).cast("long").alias(rank))
    return df.filter(F.col(col) >= F.lit(cut)).join(F.broadcast(ranks), col, "inner")


def match_merge(left: DataFrame, right: DataFrame, by: str, left_order: list[tuple[str, bool]],
                right_order: list[tuple[str, bool]]) -> DataFrame:
    """Sequential match-merge: within each key, rows pair by position; when one side
    runs out its last row carries on; keys on one side only keep nulls for the
    other side. Adds in_left / in_right flags."""
    lpos = running_totals(left, left_order, groups=[by], position="_lp")
    rpos = running_totals(right, right_order, groups=[by], position="_rp")
    lcnt = left.groupBy(by).agg(F.count(F.lit(1)).alias("_nl"))
    rcnt = right.groupBy(by).agg(F.count(F.lit(1)).alias("_nr"))
    sizes = lcnt.join(rcnt, by, "full").select(by, F.coalesce("_nl", F.lit(0)).alias("_nl"),
                                               F.coalesce("_nr", F.lit(0)).alias("_nr"))
    longest = F.greatest(F.col("_nl"), F.col("_nr"))

    def spread(d, pos, own):
        last = F.col(pos) == F.col(own) - 1
        end = F.when(last, longest - 1).otherwise(F.col(pos))
        return d.join(sizes, by).withColumn("_k", F.explode(F.sequence(F.col(pos), end))) \
            .drop(pos, "_nl", "_nr")

    lx = spread(lpos, "_lp", "_nl").withColumn("in_left", F.lit(True))
    rx = spread(rpos, "_rp", "_nr").withColumn("in_right", F.lit(True))
    merged = lx.join(rx, [by, "_k"], "full")
    return merged.withColumn("in_left", F.coalesce("in_left", F.lit(False))) \
        .withColumn("in_right", F.coalesce("in_right", F.lit(False))).drop("_k")


def first_and_latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per key with at least two distinct versions: the earliest and latest rows as structs."""
    cols = df.columns
    return (df.groupBy(key)
              .agg(F.count_distinct(version).alias("_nv"),
                   F.min_by(F.struct(*cols), F.col(version)).alias("base"),
                   F.max_by(F.struct(*cols), F.col(version)).alias("new"))
              .filter(F.col("_nv") >= 2).drop("_nv"))


def version_diff(df: DataFrame, key: str, version: str, compare: list[str]) -> DataFrame:
    """(key, column, base_value, new_value, base_ts, new_ts) for every compared column whose
    value differs between the first and the latest version (null equals only null)."""
    pairs = first_and_latest_versions(df, key, version)
    items = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.col(f"base.{c}").cast("string").alias("base_value"),
                               F.col(f"new.{c}").cast("string").alias("new_value"),
                               (~F.col(f"base.{c}").eqNullSafe(F.col(f"new.{c}"))).alias("_diff"))
                      for c in compare])
    return (pairs.select(key, F.col(f"base.{version}").alias("base_ts"), F.col(f"new.{version}").alias("new_ts"),
                         F.explode(items).alias("_d"))
                 .filter("_d._diff")
                 .select(key, "_d.column", "_d.base_value", "_d.new_value", "base_ts", "new_ts"))


def transpose_to_map(summary: DataFrame, key: str, measures: list[str], name: str = "measure",
                     out: str = "states") -> DataFrame:
    """Turn a summary (one row per key) into one row per measure with a key -> value map."""
    items = F.array(*[F.struct(F.lit(m).alias(name), F.col(m).cast("double").alias("_v")) for m in measures])
    long = summary.select(F.col(key).alias("_key"), F.explode(items).alias("_e")).select("_key", f"_e.{name}", "_e._v")
    return long.groupBy(name).agg(F.map_from_entries(F.collect_list(F.struct("_key", "_v"))).alias(out))


def melt(df: DataFrame, ids: list[str], values: list[str], var: str = "variable", value: str = "value",
         value_type: str = "double") -> DataFrame:
    """Wide to long, one row per id and measure; nulls are kept."""
    return df.unpivot(ids, [F.col(c).cast(value_type).alias(c) for c in values], var, value)


def multiset_set_equality(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: same_schema, n_a, n_b, equal_multiset, equal_set (nulls equal nulls).

    Rows are grouped by every column (null-safe grouping), counted on each side,
    and compared through a full outer join of the counts.
    """
    cols = a.columns
    same_schema = sorted((f.name, f.dataType.simpleString()) for f in a.schema.fields) == \
        sorted((f.name, f.dataType.simpleString()) for f in b.schema.fields)
    spark = a.sparkSession
    if not same_schema:
        na, nb = a.count(), b.count()
        return spark.createDataFrame([(False, na, nb, False, False)],
                                     "same_schema boolean, n_a long, n_b long, equal_multiset boolean, equal_set boolean")
    row_a = a.select(F.struct(*cols).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_ca"))
    row_b = b.select(F.struct(*[F.col(c) for c in cols]).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_cb"))
    j = row_a.join(row_b, row_a["_row"].eqNullSafe(row_b["_row"]), "full")
    ca, cb = F.coalesce("_ca", F.lit(0)), F.coalesce("_cb", F.lit(0))
    return j.agg(
        F.lit(True).alias("same_schema"),
        F.sum(ca).cast("long").alias("n_a"),
        F.sum(cb).cast("long").alias("n_b"),
        F.coalesce(F.bool_and(ca == cb), F.lit(True)).alias("equal_multiset"),
        F.coalesce(F.bool_and((ca > 0) == (cb > 0)), F.lit(True)).alias("equal_set"),
    )


def append_ragged(frames: dict[str, DataFrame], columns: list[str], source: str = "source") -> DataFrame:
    """Stack tables with different columns by name, null-filling what a table lacks,
    tagged with the name of the table each row came from."""
    parts = [d.withColumn(source, F.lit(name)) for name, d in frames.items()]
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return stacked.select(source, *columns)


def side_by_side(left: DataFrame, right: DataFrame, left_order: list[tuple[str, bool]], right_order: list[tuple[str, bool]],
                 position: str = "position") -> DataFrame:
    """Put the rows of two tables next to each other by their place in a total order.

    The result is as long as the longer table; where the other has ended, its columns are null.
    Column names must differ between the tables.
    """
    return with_position(left, left_order, position).join(with_position(right, right_order, position), position, "full")


def bool_to_int(df: DataFrame, rejects: tuple[str, ...] = ()) -> DataFrame:
    """Every true/false column but the `rejects` as 1, 0 or null; columns keep their names and order."""
    return df.select(*[F.col(f"`{f.name}`").cast("int").alias(f.name) if f.dataType.typeName() == "boolean" and f.name not in rejects
                       else F.col(f"`{f.name}`") for f in df.schema])

"""Sharding: split a corpus into shards that all have the corpus's mixture of sources.

Rows are put into a seeded random order within their source. The rank there,
as a fraction of the source, places each row on a line from 0 to 1 along which
every source is spread evenly; cutting the line into equal counts gives shards
whose shares of each source match the corpus to within a row or so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranks import even, ranked
from quarry.session import checkpoint_dir

def assign_shards(docs: DataFrame, n_shards: int, stratum: str = "source", key: tuple[str, ...] = ("doc_id",),
                  seed: int = 1) -> DataFrame:
    """`docs` with its shard (from 0) and slot (the row's place in the shard, gapless from 0).

    Shard sizes differ by one row at most, and each shard's share of every stratum matches
    the corpus. The order depends on `seed` and `key` alone; rows that are equal in `key`
    are told apart by their other columns, and fully equal rows are interchangeable.
    A null stratum is a stratum of its own. No rows give no rows.
    """
    checkpoint_dir(docs.sparkSession)
    columns = docs.columns
    packed = docs.select(F.struct(*columns).alias("_row"), F.col(stratum).isNull().alias("_none"),
                         F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
                         even(F.xxhash64(F.lit(seed), *key)).alias("_draw"), F.xxhash64(*columns).alias("_tie"))
    n_rows = docs.count()
    # The row's place on the line is read twice, for counts and for ranks; the checkpoint saves ranking again.
    line = ranked(packed, ["_none", "_stratum"], F.col("_draw"), ["_draw", "_tie"], n_rows, "_rank") \
        .withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rank_of")).drop("_rank", "_rank_of").checkpoint()
    placed = ranked(line.withColumn("_all", F.lit(0)), ["_all"], F.col("_place"), ["_place", "_draw", "_tie"], n_rows, "_at")
    first = F.expr(f"(shard * _at_of + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", F.expr(f"cast(_at * {n_shards} div _at_of as int)"))
            .select("_row.*", "shard", (F.col("_at") - first).alias("slot")))

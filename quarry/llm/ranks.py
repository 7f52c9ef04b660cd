"""Ranks within groups of any size, each computed by many tasks."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def ranked(rows: DataFrame, groups: list[str], place: Column, order: list[str], n_rows: int, name: str) -> DataFrame:
    """Add the 0-based rank of each row within `groups` by `order`, and the group's size.

    `place` is in [0, 1), rises with `order` and is spread evenly, so ranges of it hold
    about the same number of the `n_rows` rows. There are as many ranges as a range has
    rows, so neither the ranges nor their counts grow beyond a task. Each range is ordered by itself, and the count of
    the ranges before it is added; even one group with all rows uses many tasks.
    """
    n_ranges = max(1, isqrt(n_rows))
    rows = rows.withColumn("_range", F.floor(place * n_ranges).cast("int"))
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
             .select(*groups, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                     F.sum("_n").over(by_group).alias(f"{name}_of")))
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    return (rows.join(sizes, [*groups, "_range"])
            .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_range", "_before"))


def even(draw: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(draw, 12) / F.lit(float(1 << 52))

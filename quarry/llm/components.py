"""Connected components of a graph whose nodes may have any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of `links` (a, b) that can reach a smaller one: node, root, the smallest it reaches.

    Each pass links the larger neighbours of every node to its smallest neighbour, then
    the smaller ones; the number of links never grows, and chains get shorter by a
    factor each time until every component is a star around its smallest node.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct().checkpoint()
    while True:
        parents = links.groupBy("b").agg(F.count("a").alias("n"))
        if parents.filter("n > 1").isEmpty() and links.join(parents.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        least = outer.groupBy("b").agg(F.min("a").alias("m"))
        links = (outer.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("m").alias("a"))
                 .filter("a < b").select("a", "b").distinct().checkpoint())

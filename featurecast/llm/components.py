"""Connected components of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.tables import store


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``root``) of every node that a link names.

    ``links`` holds two columns of any one orderable type. Each pass hooks the
    neighbours of every node onto the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars are left; the number
    of passes grows with the logarithm of the longest chain. Minima are
    aggregated before they are shuffled, so a node with very many links costs
    no single task more than its share.
    """
    first, second = links.columns
    current = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
    current = store(current.where("node != root").distinct(), "links")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(found) == state or found[0] == 0:
            return current
        state = tuple(found)
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root != least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        current = store(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")

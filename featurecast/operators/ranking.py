"""Exact ranks over a sort order, computed without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window, or one partitioned by a
column that can hold most of the rows, runs in a single task. Instead the rows
are range-partitioned on (group, order) keys, numbered within each range, and
each range's starting offset inside its group is added. Ranges are contiguous
in sort order, so a range boundary splits at most one group and the table of
per-range counts holds at most (ranges + groups) rows; it is broadcast only
while that bound is small. Callers rank within a handful of groups (columns
of a spec, epochs), so the bound holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecast.session import cut_lineage

# Broadcast the per-range offsets only below this many (range, group) rows.
MAX_BROADCAST_OFFSETS = 2_000_000


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                rank_col: str = "rank", num_ranges: int | None = None,
                max_groups: int | None = 1) -> DataFrame:
    """Add `rank_col`: the 0-based position of each row within its group.

    `order_cols` must make rows unique within a group, so that ranks are
    exact and do not depend on partitioning. `max_groups` is a known upper
    bound on the number of groups (None when unknown, which leaves the join
    strategy to the planner).
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
              .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range", *group_cols).orderBy(*order)
    numbered = cut_lineage(ranged.withColumn("_rn", F.row_number().over(within)))

    counts = numbered.groupBy("_range", *group_cols).agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", *group_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if max_groups is not None and n + max_groups <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return (numbered.join(offsets, ["_range", *group_cols])
            .withColumn(rank_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
            .drop("_range", "_rn", "_offset"))

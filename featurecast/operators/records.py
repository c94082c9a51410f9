"""Record-level merges: collapsing exported copies and keeping the current revision.

Both aggregate with map-side combining, so a key that holds a large share of
the rows is reduced on each map task before the shuffle and never gathers its
raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.session import cut_lineage

# Hashes of repeated rows are broadcast up to this many.
MOST_BROADCAST_HASHES = 4_000_000


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per group of rows equal in every column but `key` (nulls equal).

    Keeps all columns, with `key` the smallest in the group, plus n_copies.
    """
    others = [c for c in df.columns if c != key]
    # Only rows whose hash is there twice can have copies, and only these are shuffled with their texts.
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(0), *others))
    repeated = cut_lineage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    if repeated.count() <= MOST_BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    single = hashed.join(repeated, "_hash", "left_anti").select(key, *others, F.lit(1).cast("long").alias("n_copies"))
    collapsed = (hashed.join(repeated, "_hash", "left_semi").groupBy(*others)
                 .agg(F.min(key).alias(key), F.count(F.lit(1)).alias("n_copies")))
    return single.unionByName(collapsed)


def latest_revisions(df: DataFrame, key: str = "request_id", revision: str = "revision") -> DataFrame:
    """One row per key: the row with the highest revision, all columns unchanged.

    Rows equal in (key, revision) are copies, so the pick among them does not
    matter. Arrival order plays no part, and merging again, or in any split
    into batches, gives the same result.
    """
    others = [c for c in df.columns if c not in (key, revision)]
    best = F.max_by(F.struct(F.col(revision), *[F.col(c) for c in others]), F.col(revision))
    return (df.groupBy(key).agg(best.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in [revision, *others]])
            .select(*df.columns))


def merge_revisions(current: DataFrame | None, batch: DataFrame, key: str = "request_id",
                    revision: str = "revision") -> DataFrame:
    """The current-requests table after merging a batch of revisions into it."""
    combined = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return latest_revisions(combined, key, revision)

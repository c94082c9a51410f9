"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and holds every row in a leaf. A query
goes best bin first: a priority queue yields branches and leaves by the largest
inner product that their rows are likely to have with it. How many leaves a
query visits is calibrated: for a bounded number of queries the true neighbours
are found among all rows, and the visits are widened until the wanted share of
them lies in visited leaves.

Visits go in rounds, each several times as wide as the one before. A round
knows the score of every query's last neighbour so far, and its leaves return
only rows that reach it, so what is found hardly grows with the number of
leaves. Leaves and the queries that visit them meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurecast.llm.tables import store
from featurecast.llm.vectors import k_means, nearest, stacked, usable

#: Rows a leaf should hold, leaves there are at most, rows the tree is fitted on, and rows in a block.
LEAF_ROWS, MOST_LEAVES, SAMPLE_ROWS, BLOCK_ROWS = 500, 4000, 40_000, 4000
BRANCHES = 8
#: Leaves that a query visits in the first round, and how many times as many it has visited after each further round.
FIRST_VISITS, WIDER = 4, 4
#: Numbers held at a time while products are summed exactly.
PIECE = 4_000_000


@dataclass
class Branch:
    centre: np.ndarray
    spread: float  # of its rows along any one direction
    leaf: int = -1
    children: list[Branch] = field(default_factory=list)


def grow(rows: np.ndarray, leaf_rows: int) -> tuple[Branch, int]:
    """A tree whose leaves hold about ``leaf_rows`` of the sample, and the number of leaves."""
    leaves = 0

    def branch(own: np.ndarray) -> Branch:
        nonlocal leaves
        centre = own.mean(axis=0)
        made = Branch(centre, float(np.sqrt(np.square(own - centre).mean())))
        parts = []
        if len(own) > leaf_rows:
            centres = k_means(own, min(BRANCHES, -(-len(own) // leaf_rows)), False)
            at = nearest(own, centres, False)
            parts = [own[at == c] for c in range(len(centres)) if (at == c).any()]
        if len(parts) > 1:
            made.children = [branch(p) for p in parts]
        else:
            made.leaf, leaves = leaves, leaves + 1
        return made

    return branch(rows), leaves


def leaf_of(tree: Branch, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row: the nearest centre at every branching."""
    out = np.zeros(len(rows), np.int64)

    def send(node: Branch, at: np.ndarray) -> None:
        if node.leaf >= 0:
            out[at] = node.leaf
        elif len(at):
            own = nearest(rows[at], np.stack([c.centre for c in node.children]), False)
            for i, child in enumerate(node.children):
                send(child, at[own == i])

    send(tree, np.arange(len(rows)))
    return out


def best_leaves(tree: Branch, query: np.ndarray, visits: int, sizes: np.ndarray, least: int) -> list[int]:
    """The first ``visits`` leaves, best bin first, and more until they hold ``least`` rows."""
    length = float(np.linalg.norm(query))
    waiting, order, found, rows = [(0.0, 0, tree)], 0, [], 0
    while waiting and (len(found) < visits or rows < least):
        _, _, node = heapq.heappop(waiting)
        if node.leaf >= 0:
            found.append(node.leaf)
            rows += int(sizes[node.leaf])
        for child in node.children:
            order += 1
            heapq.heappush(waiting, (-float(query @ child.centre) - 3 * length * child.spread, order, child))
    return found


def top_products(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's ``count`` rows of largest inner product, ties to smaller vec_id, itself left out.

    Rows that score less than the query's ``floor`` are left out too.
    """
    rows = rows.sort_values("vec_id")
    ids, values = rows["vec_id"].to_numpy(), stacked(rows["vector"])
    asking, asked = queries["vec_id"].to_numpy(), stacked(queries["vector"])
    floors = queries["floor"].fillna(-np.inf).to_numpy(float)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(asked) if len(ids) else 0, 256):
        part = slice(start, start + 256)
        near = asked[part] @ values.T
        near[asking[part, None] == ids] = -np.inf
        least = floors[part]
        if len(ids) > count:
            least = np.maximum(least, np.partition(near, -count, axis=1)[:, -count])
        slack = np.where(np.isfinite(least), 1e-9 * (1 + np.abs(least)), 0)
        query, row = np.nonzero((near >= (least - slack)[:, None]) & (near > -np.inf))
        # Summed row by row, so that equal vectors score exactly the same.
        step = max(1, PIECE // values.shape[1])
        exact = np.concatenate([np.zeros(0), *((values[row[i:i + step]] * asked[part][query[i:i + step]]).sum(axis=1)
                                               for i in range(0, len(row), step))])
        order = np.lexsort((row, -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        best = (np.arange(len(query)) - np.searchsorted(query, query) < count) & (exact >= floors[part][query])
        found.append((asking[part][query[best]], ids[row[best]], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def calibrated_visits(rows: DataFrame, queries: DataFrame, tree: Branch, sizes: np.ndarray, count: int, recall: float,
                      asked: int) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of up to ``asked`` queries are in them."""
    total = queries.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, asked / max(1, total)))
    sample = queries.where(share).orderBy("vec_id").limit(2 * asked).toPandas().assign(floor=np.nan)

    def exact(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield top_products(sample, frame, count)

    true = ranked(rows.select("vec_id", "vector").mapInPandas(exact, FOUND), count)
    true = true.join(rows.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    vectors = dict(zip(sample["vec_id"], stacked(sample["vector"])))
    needed = []
    for query, own in true.groupby("query_id"):
        place = {leaf: i for i, leaf in enumerate(best_leaves(tree, vectors[query], len(sizes), sizes, 0))}
        needed += [place[leaf] + 1 for leaf in own["leaf"]]
    if not needed:
        return len(sizes)
    return int(np.sort(needed)[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def search(vectors: DataFrame, is_query, count: int = 20, recall: float = 0.94, asked: int = 200) -> DataFrame:
    """For each row that ``is_query`` selects, the ``count`` other rows of largest inner product.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, nearest first and ties to the
    smaller vec_id. Rows without vec_id and vectors that are null, zero or hold
    null or non-finite numbers take no part, nor do vectors of another length
    than most. Repeated rows are found as often as they occur, but ask once.
    """
    rows = (vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                    F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    lengths = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = lengths["count"]
    rows = rows.where(F.col("length") == lengths["length"])
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, SAMPLE_ROWS / total))
    sample = rows.where(picked).select("vec_id", "vector").limit(2 * SAMPLE_ROWS).toPandas().sort_values("vec_id")
    leaf_rows = max(LEAF_ROWS, -(-total // MOST_LEAVES))
    tree, leaves = grow(stacked(sample["vector"]), max(1, int(leaf_rows * len(sample) / total)))
    del sample

    def place(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in series:
            yield pd.Series(leaf_of(tree, stacked(values)) if len(values) else [], dtype="int64")

    rows = store(rows.withColumn("leaf", F.pandas_udf(place, "long")("vector")), "leaves")
    queries = rows.where("asks").select("vec_id", "vector").distinct()
    sizes = np.zeros(leaves, np.int64)
    held = rows.groupBy("leaf").count().toPandas()  # one row a leaf
    sizes[held["leaf"]] = held["count"]
    visits = calibrated_visits(rows, queries, tree, sizes, count, recall, asked)

    def visit(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in series:
            yield pd.Series([best_leaves(tree, np.asarray(v, float), visits, sizes, count + 1) for v in values], dtype=object)

    going = store(queries.withColumn("leaves", F.pandas_udf(visit, "array<long>")("vector")), "visits")
    most = going.agg(F.max(F.size("leaves"))).first()[0] or 0
    best, start, end = spark.createDataFrame([], FOUND + ", rank int"), 0, FIRST_VISITS
    while start < most:
        last = best.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
        asking = (going.join(last, "vec_id", "left")
                  .select("vec_id", "vector", "floor", F.explode(F.slice("leaves", start + 1, end - start)).alias("leaf")))
        found = compared(rows, asking, count)
        best = store(ranked(best.drop("rank").unionByName(found), count), "neighbours")
        start, end = end, end * WIDER
    return best.select("query_id", "rank", "vec_id", "score")


def compared(rows: DataFrame, asking: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` rows of each leaf for every query that visits it."""
    members = rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
    visitors = asking.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    blocks = store(members.join(visitors, "leaf"), "leaf_blocks")

    def dealt(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return df.join(blocks, "leaf").select(
            "leaf", "vec_id", "vector", "floor", F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return top_products(frame[frame["asks"]], frame[~frame["asks"]], count)

    return (dealt(asking, "query_blocks", "row_blocks", True)
            .unionByName(dealt(rows.withColumn("floor", F.lit(None).cast("double")), "row_blocks", "query_blocks", False))
            .groupBy("leaf", "row_blocks", "query_blocks").applyInPandas(compare, FOUND))

"""Mining hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are integer inner products. The vectors are packed into an R-tree by
sorting, tiling and going on within each tile: Spark deals the rows to tiles
and pages, and every page is packed into leaves where it is searched. A
bounding box gives each coordinate's share of the inner product an interval,
and so the whole score. A search takes boxes from a queue, best first, and
leaves out those outside its window of scores, or strictly below the last
score that it still needs.

The cuts between tiles come from a bounded sample. The same sample tells each
search a score that it will reach at least. Neither changes a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecast.llm.tables import store

#: Rows in a leaf, a page and the sample, tiles there are at most, and searches that meet a page at once.
LEAF_ROWS, PAGE_ROWS, SAMPLE_ROWS, MOST_TILES, BLOCK_ASKS = 400, 1600, 10_000, 4000, 20_000
SLICES = 4
#: Integers up to this one are exact as doubles.
EXACT = 2 ** 53


@dataclass
class Tile:
    """A part of space: a numbered one, or slices along one coordinate."""

    number: int = 0
    coordinate: int = 0
    cuts: np.ndarray | None = None
    slices: tuple[Tile, ...] = ()


def tiled(values: np.ndarray, rows: int) -> Tile:
    """Tiles of about ``rows`` of the values each, cut along the widest coordinate, then again within each slice."""
    numbers = iter(range(len(values) + 1))

    def cut(own: np.ndarray) -> Tile:
        if len(own) > rows:
            spread = own.std(axis=0)
            along = np.sort(own[:, spread.argmax()])
            slices = min(SLICES, -(-len(own) // rows))
            cuts = np.unique(along[[len(own) * n // slices for n in range(1, slices)]])
            at = np.searchsorted(cuts, own[:, spread.argmax()], "right")
            if len(np.unique(at)) > 1:
                return Tile(0, int(spread.argmax()), cuts, tuple(cut(own[at == n]) for n in range(len(cuts) + 1)))
        return Tile(next(numbers))

    return cut(values)


def tile_of(tile: Tile, values: np.ndarray) -> np.ndarray:
    """The number of each row's tile."""
    if not tile.slices:
        return np.full(len(values), tile.number)
    out, at = np.zeros(len(values), np.int64), np.searchsorted(tile.cuts, values[:, tile.coordinate], "right")
    for n, part in enumerate(tile.slices):
        out[at == n] = tile_of(part, values[at == n])
    return out


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each vector with a point in each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


@dataclass
class Ask:
    """A search: rows of the vector's own or of another label, other than itself, that score from low to high."""

    vec_id: int
    label: str
    vector: np.ndarray
    low: float
    high: float


class Page:
    """Rows in leaves, with the box around each leaf."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        leaf = tile_of(tiled(values, LEAF_ROWS), values)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.values = ids[order], values[order]
        names, self.labels = np.unique(labels[order].astype(str), return_inverse=True)
        self.names = {name: n for n, name in enumerate(names)}
        starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.leaves = list(zip(starts, [*starts[1:], len(leaf)]))
        self.low = np.minimum.reduceat(self.values, starts)
        self.high = np.maximum.reduceat(self.values, starts)

    def best(self, asks: list[Ask], count: int, alike: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each ask, ids and scores of its first ``count`` rows: higher scores first, ties by smaller id."""
        least, most = score_bounds(np.stack([ask.vector for ask in asks]), self.low, self.high)
        for ask, bottoms, tops in zip(asks, least, most):
            label, low = self.names.get(ask.label, -1), ask.low
            queue = [(-top, leaf) for leaf, (bottom, top) in enumerate(zip(bottoms, tops)) if top >= low and bottom <= ask.high]
            heapq.heapify(queue)
            ids, scores = np.zeros(0, np.int64), np.zeros(0)
            while queue and -queue[0][0] >= low:
                rows = slice(*self.leaves[heapq.heappop(queue)[1]])
                own = self.values[rows] @ ask.vector
                fits = (own >= low) & (own <= ask.high) & ((self.labels[rows] == label) == alike) & (self.ids[rows] != ask.vec_id)
                if fits.any():
                    ids, scores = np.append(ids, self.ids[rows][fits]), np.append(scores, own[fits])
                    first = np.lexsort((ids, -scores))[:count]
                    ids, scores = ids[first], scores[first]
                    if len(ids) == count:
                        low = max(low, scores[-1])
            yield ids, scores


def asks_of(frame: pd.DataFrame) -> list[Ask]:
    return [Ask(*row[:2], np.asarray(row[2], float), *row[3:])
            for row in frame[["anchor_id", "label", "vector", "low", "high"]].itertuples(index=False)]


@dataclass
class Tree:
    pages: DataFrame
    low: np.ndarray  # of the tiles' boxes
    high: np.ndarray
    sample: Page

    def search(self, asks: DataFrame, count: int, alike: bool) -> DataFrame:
        """The first ``count`` rows of each ask: ask, vec_id, score, rank.

        ``asks`` needs ask (unique), anchor_id, label, vector, low and high.
        """
        low, high, sample = self.low, self.high, self.sample

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    known = [scores[-1] if len(scores) == count else -np.inf for _, scores in sample.best(asks_of(frame), count, alike)]
                    frame["low"] = np.maximum(frame["low"], known)
                    least, most = score_bounds(np.stack(frame["vector"]).astype(float), low, high)
                    near = (most >= frame["low"].to_numpy()[:, None]) & (least <= frame["high"].to_numpy()[:, None])
                    yield frame.assign(tiles=[np.flatnonzero(own) for own in near])

        columns = "ask long, anchor_id long, label string, vector array<int>, low double, high double"
        visits = (asks.select("ask", "anchor_id", "label", "vector", "low", "high")
                  .mapInPandas(route, f"{columns}, tiles array<int>").withColumn("tile", F.explode("tiles")).drop("tiles"))
        visits = store(visits, "visits")
        # One row a tile; a page meets the searches of a crowded tile in several blocks.
        sizes = (visits.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ASKS).cast("int").alias("blocks"))
                 .join(self.pages.groupBy("tile").agg(F.max("parts").alias("parts")), "tile"))
        pages = self.pages.join(F.broadcast(sizes.select("tile", "blocks")), "tile")
        pages = pages.select("tile", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "ids", "labels", "vectors")
        visits = visits.join(F.broadcast(sizes), "tile").select(
            *visits.columns, F.pmod(F.xxhash64("ask"), "blocks").cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

        def meet(pages: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(pages) and len(visits):
                row = pages.iloc[0]
                values = np.frombuffer(row["vectors"], np.int32).reshape(len(row["ids"]), -1).astype(float)
                found = Page(np.asarray(row["ids"]), np.asarray(row["labels"]), values).best(asks_of(visits), count, alike)
                out = [pd.DataFrame({"ask": ask, "vec_id": ids, "score": scores.astype(np.int64)})
                       for ask, (ids, scores) in zip(visits["ask"], found) if len(ids)]
            return pd.concat(out) if out else pd.DataFrame({"ask": [], "vec_id": [], "score": []})

        place = ["tile", "part", "block"]
        found = pages.groupBy(place).cogroup(visits.groupBy(place)).applyInPandas(meet, "ask long, vec_id long, score long")
        order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def packed(rows: DataFrame, total: int) -> Tree:
    """The tree of ``rows``: vec_id, label and vector."""
    picked = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) <= int((1 << 30) * min(1.0, SAMPLE_ROWS / total))
    sample = rows.where(picked).select("vec_id", "label", "vector").limit(2 * SAMPLE_ROWS).toPandas()
    if not len(sample):
        sample = rows.select("vec_id", "label", "vector").limit(1).toPandas()
    values = np.stack(sample["vector"]).astype(float)
    tiles = tiled(values, max(1, -(-max(PAGE_ROWS, -(-total // MOST_TILES)) * len(values) // total)))

    def place(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for own in vectors:
            yield pd.Series(tile_of(tiles, np.stack(own)) if len(own) else [], dtype="int64")

    rows = store(rows.withColumn("tile", F.pandas_udf(place, "long")("vector").cast("int"))
                 .withColumn("row", F.monotonically_increasing_id()), "tiles")
    parts = rows.groupBy("tile").agg(F.ceil(F.count("*") / PAGE_ROWS).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(parts), "tile").withColumn("part", F.pmod("row", "parts").cast("int"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(frame["vector"]).astype(np.int32)
        return pd.DataFrame({"tile": frame["tile"][:1], "part": frame["part"][:1], "parts": frame["parts"][:1],
                             "ids": [frame["vec_id"].tolist()], "labels": [frame["label"].tolist()], "vectors": [own.tobytes()],
                             "box": [list(zip(own.min(axis=0).tolist(), own.max(axis=0).tolist()))]})

    pages = store(rows.groupBy("tile", "part").applyInPandas(
        pack, "tile int, part int, parts int, ids array<long>, labels array<string>, vectors binary, "
              "box array<struct<low: int, high: int>>"), "pages")
    sides = pages.select("tile", F.posexplode("box").alias("at", "side")).groupBy("tile", "at").agg(
        F.min("side.low").alias("low"), F.max("side.high").alias("high")).toPandas()
    boxes = sides.pivot(index="tile", columns="at", values=["low", "high"]).reindex(range(int(sides["tile"].max()) + 1))
    # Tiles without rows lie nowhere: comparisons with their missing bounds are false.
    return Tree(pages, boxes["low"].to_numpy(float), boxes["high"].to_numpy(float),
                Page(sample["vec_id"].to_numpy(), sample["label"].to_numpy(), values))


def comparable(embedding: str) -> Column:
    """True for vectors without null, NaN or infinite components."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Components count as ``floor(scale * x)``. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score: the first
    ``negatives`` rows of another label whose score is from ``least_percent`` to
    ``most_percent`` of the positive's. Higher scores come first, ties by
    smaller vec_id. No row scores so against a negative positive score.

    Rows with a null vec_id, label or vector or with null or non-finite
    components take no part, nor do vectors of another length than most.
    Repeated rows are found as often as they occur; equal anchors ask once.
    Components too large for exact scores are an error.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(scale * x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole.alias("vector"),
        F.size("embedding").alias("length"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    size = F.array_max(F.transform("vector", F.abs))
    lengths = rows.groupBy("length").agg(F.count("*").alias("rows"), F.max(size).alias("size")).orderBy(F.desc("rows"), "length").first()
    if lengths is None or not lengths["length"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    if lengths["size"] ** 2 * lengths["length"] * 100 >= EXACT:
        raise ValueError(f"vectors hold numbers up to {lengths['size'] / scale:g}: too large for exact scores")
    rows = rows.where(F.col("length") == lengths["length"]).withColumn("vector", F.col("vector").cast("array<int>"))
    tree = packed(rows.select("vec_id", "label", "vector"), lengths["rows"])
    anchors = store(rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector").distinct()
                    .withColumn("ask", F.monotonically_increasing_id()), "anchors")
    any_score = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    found = tree.search(anchors.withColumns(any_score), positives, True).where("score >= 0")
    pairs = store(found.select("ask", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
                  .join(anchors, "ask").withColumn("ask", F.monotonically_increasing_id()), "pairs")
    window = {"low": F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double"),
              "high": F.expr(f"{most_percent} * positive_score div 100").cast("double")}
    found = tree.search(pairs.withColumns(window), negatives, False)
    return found.join(pairs.select("ask", "anchor_id", "positive_id", "positive_score"), "ask").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

"""Near-duplicate vectors by spherical k-means cells.

Vectors are compared only within their label. Labels with many vectors are cut
into cells around centres that spherical k-means finds on a bounded sample. A
vector lives in its nearest cell and also visits every cell that a vector close
enough to it could live in, which the plane between two centres decides; so no
link is lost at a border. In many dimensions most vectors visit most cells, so
they are sent once to each region of several cells, not to each cell. Regions are
compared as products of blocks of bounded size. Equal vectors are compared once and
counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.components import connected
from featurecast.llm.tables import store
from featurecast.llm.vectors import k_means, nearest, stacked, unit, usable

#: Vectors a cell should hold, cells there are at most, and sampled vectors per cell.
CELL_ROWS, MOST_CELLS, SAMPLED = 1000, 2000, 24
#: Vectors in a block and numbers they hold together at most, and products that a task holds at a time.
BLOCK_ROWS, BLOCK_NUMBERS, PRODUCTS = 48_000, 3_000_000, 2_000_000


def fit_cells(nodes: DataFrame) -> tuple[dict[str, np.ndarray], int]:
    """Centres for each label with more than one cell, and the vectors that a cell should hold.

    The sample is picked by hash and holds about ``SAMPLED`` vectors for each
    of at most ``MOST_CELLS`` cells, whatever the size of the table.
    """
    total = nodes.count()
    per_cell = max(CELL_ROWS, -(-total // MOST_CELLS))
    sizes = {r["group"]: r["count"] for r in
             nodes.groupBy("group").count().where(F.col("count") > per_cell).collect()}
    picked = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLED / per_cell))
    large = nodes.groupBy("group").count().where(F.col("count") > per_cell).select("group")
    sample = nodes.where(picked).join(large, "group").select("group", "node", "vector").toPandas()
    return {group: k_means(unit(stacked(rows.sort_values("node")["vector"])), -(-sizes[group] // per_cell), True)
            for group, rows in sample.groupby("group")}, per_cell


def joined(names: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Columns named by the smallest of their component, after links (sorted by row) join those that share a row."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(starts, append=len(rows))
    while len(rows):
        least = np.repeat(np.minimum.reduceat(names[columns], starts), sizes)
        renamed = np.arange(len(names))
        np.minimum.at(renamed, names[columns], least)
        if (renamed[names] == names).all():
            break
        names = renamed[names]
    return names


def links_between(own: pd.DataFrame, met: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of vectors with those that visit their cells: (node, other, links).

    ``links`` counts the other vectors that a node is linked with. Rows connect what is
    linked, without naming every pair.
    """
    ids, others, copies = own["node"].to_numpy(), met["node"].to_numpy(), met["copies"].to_numpy()
    points, candidates = unit(stacked(own["vector"])), unit(stacked(met["vector"]))
    homes = np.array([cells[0] for cells in own["cells"]])
    visitors, visited = np.repeat(np.arange(len(met)), met["cells"].map(len)), np.concatenate(met["cells"].to_list())
    names, first, links = np.arange(len(met)), np.full(len(own), -1), np.zeros(len(own), np.int64)
    for cell in np.unique(homes):
        near = visitors[visited == cell]
        there, residents = candidates[near].T, np.flatnonzero(homes == cell)
        step = max(1, PRODUCTS // max(1, len(near)))
        for start in range(0, len(residents), step):
            part = residents[start:start + step]
            rows, columns = np.nonzero(points[part] @ there >= similarity)
            rows, columns = part[rows], near[columns]
            different = ids[rows] != others[columns]
            rows, columns = rows[different], columns[different]
            links += np.bincount(rows, copies[columns], len(own)).astype(np.int64)
            names = joined(names, rows, columns)
            first[rows] = columns
    linked, moved = first >= 0, names != np.arange(len(met))
    return pd.concat([pd.DataFrame({"node": ids[linked], "other": others[names[first[linked]]], "links": links[linked]}),
                      pd.DataFrame({"node": others[moved], "other": others[names[moved]], "links": 0})])


def group_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``similarity``.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links reach) and kept (true for the
    row that names its group). Rows without label and vectors that are null,
    zero or hold null or non-finite numbers link with nothing, nor do vectors
    of different length. Rows without vec_id take part but never name a group
    that has an id.
    """
    group = F.when(usable("embedding") & F.col("label").isNotNull(),
                   F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")))
    rows = vectors.select("vec_id", group.alias("group"), F.col("embedding").alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("group").isNotNull(), F.xxhash64("group", "vector")))
    nodes = store(rows.where("group is not null").groupBy("group", "node", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "vectors")
    cells, per_cell = fit_cells(nodes)
    reach = np.sqrt(2 - 2 * similarity) + 1e-9

    def place(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        apart = {}
        for groups, values in columns:
            out = np.empty(len(groups), object)
            for name, own in groups.groupby(groups):
                every = groups.index.get_indexer(own.index)
                if name not in cells:
                    for i in every:
                        out[i] = [0]
                    continue
                centres = cells[name]
                if name not in apart:
                    apart[name] = np.stack([np.linalg.norm(centres - centre, axis=1) for centre in centres])
                for at in np.array_split(every, -(-len(every) // 1000)):
                    points = unit(stacked(values.iloc[at]))
                    home, near = nearest(points, centres, True), points @ centres.T
                    visits = near[np.arange(len(at)), home][:, None] - near <= reach * apart[name][home]
                    for i, h, v in zip(at, home, visits):
                        out[i] = [int(h), *(int(c) for c in np.flatnonzero(v) if c != h)]
            yield pd.Series(out)

    placed = store(nodes.select("group", "node", "vector", "copies", F.pandas_udf(place, "array<int>")("group", "vector").alias("cells")), "cells")

    def region_of(cell: Column) -> Column:
        return F.floor(cell / max(1, BLOCK_ROWS // per_cell)).cast("int")

    sent = placed.withColumn("region", F.explode(F.array_distinct(F.transform("cells", region_of))))
    sent = sent.withColumn("home", region_of(F.col("cells")[0]) == F.col("region"))
    # A region's vectors fall into blocks by hash; every block of residents meets every block of visitors.
    most = F.least(F.lit(BLOCK_ROWS), F.lit(BLOCK_NUMBERS) / F.substring_index("group", ":", 1).cast("int"))
    sizes = sent.groupBy("group", "region").agg(F.count_if("home").alias("residents"), F.count("*").alias("all")).select(
        "group", "region", *[F.greatest(F.ceil(F.col(n) / most), F.lit(1)).cast("int").alias(blocks)
                             for n, blocks in (("residents", "rows"), ("all", "columns"))])
    block, hashed = F.col("block"), F.xxhash64("node")

    def resident(block: Column) -> Column:
        return F.col("home") & (block % F.col("rows") == F.pmod(hashed, "rows"))

    def visitor(block: Column) -> Column:
        return F.floor(block / F.col("rows")) == F.pmod(hashed, "columns")

    blocks = F.filter(F.sequence(F.lit(0), F.col("rows") * F.col("columns") - 1), lambda b: resident(b) | visitor(b))
    dealt = (sent.join(sizes, ["group", "region"]).withColumn("block", F.explode(blocks))
             .select("group", "region", "block", "node", "vector", "copies", resident(block).alias("resident"), visitor(block).alias("visitor"),
                     F.filter("cells", lambda cell: region_of(cell) == F.col("region")).alias("cells")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        own, met = frame[frame["resident"]], frame[frame["visitor"]]
        if own.empty or met.empty:
            return pd.DataFrame({"node": [], "other": [], "links": []})
        return links_between(own, met, similarity)

    compared = store(dealt.groupBy("group", "region", "block").applyInPandas(compare, "node long, other long, links long"), "compared")
    groups = connected(compared.select("node", "other").where("node != other"))
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "vec_id", "copies").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = (named.join(named.groupBy("root").agg(F.min("vec_id").alias("component_id")), "root").join(counts, "node", "left")
             .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    return (rows.select("vec_id", "node").join(named.select("node", "n_links", "component_id"), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))

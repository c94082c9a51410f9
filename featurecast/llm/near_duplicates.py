"""Near-duplicate documents by MinHash signatures posted in an inverted index.

A document's words give a set of shingles, and the set a short signature: its
smallest hash under each of ``COORDINATES`` hash functions. Two sets of the wanted
similarity agree in fewer than ``matches_needed`` coordinates less than once in
100,000 cases (10 of 24 for 0.8). Coordinates are dealt to one class less than that
number, so sets that agree in so many agree in two of one class. Documents are
therefore posted under the values of every two coordinates of a class. Different
texts that only have a few frequent words in common seldom share such a posting.
Candidates that agree in enough coordinates are confirmed on their full sets.

Documents with equal sets are one node throughout. Large groups are never
expanded into pairs: members are first compared with leaders of their ``LED``
rarest postings, and afterwards only documents that are still in different groups are
compared with each other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.components import connected
from featurecast.llm.tables import store

COORDINATES, LED = 24, 8


def matches_needed(percent: int) -> int:
    """Coordinates in which sets of this similarity agree, but for one pair in 100,000."""
    share, fewer = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        fewer += math.comb(COORDINATES, matches) * share ** matches * (1 - share) ** (COORDINATES - matches)
        if fewer >= 1e-5:
            break
    if matches == 0:
        raise ValueError(f"signatures of {COORDINATES} coordinates cannot find sets that are only {percent} % similar")
    return matches


def posted_coordinates(needed: int) -> list[tuple[int, ...]]:
    """Coordinates to post together, such that any ``needed`` coordinates hold all of one posting."""
    if needed == 1:
        return [(at,) for at in range(COORDINATES)]
    classes = needed - 1
    return [pair for first in range(classes) for pair in itertools.combinations(range(first, COORDINATES, classes), 2)]


#: Words whose hashes a worker remembers; the most frequent ones make up most of any text.
WORDS_HELD = 100_000


class WordHashes(dict):
    """64-bit hash of each word; all are forgotten when ``WORDS_HELD`` are held."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    Words are separated by ASCII white space and compared without regard to the
    case of A to Z. Fewer words make one shingle; no words make none.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > WORDS_HELD:
        hashes.clear()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for start in range(size):
        joined = mixed(joined + each[start:start + len(joined)])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> list[int]:
    """Smallest 32-bit hash of the set under each coordinate's function, as signed numbers."""
    seeds = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64))
    least = [(((shingles ^ seed) * (seed | np.uint64(1))) >> np.uint64(32)).min() for seed in seeds]
    return np.array(least, np.uint64).astype(np.uint32).view(np.int32).tolist()


def described(text: Column, size: int) -> Column:
    """Struct of a text's shingle count, 128-bit digest of its set (``content``) and signature."""

    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        hashes = WordHashes()
        for series in texts:
            sets = (shingle_set(t, size, hashes) for t in series)
            yield pd.DataFrame([(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None,
                                 signature(s) if len(s) else None) for s in sets],
                               columns=["n_shingles", "content", "signature"])

    return F.pandas_udf(describe, "n_shingles long, content binary, signature array<int>")(text)


def shingles_of(text: Column, size: int) -> Column:
    def shingles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for series in texts:
            yield pd.Series([shingle_set(t, size, hashes).view(np.int64) for t in series], dtype=object)

    return F.pandas_udf(shingles, "array<long>")(text)


def _matches(first: str, second: str) -> Column:
    return F.aggregate(F.zip_with(first, second, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)


def plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those (content, other) pairs that agree in enough coordinates and whose sizes allow the similarity."""
    own = nodes.select("content", "n", "signature")
    other = own.toDF("other", "other_n", "other_signature")
    matches = _matches("signature", "other_signature")
    sizes = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    return (pairs.join(own, "content").join(other, "other").where(sizes & (matches >= matches_needed(percent)))
            .select("content", "other", matches.alias("matches")))


class ShingleSets:
    """Full shingle sets, made and stored only for documents that are to be compared in full."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, size: int):
        self.texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
        self.rows = nodes.select("content", F.col("first.row_key").alias("row_key"))
        self.size, self.held = size, None

    def of(self, pairs: DataFrame) -> DataFrame:
        """(content, shingles) of every document in the stored pairs."""
        asked = pairs.select("content").unionByName(pairs.select(F.col("other").alias("content"))).distinct()
        new = asked if self.held is None else asked.join(self.held.select("content"), "content", "left_anti")
        made = store(self.texts.join(self.rows.join(new, "content"), "row_key").dropDuplicates(["content"])
                     .select("content", shingles_of(F.col("text"), self.size).alias("shingles")), "shingles")
        self.held = made if self.held is None else self.held.unionByName(made)
        return self.held.join(asked, "content", "left_semi")


def confirmed(pairs: DataFrame, shingle_sets: ShingleSets, percent: int) -> DataFrame:
    """Those (content, other) pairs whose full sets are similar enough."""
    pairs = store(pairs, "pairs")
    sets = shingle_sets.of(pairs)
    others = sets.toDF("other", "other_shingles")
    common = F.size(F.array_intersect("shingles", "other_shingles"))
    union = F.size("shingles") + F.size("other_shingles") - common
    return (pairs.join(sets, "content").join(others, "other")
            .where(100 * common >= percent * union).select("content", "other"))


def in_groups(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings with each document's group, where more than one group is posted."""
    placed = (postings.join(groups.withColumnRenamed("node", "content"), "content", "left")
              .select("posting", "at", "content", F.coalesce("root", "content").alias("root")))
    several = (placed.groupBy("posting").agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
               .where("least != greatest").select("posting"))
    return store(placed.join(several, "posting"), "grouped_postings")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per input row: doc_id, row_key, n_shingles, and its group's component_id and first_key.

    ``first_key`` is the row_key of the group's first row by doc_id, rows
    without one last. Texts without words have neither.
    """
    row_key = F.xxhash64("doc_id", "text")
    rows = store(docs.select("doc_id", row_key.alias("row_key"), described(F.col("text"), size).alias("set"))
                 .select("doc_id", "row_key", "set.*"), "signatures")
    nodes = store(rows.where("content is not null").groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"),
        F.min("n_shingles").alias("n"), F.first("signature").alias("signature")), "nodes")

    # Sets so small that one more shingle breaks the similarity only equal each other.
    values = [F.xxhash64(F.lit(n), *[F.get("signature", at) for at in together])
              for n, together in enumerate(posted_coordinates(matches_needed(percent)))]
    postings = nodes.where(100 * F.col("n") >= percent * (F.col("n") + 1)).select("content", F.explode(F.array(*values)).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    rarest = F.array_sort(F.collect_list(F.struct("length", "posting")))
    looked_up = store(postings.join(shared, "posting").groupBy("content").agg(rarest.alias("rarest"))
                      .select("content", F.posexplode("rarest.posting").alias("at", "posting")), "postings")

    sets = ShingleSets(docs, nodes, size)
    # Each posting has a leader of its own, so that members of a large group meet several. This is
    # repeated with new leaders as long as it joins a fair share of the groups that still meet.
    groups = nodes.select(F.col("content").alias("node"), F.col("content").alias("root")).limit(0)
    apart, turn = in_groups(looked_up, groups), 0
    while True:
        meeting = apart.select("root").distinct().count()
        leader = F.min(F.struct(F.xxhash64("content", "posting", F.lit(turn)).alias("turn"), "content", "root"))
        leaders = apart.groupBy("posting").agg(leader.alias("leader"))
        led = (apart.where(F.col("at") < LED).join(leaders, "posting").where("root != leader.root")
               .select("content", F.col("leader.content").alias("other")).distinct())
        best = F.slice(F.sort_array(F.collect_list(F.struct("matches", "other")), asc=False), 1, 2)
        led = (plausible(led, nodes, percent).groupBy("content").agg(best.alias("best"))
               .select("content", F.explode("best.other").alias("other")))
        links = store(confirmed(led, sets, percent), "links")
        if links.isEmpty():
            break
        groups = connected(groups.toDF("content", "other").unionByName(links))
        apart, turn = in_groups(looked_up, groups), turn + 1
        if apart.select("root").distinct().count() > 0.9 * meeting:
            break

    # What is still apart but shares a posting is compared in full.
    met = apart.select("posting", "root").distinct()
    between = met.join(met.withColumnRenamed("root", "other_root"), "posting").where("root < other_root")
    other = apart.select("posting", F.col("content").alias("other"), F.col("root").alias("other_root"))
    rest = (between.join(apart, ["posting", "root"]).join(other, ["posting", "other_root"])
            .select("content", "other").distinct())
    links = confirmed(plausible(rest, nodes, percent).select("content", "other"), sets, percent)
    groups = connected(groups.toDF("content", "other").unionByName(links))

    named = (nodes.select("content", "first").join(groups.withColumnRenamed("node", "content"), "content", "left")
             .withColumn("root", F.coalesce("root", "content")))
    first = named.groupBy("root").agg(F.min("first").alias("group_first"))
    named = named.join(first, "root").select("content", F.col("group_first.doc_id").alias("component_id"),
                                             F.col("group_first.row_key").alias("first_key"))
    return rows.join(named, "content", "left").select("doc_id", "row_key", "n_shingles", "component_id", "first_key")


def find_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` of their union in common.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (true for the document that gives its group the id).
    Null, empty and blank texts link with nothing. Rows without doc_id take part
    but never name a group that has an id; rows repeating a doc_id are kept
    together. An empty table gives an empty result.
    """
    return (_grouped(docs, size, percent)
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    It is a row with the group's smallest doc_id, or any one where a group has
    no doc_id at all. Only texts decide what is a group: different texts stay,
    also without doc_id or with the same one. Texts without words are in no
    group and all stay.
    """
    special = (_grouped(docs, size, percent).where("first_key is not null")
               .groupBy(F.col("row_key").alias("_key"))
               .agg(F.max(F.col("row_key") == F.col("first_key")).alias("_stays"), (F.count("*") > 1).alias("_repeated"))
               .where("_repeated or not _stays"))
    left = (docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(special, F.col("_row") == F.col("_key"), "left")
            .where(F.coalesce("_stays", F.lit(True))))
    repeated = F.coalesce("_repeated", F.lit(False))
    return left.where(~repeated).select(*docs.columns).unionByName(
        left.where(repeated).dropDuplicates(["_row"]).select(*docs.columns))

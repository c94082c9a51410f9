"""Removal of passages that repeat across a corpus, by sliding runs of sentences.

From every sentence on, and back from every sentence, the shortest run of
sentences that is long enough to be a passage is hashed. Runs that occur more
than once anywhere are found by a count over all hashes; the first occurrence,
by doc_id and place, stays, and every sentence that another one covers goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.tables import store

#: A run ends once it has LEAST_WORDS, and SENTENCES or else MOST_WORDS.
SENTENCES, LEAST_WORDS, MOST_WORDS = 3, 25, 40
#: White space after a closing sign, or a line's end.
BREAK = re.compile(r"(?<=[.!?])\s+|\n\s*")
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def sentence_starts(text: str) -> list[int]:
    """Where each sentence starts, and the text's end; white space belongs to the sentence before it."""
    return sorted({0, len(text), *(m.end() for m in BREAK.finditer(text))})


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]), dtype=np.uint64)


def runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end of each run; equal runs of words have equal hashes."""
    import xxhash

    starts = sentence_starts(text or "")
    sentences = [text[a:b].split() for a, b in zip(starts, starts[1:])]
    count = len(sentences)
    words = np.concatenate([[0], np.cumsum(list(map(len, sentences)), dtype=np.int64)]).astype(np.int64)
    if words[-1] < LEAST_WORDS:
        none = np.zeros(0, np.int64)
        return none, none, none
    each = np.array([xxhash.xxh3_64_intdigest(" ".join(s)) if s else 0 for s in sentences], np.uint64)
    places = np.arange(count)
    enough = np.maximum(np.searchsorted(words, words[:-1] + LEAST_WORDS),
                        np.minimum(places + SENTENCES, np.searchsorted(words, words[:-1] + MOST_WORDS)))
    back = np.minimum(np.searchsorted(words, words[1:] - LEAST_WORDS, "right") - 1,
                      np.maximum(places + 1 - SENTENCES, np.searchsorted(words, words[1:] - MOST_WORDS, "right") - 1))
    first, end = np.concatenate([places, back]), np.concatenate([enough, places + 1])
    real = (first >= 0) & (end <= count)
    first, end = np.unique(np.stack([first[real], end[real]]), axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * powers(BASE, count)[:-1], dtype=np.uint64)])
    return ((sums[end] - sums[first]) * powers(INVERSE, count)[first]).view(np.int64), first, end


def without(text: str | None, gone: list[tuple[int, int]]) -> str | None:
    """The text less the sentences from each first to each end."""
    starts = sentence_starts(text)
    kept = np.ones(len(starts), bool)
    for first, end in gone:
        kept[first:end] = False
    return "".join(text[a:b] for a, b, k in zip(starts, starts[1:], kept) if k)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every passage but its first occurrence.

    ``docs`` needs doc_id and text. Returns the input rows with all their
    columns; text is what is left, and n_removed (characters cut) replaces a
    column of that name. Null texts stay null, and texts shorter than a passage
    stay as they are. Rows that repeat both doc_id and text are one document
    and stay alike; a null doc_id comes before all others.
    """
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([[{"run": int(h), "first": int(a), "end": int(b)} for h, a, b in zip(*runs(t))]
                             for t in series], dtype=object)

    docs = docs.drop("n_removed")
    row_key = F.xxhash64("doc_id", "text")
    spans = F.pandas_udf(find, "array<struct<run:long,first:int,end:int>>")("text")
    found = store(docs.select("doc_id", row_key.alias("row_key"), F.explode(spans).alias("span"))
                  .select("doc_id", "row_key", "span.*"), "runs")
    repeated = found.groupBy("run").agg(F.count("*").alias("uses")).where("uses > 1").select("run")
    copies = store(found.join(repeated, "run").distinct(), "repeated_runs")
    place = F.struct("doc_id", "row_key", "first")
    earliest = copies.groupBy("run").agg(F.min(place).alias("earliest"))
    gone = (copies.join(earliest, "run").where(~place.eqNullSafe(F.col("earliest")))
            .groupBy("row_key").agg(F.collect_set(F.struct("first", "end")).alias("_gone")))

    def cut(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in columns:
            yield pd.Series([t if s is None else without(t, [(x["first"], x["end"]) for x in s])
                             for t, s in zip(texts, spans)], dtype=object)

    marked = docs.withColumn("_row", row_key).join(gone.withColumnRenamed("row_key", "_row"), "_row", "left")
    rest = F.pandas_udf(cut, "string")("text", "_gone")
    return (marked.withColumn("_rest", rest)
            .withColumn("n_removed", F.coalesce(F.length("text") - F.length("_rest"), F.lit(0)).cast("long"))
            .withColumn("text", F.col("_rest")).select(*docs.columns, "n_removed"))

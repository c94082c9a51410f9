"""Token ids in binary files, with constant-time access by document key.

Documents are written in order of their key, dealt to files by key ranges. Ids
lie end to end, two little-endian bytes each (four for vocabularies beyond
65,536), and every document ends with the end id. After them comes an
index: a minimal perfect hash of the file's keys. A key's slot holds its
fingerprint, to recognise keys that are not there, and which documents are its.

Spark writes the files through its own committed output, so a failed or repeated
task leaves no partial file, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecast.llm.bpe import RunEncoder
from featurecast.llm.tables import store
from featurecast.llm.word_runs import RunIds

MAGIC = 0x4B455931
#: Mean number of keys that share a displacement.
KEYS_PER_GROUP = 4
#: The key of rows without doc_id.
NO_KEY = -(1 << 63)


def hashed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64-bit hash of each key under a seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A displacement per group of keys, by which ``slots`` sends all distinct keys to different slots."""
    groups = max(1, -(-len(keys) // KEYS_PER_GROUP))
    group = (hashed(keys, 0) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=groups)
    starts = np.cumsum(sizes) - sizes
    shifts, taken = np.zeros(groups, np.uint32), np.zeros(len(keys), bool)
    for g in np.argsort(-sizes, kind="stable"):
        own = keys[order[starts[g]:starts[g] + sizes[g]]]
        if not len(own):
            break
        first = 1
        while True:
            tries = np.arange(first, first + 64, dtype=np.uint64)
            found = (hashed(own[None, :], tries[:, None]) % np.uint64(len(keys))).astype(np.int64)
            sorted_slots = np.sort(found, axis=1)
            free = ~taken[found].any(axis=1) & (np.diff(sorted_slots, axis=1) > 0).all(axis=1)
            if free.any():
                shifts[g] = tries[free.argmax()]
                taken[found[free.argmax()]] = True
                break
            first += 64
    return shifts


def slots(keys: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    group = (hashed(keys, 0) % np.uint64(len(shifts))).astype(np.int64)
    return (hashed(keys, shifts[group]) % np.uint64(size)).astype(np.int64)


ENTRY = np.dtype([("mark", "<u8"), ("first", "<u4"), ("count", "<u4")])


def segment(keys: np.ndarray, lengths: np.ndarray, payload: bytes, width: int) -> bytes:
    """Ids of documents in key order with their index; repeated keys share a slot.

    Layout: a head of eight 32-bit numbers (magic, width of an id, groups,
    slots, documents, zero, payload bytes in two words), the payload, one
    displacement a group, one entry a slot, document ends and keys.
    """
    own, first, count = np.unique(keys, return_index=True, return_counts=True)
    shifts = perfect_hash(own)
    at = slots(own, shifts, len(own))
    entries = np.zeros(len(own), ENTRY)
    entries["mark"][at], entries["first"][at], entries["count"][at] = hashed(own, MAGIC), first, count
    size = len(payload)
    head = np.array([MAGIC, width, len(shifts), len(own), len(keys), 0, size & 0xFFFFFFFF, size >> 32], "<u4")
    return b"".join([head.tobytes(), payload, shifts.astype("<u4").tobytes(), entries.tobytes(),
                     np.cumsum(lengths).astype("<u8").tobytes(), keys.astype("<i8").tobytes()])


class KeyedIds:
    """The ids of one segment by document key; ``end`` is where the segment ends in the file."""

    def __init__(self, data: bytes, start: int = 0):
        magic, width, groups, size, rows, _, low, high = map(int, np.frombuffer(data, "<u4", 8, start))
        if magic != MAGIC:
            raise ValueError("no token ids at this place")
        at = start + 32
        self.ids = np.frombuffer(data, f"<u{width}", (low | high << 32) // width, at)
        at += low | high << 32
        self.shifts = np.frombuffer(data, "<u4", groups, at)
        self.entries = np.frombuffer(data, ENTRY, size, at := at + 4 * groups)
        self.ends = np.frombuffer(data, "<u8", rows, at := at + ENTRY.itemsize * size).astype(np.int64)
        self.keys = np.frombuffer(data, "<i8", rows, at := at + 8 * rows)
        self.end = at + 8 * rows

    def get(self, key: int) -> list[tuple[int, np.ndarray]]:
        """Start and ids of each document with this key; none if the key is not there."""
        if not len(self.entries):
            return []
        wanted = np.array([key], np.int64)
        entry = self.entries[slots(wanted, self.shifts, len(self.entries))[0]]
        if entry["mark"] != hashed(wanted, MAGIC)[0]:
            return []
        out = []
        for row in range(int(entry["first"]), int(entry["first"]) + int(entry["count"])):
            start = int(self.ends[row - 1]) if row else 0
            out.append((start, self.ids[start:int(self.ends[row])]))
        return out


def segments(data: bytes) -> Iterator[KeyedIds]:
    """All segments of a file; the writer puts one line feed after each."""
    at = 0
    while at < len(data):
        found = KeyedIds(data, at)
        yield found
        at = found.end + 1


def library_ids(definition: str, width: int):
    """Encoder of many runs at once with the tokenizers library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(runs: list[bytes]) -> list[bytes]:
        out = []
        for start in range(0, len(runs), 2000):
            part = [r.decode("utf-8") for r in runs[start:start + 2000]]
            whole = tokenizer.encode("\n".join(part), add_special_tokens=False)
            ends = np.cumsum([len(p) + 1 for p in part])
            starts = np.array([span[0] for span in whole.offsets], np.int64)
            ids, cuts = np.array(whole.ids, f"<u{width}").tobytes(), np.searchsorted(starts, ends) * width
            out += [ids[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
        return out

    return encode


class Stems:
    """Encodes runs that differ only in case or in the signs after them once.

    Holds for vocabularies that lower-case, and that cut words between letters
    or digits and signs. Runs that may hold a special token stay whole.
    """

    SIGNS = b"!#$%&)*,.:;?]}"

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 500_000):
        self.encode, self.limit, self.known = encode, limit, {b"": b""}

    @staticmethod
    def allowed(definition: str) -> bool:
        rules = json.loads(definition)
        return (json.dumps(RunEncoder.WORDS) in definition and '"Lowercase"' in json.dumps(rules["normalizer"])
                and all(t["content"].startswith("<") for t in rules["added_tokens"]))

    def cut(self, run: bytes) -> tuple[bytes, bytes]:
        """The run's stem, which ends in a Latin letter or digit, and the signs after it."""
        stem = run.rstrip(self.SIGNS)
        if b"<" in run or not stem[-1:].isalnum():
            return run, b""
        # Accents may combine with small letters alone.
        return stem.lower() if stem.isascii() else stem, run[len(stem):]

    def __call__(self, runs: list[bytes]) -> list[bytes]:
        parts = [self.cut(run) for run in runs]
        if len(self.known) > self.limit:
            self.known = {b"": b""}
        new = list({part for pair in parts for part in pair}.difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        return [self.known[stem] + self.known[signs] for stem, signs in parts]


@functools.lru_cache(maxsize=1)
def worker_ids(definition: str, width: int) -> RunIds:
    """Encoder of whole texts, which a worker keeps for its later tasks."""
    encode = library_ids(definition, width)
    return RunIds(Stems(encode) if Stems.allowed(definition) else encode, limit=500_000)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 2, file_bytes: int = 16 << 20) -> None:
    """Write the ids of every document under ``path``, about ``file_bytes`` of ids a file.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts are
    empty documents, which hold only the end id. Rows without doc_id come
    first, under the smallest long as key. Repeated doc_ids are all written.
    """
    rules = json.loads(definition)
    width = 2 if len(rules["model"]["vocab"]) + len(rules["added_tokens"]) <= 1 << 16 else 4
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_KEY)).cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Text takes about two bytes for each byte of two-byte ids.
    ranges = docs.repartitionByRange(int(max(1, -(-size // (2 * file_bytes)))), "doc_id", F.xxhash64("text"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = worker_ids(definition, width), end_id.to_bytes(width, "little")
        keys, parts, held = [], [], 0

        def written() -> pd.DataFrame:
            lengths = np.array([len(p) // width for p in parts])
            payload = b"".join(parts)
            parts.clear()  # not held beside the file's bytes
            return pd.DataFrame({"value": [segment(np.array(keys, np.int64), lengths, payload, width)]})

        for frame in frames:
            for key, ids in zip(frame["doc_id"], words.texts(frame["text"])):
                keys.append(key)
                parts.append(ids + end)
                held += len(ids)
                if held > 2 * file_bytes:  # a range that a few keys fill
                    yield written()
                    keys, parts, held = [], [], 0
        if keys:
            yield written()

    files = ranges.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInPandas(encode, "value binary")
    # The text writer passes bytes on as they are.
    files.select(F.col("value").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Each document is looked up by its key. The checksum is taken over its ids as
    little-endian 32-bit numbers. Files are numbered in key order.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, data in zip(frame["file"], frame["content"]):
                before = 0
                for part in segments(data):
                    rows = [(number, int(key), before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for key in dict.fromkeys(part.keys.tolist()) for start, ids in part.get(key)]
                    before += len(part.ids)
                    yield pd.DataFrame(rows, columns=["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = (spark.read.format("binaryFile").load(path).where("length > 0")
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content"))
    rows = store(files.mapInPandas(read, "file long, doc_id long, start long, n_tokens long, ids_crc32 long"), "read_ids")
    # One row a file, so that this window stays small.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("own"))
    before = totals.select("file", (F.sum("own").over(Window.orderBy("file")) - F.col("own")).alias("before"))
    return rows.join(before, "file").select(
        F.nullif("doc_id", F.lit(NO_KEY)).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32")

"""Byte-pair encoding and decoding of whole texts.

The vocabulary is a tokenizer file whose model is BPE with an end-of-word
suffix. Its own rules clean the text and cut it into words; the merging is done
here. A short word keeps its part boundaries in one small array beside the rank
of each adjacent pair: the smallest rank is found by a scan, its boundary is
deleted, and only the two neighbouring ranks are looked up again. This runs for
many short words at once, one row of the arrays for each. Long words use a heap
over the same boundaries, so that no text costs quadratic time.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurecast.llm.word_runs import RunIds

#: The longest word that is merged by scanning.
SCANNED_PARTS = 24
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    from tokenizers.pre_tokenizers import ByteLevel

    own, others = [], []
    for symbol in sorted(ByteLevel.alphabet()):
        (own if ord(symbol) < 256 else others).append(symbol)
    spare = iter(others)
    return [chr(b) if chr(b) in own else next(spare) for b in range(256)]


class WordMerger:
    """Merges of one vocabulary over the symbols of words."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        pairs = [tuple(m) if isinstance(m, (list, tuple)) else tuple(m.split(" ")) for m in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank, self.merged = (np.array([v[i] for v in self.ranks.values()], np.int32)[order] for i in (0, 1))
        symbols = byte_symbols()
        self.inner = np.array([vocabulary.get(s, -1) for s in symbols], np.int32)
        self.final = np.array([vocabulary.get(s + suffix, -1) for s in symbols], np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each adjacent pair and the id it merges to."""
        pairs = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        real = (self.keys[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(real, self.rank[at], NO_RANK), self.merged[at]

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has, from the words' bytes in a row and their lengths."""
        if not len(lengths):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        flat, last = self.inner[data], np.cumsum(lengths) - 1
        flat[last] = self.final[data[last]]
        starts, counts = np.cumsum(lengths) - lengths, lengths.copy()
        for width in (4, 8, 12, SCANNED_PARTS):
            rows = np.flatnonzero((lengths <= width) & (lengths > (width - 4 if width < SCANNED_PARTS else 12)))
            if len(rows):
                self._scan(flat, starts[rows], lengths[rows], counts, rows, width)
        for row in np.flatnonzero(lengths > SCANNED_PARTS):
            parts = self._heap(flat[starts[row]:starts[row] + lengths[row]].tolist())
            flat[starts[row]:starts[row] + len(parts)], counts[row] = parts, len(parts)
        kept = np.arange(len(flat)) - np.repeat(starts, lengths) < np.repeat(counts, lengths)
        return flat[kept], counts

    def _scan(self, flat, starts, lengths, counts, rows, width: int) -> None:
        """Merge words of up to ``width`` symbols, leaving each one's ids at its start in ``flat``."""
        column = np.arange(width + 1)
        parts = flat[np.minimum(starts[:, None] + column, len(flat) - 1)]
        parts[column >= lengths[:, None]] = -1
        ranks, merged = self.look_up(parts[:, :-1], parts[:, 1:])
        lengths = lengths.copy()
        while len(rows):
            at, every = ranks.argmin(axis=1), np.arange(len(rows))
            done = ranks[every, at] == NO_RANK
            if done.any():
                inside = column < lengths[done, None]
                flat[(starts[done, None] + column)[inside]] = parts[done][inside]
                counts[rows[done]] = lengths[done]
                rows, starts, lengths, at, parts, ranks, merged = (
                    x[~done] for x in (rows, starts, lengths, at, parts, ranks, merged))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            parts[every, at] = merged[every, at]
            rest = np.minimum(column + (column > at[:, None]), width)  # without the boundary after ``at``
            parts = np.take_along_axis(parts, rest, axis=1)
            parts[:, -1] = -1
            lengths -= 1
            rest = np.minimum(column[:-1] + (column[:-1] > at[:, None]), width - 1)
            ranks, merged = np.take_along_axis(ranks, rest, axis=1), np.take_along_axis(merged, rest, axis=1)
            ranks[:, -1] = NO_RANK
            ranks[every, at], merged[every, at] = self.look_up(parts[every, at], parts[every, at + 1])
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before], merged[inner, before] = self.look_up(parts[inner, before], parts[inner, before + 1])

    def _heap(self, parts: list[int]) -> list[int]:
        rank, count = self.ranks.get, len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        waiting = [(r[0], at, pair, r[1]) for at, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair))]
        heapq.heapify(waiting)
        while waiting:
            _, at, (left, right), merged = heapq.heappop(waiting)
            gone = after[at]
            if parts[at] != left or gone >= count or parts[gone] != right:
                continue  # a neighbour was merged meanwhile
            parts[at], parts[gone], after[at] = merged, None, after[gone]
            if after[at] < count:
                before[after[at]] = at
            for start, end in ((before[at], at), (at, after[at])):
                if start >= 0 and end < count and (r := rank((parts[start], parts[end]))):
                    heapq.heappush(waiting, (r[0], start, (parts[start], parts[end]), r[1]))
        return [p for p in parts if p is not None]


class RunEncoder:
    """Ids of runs without ASCII white space.

    Most runs hold only Latin letters, digits and signs, for which cleaning is
    lower-casing and cutting one fixed pattern; the vocabulary file must state
    that pattern. All others go through the vocabulary's own rules.
    """

    #: Letters, a single digit, or other signs, with English endings cut off at their apostrophe.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    OTHER_SCRIPTS = re.compile("[^\0-\u024f]")

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        rules, whole = json.loads(definition), Tokenizer.from_str(definition)
        model = rules["model"]
        self.clean, self.cut = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self.latin = regex.compile("\n|" + self.WORDS.replace(r"\s", r" \t-\r\x85\xa0")).findall
        if json.dumps(self.WORDS) not in definition:
            self.OTHER_SCRIPTS = re.compile("")  # another pattern: leave all runs to the vocabulary's rules
        self.merger = WordMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        symbols = byte_symbols()
        self.byte_of = np.zeros(max(map(ord, symbols)) + 1, np.uint8)
        self.byte_of[list(map(ord, symbols))] = np.arange(256)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def __call__(self, runs: list[bytes]) -> list[bytes]:
        texts = b"\n".join(runs).decode("utf-8").split("\n") if runs else []
        out, plain, latin = [b""] * len(texts), [], []
        for i, text in enumerate(texts):
            if "<" in text and self.specials.search(text):
                out[i] = self._with_specials(text)
            elif self.OTHER_SCRIPTS.search(text):
                plain.append(i)
            else:
                latin.append(i)
        if latin:
            words = self.latin("\n".join([texts[i] for i in latin]).lower())
            codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            wide = np.cumsum(1 + (codes > 0x7f) + (codes > 0x7ff))
            lengths = np.diff(wide[ends - 1], prepend=0) if len(ends) else ends
            data = np.frombuffer("".join(words).encode("utf-8"), np.uint8)
            breaks = codes[ends - 1] == 10 if len(ends) else np.zeros(0, bool)
            ids, counts = self.merger.merge(data[data != 10], lengths[~breaks])
            before = np.flatnonzero(breaks) - np.arange(breaks.sum())  # words before each break
            self._deal(out, latin, ids, np.append(before, len(counts)), counts)
        if plain:
            cut = [[word for word, _ in self.cut(self.clean(texts[i]))] for i in plain]
            words = [word for own in cut for word in own]
            codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            ids, counts = self.merger.merge(self.byte_of[codes], np.fromiter(map(len, words), np.int64, len(words)))
            self._deal(out, plain, ids, np.cumsum(list(map(len, cut))), counts)
        return out

    @staticmethod
    def _deal(out: list[bytes], to: list[int], ids: np.ndarray, words_before: np.ndarray, counts: np.ndarray) -> None:
        """Give each run its slice of the ids, from the number of words up to its end."""
        ends = np.concatenate([[0], np.cumsum(counts)])[words_before] * 4
        data, start = ids.astype("<u4").tobytes(), 0
        for i, end in zip(to, ends.tolist()):
            out[i], start = data[start:end], end

    def _with_specials(self, text: str) -> bytes:
        out, at = b"", 0
        for found in [*self.specials.finditer(text), None]:
            between = text[at:found.start() if found else len(text)]
            out += self([between.encode("utf-8")])[0] if between else b""
            if found:
                out, at = out + np.array([self.special[found[0]]], "<u4").tobytes(), found.end()
        return out


def token_names(definition: str) -> list[str]:
    """The token of each id; ids that no token has are empty."""
    rules = json.loads(definition)
    known = dict(rules["model"]["vocab"]) | {t["content"]: t["id"] for t in rules["added_tokens"]}
    names = [""] * (max(known.values()) + 1)
    for token, number in known.items():
        names[number] = token
    return names


def decode_ids(ids: bytes, names: list[str]) -> str:
    """Tokens of the ids, one space between them, as a vocabulary without a decoder gives them."""
    return " ".join(map(names.__getitem__, memoryview(ids).cast("I")))


def read_definition(path: str) -> str:
    """The tokenizer file's text; only BPE files with an end-of-word suffix and no decoder are taken."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rules = json.loads(definition)
    if rules["model"]["type"] != "BPE" or not rules["model"].get("end_of_word_suffix") or rules.get("decoder"):
        raise ValueError(f"{path} is not a BPE vocabulary with word ends and without a decoder")
    return definition


def encoded(text: Column, definition: str) -> Column:
    """Ids of each text as binary, four little-endian bytes an id; null texts count as empty."""

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = RunIds(RunEncoder(definition))
        for series in texts:
            yield pd.Series(list(words.texts(series)), dtype=object)

    return F.pandas_udf(encode, "binary")(text)


def encoded_and_decoded(text: Column, definition: str) -> Column:
    """A struct of each text's ids, as ``encoded`` gives them, and the text decoded from those ids."""

    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, names = RunIds(RunEncoder(definition)), token_names(definition)
        for series in texts:
            ids = list(words.texts(series))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series([decode_ids(i, names) for i in ids], dtype=object)})

    return F.pandas_udf(both, "ids binary, decoded string")(text)

"""Language identification with error-correcting output codes.

Every language gets a binary codeword. For each bit a linear classifier over
hashed character n-grams (one to three letters, with word edges) predicts
which half of the languages a text belongs to. A text gets the language whose
codeword loses least against the predicted bits, each bit weighted by how
reliable its classifier proved; a close second marks the text as ambiguous.

Training reads a bounded sample of labelled rows (``sample_rows``), brought to
the driver as fixed-width count vectors, so its size does not depend on the
corpus or on text lengths. Prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # buckets x bits
    bias: np.ndarray  # bits
    trust: np.ndarray  # bits: weight of each bit's loss, summing to 1


class NgramCounter:
    """Counts the hashed one- to three-letter runs of a text, with word edges.

    Everything that is not a letter is an edge. Texts are taken whole, in pieces
    of ``piece`` characters that share their border runs, so memory stays bounded.
    """

    def __init__(self, bits: int, piece: int = 1 << 20):
        self.bits, self.piece = bits, piece
        self.kind = np.zeros(0x110000, np.uint8)  # of code points seen so far: 1 letter, 2 other

    def letters(self, text: str) -> np.ndarray:
        """Code points of the lower-cased text, 0 for all that are not letters."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kind[codes]
        if not kinds.all():
            for code in np.unique(codes[kinds == 0]):
                self.kind[code] = 1 if chr(code).isalpha() else 2
            kinds = self.kind[codes]
        return np.where(kinds == 1, codes, np.uint32(0))

    def counts(self, text: str) -> np.ndarray:
        size, shift = 1 << self.bits, np.uint32(32 - self.bits)
        total = np.zeros(size + 1)
        for start in range(0, len(text), self.piece):
            own = text[max(0, start - 2):start + self.piece]
            last = self.letters(own + " " if start + self.piece >= len(text) else own)
            if start == 0:
                last = np.concatenate([np.zeros(2, np.uint32), last])
            first, middle, last = last[:-2], last[1:-1], last[2:]
            one = last * np.uint32(2654435761)
            two = one + middle * np.uint32(2246822519) + np.uint32(374761393)
            three = two + first * np.uint32(3266489917) + np.uint32(668265263)
            for hashed, counted in ((one, last > 0), (two, (middle | last) > 0), (three, middle > 0)):
                total += np.bincount(np.where(counted, hashed >> shift, np.uint32(size)), minlength=size + 1)
        return total[:-1]


def codewords(count: int, bits: int = 31, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``count`` languages.

    Up to six languages get every distinct split into two halves; more get the
    best-separated of many random codes.
    """
    if count < 2:
        return np.ones((count, 1))
    if count <= 6:
        splits = range(1, 2 ** (count - 1))
        return np.array([[1 if lang and split >> (lang - 1) & 1 else -1 for split in splits]
                         for lang in range(count)], dtype=float)
    rng, best, reach = np.random.default_rng(seed), None, -1
    width = max(bits, 4 * int(np.ceil(np.log2(count))))
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], size=(count, width))
        code[0, np.abs(code.sum(axis=0)) == count] *= -1  # a bit has to tell languages apart
        apart = width - (code @ code.T)[~np.eye(count, dtype=bool)].max()
        if apart > reach:
            best, reach = code, apart
    return best


def _count_vectors(bits: int):
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = NgramCounter(bits)
        for series in texts:
            found = (counter.counts(text) for text in series)
            yield pd.Series([(c / max(1, c.sum())).astype(np.float32).tobytes() for c in found], dtype=object)

    return F.pandas_udf(counted, "binary")


def train(labelled: DataFrame, sample_rows: int = 2000, bits: int = 12, ridge: float = 1e-5) -> LanguageModel:
    """Fit the bit classifiers on rows of (text, lang).

    At most about ``sample_rows`` rows are used, the same number for each
    language as far as it has them, picked by a hash of the text. Copies count
    once. Rows without text or language teach nothing; with none left, the model knows no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1 << bits, 1)), np.zeros(1), np.ones(1))
    share = sample_rows / len(languages)
    wanted = F.lit(0.0)
    for lang in languages:
        wanted = F.when(F.col("lang") == lang, F.lit(min(1.0, share / counts[lang]))).otherwise(wanted)
    position = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = (rows.where(position < wanted).distinct().select("lang", _count_vectors(bits)("text").alias("counts"))
              .limit(2 * sample_rows).toPandas())
    if sample.empty:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1 << bits, 1)), np.zeros(1), np.ones(1))
    sample = sample.sort_values(["lang", "counts"]).reset_index(drop=True)
    languages = sorted(set(sample["lang"]))
    codes = codewords(len(languages))
    x = np.frombuffer(b"".join(sample.pop("counts")), np.float32).reshape(len(sample), -1)
    label = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    target = codes[label]
    weight = (len(label) / len(languages) / np.bincount(label, minlength=len(languages)))[label]

    def fit(use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = (weight[use] / weight[use].sum()).astype(np.float32)
        a = x[use]
        mean, goal = w @ a, w @ target[use]
        root = np.sqrt(w)[:, None]
        a -= mean
        a *= root
        solved = a.T @ np.linalg.solve((a @ a.T).astype(float) + ridge * np.eye(len(a)), root * (target[use] - goal))
        return solved, goal - mean @ solved

    check = np.arange(len(label)) % 5 == 0
    trust = np.ones(codes.shape[1])
    if len(set(label[~check])) == len(languages) and check.any():
        solved, bias = fit(~check)
        trust = np.maximum(0.05, ((x[check] @ solved + bias) * target[check] > 0).mean(axis=0) - 0.5)
    weights, bias = fit(np.ones(len(label), bool))
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum())


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[int, float, float]:
    """Nearest codeword, its probability, and the runner-up's."""
    loss = np.square(1 - np.clip(margins, -1, 1) * model.codes) @ model.trust
    likely = np.exp(-4 * (loss - loss.min()))
    likely /= likely.sum()
    order = np.argsort(-likely, kind="stable")
    return int(order[0]), float(likely[order[0]]), float(likely[order[1]]) if len(order) > 1 else 0.0


def predicted_language(model: LanguageModel, text: Column, ambiguous_within: float = 0.1) -> Column:
    """A struct of lang_pred, score (0 to 1) and ambiguous for each text.

    Texts that are null or hold no letter, and all texts of a model that knows
    no language, get ``und`` with score 0. ``ambiguous`` is true where two
    languages' probabilities differ by less than ``ambiguous_within``.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = NgramCounter(len(model.weights).bit_length() - 1)
        for series in texts:
            out = []
            for value in series:
                counts = counter.counts(value or "")
                if not model.languages or not counts.any():
                    out.append((UNDETERMINED, 0.0, False))
                    continue
                best, first, second = decode(model, counts @ model.weights / counts.sum() + model.bias)
                out.append((model.languages[best], first, first - second < ambiguous_within))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "ambiguous"])

    return F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that never teaches a model; rows without id belong to neither part."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Predict the language of every document from the labels of four fifths of them.

    ``docs`` needs doc_id, text and lang; other columns are ignored. Returns one
    row per input row, repeated rows included: doc_id, held_out, lang_pred,
    score, ambiguous. Null texts and texts without letters get ``und``.
    """
    model = train(docs.where(~held_out()), sample_rows)
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        predicted_language(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous"))

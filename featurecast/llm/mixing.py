"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are), and normalised. Bisection finds the
exponent that meets a target entropy of the weights, or the most even weights
that repeat no source more often than a limit.

The weights are then realised within a token budget. Each source's documents
fall into ``BLOCKS`` blocks by hash; every epoch over a source goes through a
new permutation of its blocks, and the budget ends the last epoch: in the block
that crosses it, documents are taken in finer blocks. Only totals of sources
and blocks are gathered, never documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecast.llm.tables import store

BLOCKS = 256
SEED = 20


def tempered(shares: list[float], exponent: float) -> list[float]:
    raised = [s ** exponent if s > 0 else 0.0 for s in shares]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def find_exponent(shares: list[float], budget_share: float = 1.0, max_repeats: float | None = None,
                  target_entropy: float | None = None) -> float:
    """The exponent that meets the target entropy, and in any case the limit on repeats.

    ``budget_share`` is the budget over all tokens there are. A target beyond
    what the sources allow gives the nearest exponent between 0 and 1.
    """

    def too_even(exponent: float) -> bool:
        weights = tempered(shares, exponent)
        repeats = max(w * budget_share / s for w, s in zip(weights, shares) if s > 0)
        return ((max_repeats is not None and repeats > max_repeats)
                or (target_entropy is not None and entropy(weights) > target_entropy))

    if not any(shares) or not too_even(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def _turn(source: str, epoch: Column, block: str) -> Column:
    """Where a block comes in an epoch's permutation."""
    return F.xxhash64(F.lit(SEED), epoch, F.col(source), F.col(block))


def _cut(blocks: DataFrame) -> DataFrame:
    """Per source, the turn at which ``wanted`` tokens are crossed, and what is still wanted there."""
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1))
    run = blocks.withColumn("before", F.coalesce(before, F.lit(0)))
    return (run.where("before < wanted").groupBy("source")
            .agg(F.max(F.struct("turn", (F.col("wanted") - F.col("before")).alias("rest"), "tokens")).alias("cut"))
            .select("source", "cut.*"))


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """The documents of a mixture, one row for each time a document is used.

    ``docs`` needs doc_id, text and source; all columns are kept, and n_tokens
    (words between white space), epoch (from 0), turn (order of its block in
    the epoch) and weight (of its source) replace columns of those names. The
    budget is in tokens and defaults to all there are. Null sources are one
    source. Null and empty texts have no tokens and follow their block; a
    source without any tokens is used once, with weight 0. An empty table gives
    an empty mixture.
    """
    n_tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    place = F.xxhash64("doc_id", "text")
    docs = docs.drop("n_tokens", "epoch", "turn", "weight")
    # The documents' own columns travel in a struct, where their names clash with none of these.
    placed = docs.select(F.struct(*docs.columns).alias("doc"), n_tokens.alias("n_tokens"), F.pmod(place, F.lit(BLOCKS)).alias("_block"),
                         F.pmod(F.floor(place / BLOCKS), F.lit(BLOCKS)).alias("_part"))
    parts = store(placed.select(F.coalesce("doc.source", F.lit("")).alias("source"), F.col("doc.source").isNull().alias("none"),
                                "n_tokens", "_block", "_part")
                  .groupBy("source", "none", "_block", "_part").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    # A source is named by its text and whether it is null, so that null and empty sources stay apart.
    parts = parts.withColumn("source", F.concat(F.when(F.col("none"), "0").otherwise("1"), "source"))
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    everything = sum(totals.values())
    names = sorted(totals)
    shares = [totals[n] / everything if everything else 0.0 for n in names]
    budget = everything if budget is None else budget
    exponent = find_exponent(shares, budget / everything if everything else 1.0, max_repeats, target_entropy)
    weights = tempered(shares, exponent) if everything else [0.0] * len(names)

    spark = docs.sparkSession
    plan = []
    for name, weight in zip(names, weights):
        epochs, rest = divmod(round(weight * budget), totals[name]) if totals[name] else (1, 0)
        plan.append((name, float(weight), int(epochs), int(rest)))
    plan = spark.createDataFrame(plan, "source string, weight double, epochs long, wanted long")
    blocks = (parts.groupBy("source", "_block").agg(F.sum("tokens").alias("tokens")).join(plan, "source")
              .withColumn("turn", _turn("source", F.col("epochs"), "_block")))
    cut = _cut(blocks.select("source", "turn", "tokens", "wanted"))
    crossed = (parts.join(blocks.select("source", "_block", "turn"), ["source", "_block"])
               .join(cut.drop("tokens"), ["source", "turn"])
               .select("source", F.col("_part").alias("turn"), "tokens", F.col("rest").alias("wanted")))
    # The part that crosses the budget is taken if more than half of it fits.
    last = (_cut(crossed).withColumn("last_part", F.col("turn") - (F.col("rest") * 2 < F.col("tokens")).cast("int"))
            .select("source", "last_part"))
    plan = spark.createDataFrame(
        plan.drop("wanted").join(cut.select("source", F.col("turn").alias("last_turn")), "source", "left")
        .join(last, "source", "left").collect(),
        "_source string, weight double, epochs long, last_turn long, last_part long")

    name = F.when(F.col("doc.source").isNull(), "0").otherwise(F.concat(F.lit("1"), "doc.source"))
    taken = placed.withColumn("_source", name).join(plan, "_source")
    turn = _turn("_source", F.col("epochs"), "_block")
    partly = F.coalesce((turn < F.col("last_turn"))
                        | ((turn == F.col("last_turn")) & (F.col("_part") <= F.col("last_part"))), F.lit(False))
    times = F.col("epochs") + partly.cast("int")
    return (taken.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
            .withColumn("turn", _turn("_source", F.col("epoch"), "_block"))
            .select("doc.*", "n_tokens", "epoch", "turn", "weight"))

"""Repair of conversations whose turns are missing, blank, repeated, cut short or out of order.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits that give this form
are found by dynamic programming over the turns. Each edit is one letter, and
the letters in order are the conversation's audit:

    K  keep a turn
    R  give a turn the role that fits (user or assistant)
    D  delete a turn
    I  insert an empty turn

Among equally cheap audits the one that sorts first wins. Audits that share a
beginning share its nodes; two of them are compared by a search for their
longest common prefix, over ancestors at distances of powers of two and rolling
hashes of all letters up to a node.

Turns are put in order over all tasks and edited in segments of bounded length,
for every state in which a segment can begin. Only the segments' results meet
per conversation, so a very long conversation is edited by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.tables import store

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Turns edited at once.
SEGMENT_TURNS = 2000

SPACE = r"\x20\x09-\x0D"
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn with the role that fits.
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last letter and the sequences before it, 1, 2, 4, … letters shorter."""

    __slots__ = ("letter", "length", "hash", "shorter")

    def __init__(self, before: Edits | None, letter: str):
        self.letter, self.shorter = letter, []
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME if before else 0
        while before:
            self.shorter.append(before)
            step = len(self.shorter) - 1
            before = before.shorter[step] if step < len(before.shorter) else None

    def first(self, length: int) -> Edits:
        found = self
        while found.length > length:
            found = found.shorter[(found.length - length).bit_length() - 1]
        return found

    def __str__(self) -> str:
        letters, found = [], self
        while found.length:
            letters.append(found.letter)
            found = found.shorter[0]
        return "".join(reversed(letters))


def sorts_before(a: Edits, b: Edits) -> bool:
    """Whether a's letters sort before b's."""
    shared = min(a.length, b.length)
    x, y = a.first(shared), b.first(shared)
    if x.hash != y.hash:
        for step in reversed(range(len(x.shorter))):
            if step < len(x.shorter) and x.shorter[step].hash != y.shorter[step].hash:
                x, y = x.shorter[step], y.shorter[step]
        if same(x.shorter[0], y.shorter[0]):
            return x.letter < y.letter
    elif same(x, y):
        return a.length < b.length
    return str(a) < str(b)  # different letters had the same hash


def same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of equal hash have equal letters; they are compared back to where they part."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.shorter[0], b.shorter[0]
    return True


@dataclass
class Way:
    cost: int
    edits: Edits


def offer(ways: dict[int, Way], state: int, cost: int, before: Edits, letter: str) -> None:
    """Keep the edits if no cheaper ones, or equally cheap ones that sort first, lead to the state."""
    known = ways.get(state)
    if known is None or cost <= known.cost:
        edits = Edits(before, letter)
        if known is None or cost < known.cost or sorts_before(edits, known.edits):
            ways[state] = Way(cost, edits)


def insert(ways: dict[int, Way]) -> dict[int, Way]:
    """Also the ways that insert a turn here; more than two in a row are never cheapest."""
    for state in (START, SYSTEM, ASSISTANT, USER):
        if state in ways:
            offer(ways, FITTING[state], ways[state].cost + INSERT, ways[state].edits, "I")
    return ways


def cheapest_edits(turns: str, begin: int = START) -> dict[int, tuple[int, str]]:
    """Cost and letters of the best edits to every state that a segment can end in.

    ``turns`` has two characters a turn: its role's (s, u, a or another) and its
    fault's (b blank, d duplicate, t cut short or another).
    """
    ways = insert({begin: Way(0, Edits(None, ""))})
    for role, fault in zip(turns[::2], turns[1::2]):
        after: dict[int, Way] = {}
        for state, way in ways.items():
            offer(after, state, way.cost + DELETE, way.edits, "D")
            if fault not in "bd":
                cost = way.cost + CUT_SHORT * (fault == "t")
                if (state, role) in KEPT:
                    offer(after, KEPT[state, role], cost, way.edits, "K")
                offer(after, FITTING[state], cost + RELABEL, way.edits, "R")
        ways = insert(after)
    return {state: (way.cost, str(way.edits)) for state, way in ways.items()}


def joined_edits(segments: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of a conversation's best edits, and for each segment the state it begins in and its letters.

    ``segments`` hold the results of ``cheapest_edits`` by the state they begin in.
    """
    ways = {START: (0, "", [])}
    for segment in segments:
        after: dict[int, tuple] = {}
        for begin, (cost, letters, parts) in ways.items():
            for end, (more, own) in segment[begin].items():
                way = (cost + more, letters + own, [*parts, (begin, own)])
                after[end] = min(way, after.get(end, way), key=lambda w: w[:2])
        ways = after
    cost, _, parts = min((ways[end] for end in (START, ASSISTANT) if end in ways), key=lambda w: w[:2])
    return cost, parts


def ordered(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the order of all turns; the turns of a conversation stand together."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    # Dealt by turn as well, so that a long conversation is split between tasks.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    return store(turns.withColumn("place", F.monotonically_increasing_id()), "turns")


def faults(turns: DataFrame) -> DataFrame:
    """The first fault of every turn: b blank, d duplicate of an earlier turn, t cut short, - none."""
    said = turns.select(
        "conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t")
        .otherwise("-").alias("fault"))
    said = store(said, "turn_digests")
    repeated = (said.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("times"))
                .where("times > 1").drop("times"))
    is_copy = (F.col("fault") != "b") & (F.col("place") > F.col("first"))
    return said.join(repeated, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "place", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-").alias("initial"),
        F.when(is_copy, "d").otherwise(F.col("fault")).alias("fault"))


SEGMENT_EDITS = "array<struct<begin: int, end: int, cost: long, letters: string>>"
CONVERSATION_EDITS = ("struct<illegal: long, cost: long, audit: string, "
                      "parts: array<struct<first: long, turns: string, begin: int, letters: string>>>")
REMAINING = "array<struct<step: int, nth: int, role: string>>"


def _segment_edits(turns: pd.Series) -> pd.Series:
    return pd.Series([[(begin, end, cost, letters) for begin in range(4)
                       for end, (cost, letters) in cheapest_edits(own, begin).items()] for own in turns], dtype=object)


def _conversation_edits(segments: pd.Series) -> pd.DataFrame:
    out = []
    for own in segments:
        tables = []
        for segment in own:
            table: dict[int, dict[int, tuple[int, str]]] = {}
            for way in segment["ways"]:
                table.setdefault(way["begin"], {})[way["end"]] = (way["cost"], way["letters"])
            tables.append(table)
        cost, parts = joined_edits(tables)
        initials = "".join(segment["turns"][::2] for segment in own)
        out.append((sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost,
                    "".join(letters for _, letters in parts),
                    [(segment["first"], segment["turns"], *part) for segment, part in zip(own, parts)]))
    return pd.DataFrame(out, columns=["illegal", "cost", "audit", "parts"])


def audits(found: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation, from its turns' ``faults``; ``parts`` are for ``repaired``."""
    counts = found.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    turns = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    segments = (found.groupBy("conv_id", F.floor(F.col("place") / SEGMENT_TURNS).alias("segment"))
                .agg(F.min("place").alias("first"), F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("turns"))
                .withColumn("ways", F.pandas_udf(_segment_edits, SEGMENT_EDITS)("turns")))
    edits = (segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "turns", "ways"))).alias("segments"))
             .select("conv_id", F.pandas_udf(_conversation_edits, CONVERSATION_EDITS)("segments").alias("edits")))
    return counts.join(edits.select("conv_id", "edits.*"), "conv_id")


def remaining(turns: str, begin: int, letters: str) -> list[tuple[int, int | None, str | None]]:
    """For each turn that the edits leave: its step, the number of the turn it comes from, and the role it gets."""
    out, state, nth = [], begin, 0
    for step, letter in enumerate(letters):
        if letter != "D":
            role = None if letter == "K" else "assistant" if state == USER else "user"
            out.append((step, None if letter == "I" else nth, role))
            state = KEPT[state, turns[2 * nth]] if letter == "K" else FITTING[state]
        nth += letter != "I"
    return out


def _remaining(turns: pd.Series, begin: pd.Series, letters: pd.Series) -> pd.Series:
    return pd.Series([remaining(*own) for own in zip(turns, begin, letters)], dtype=object)


def repaired(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns after all edits: conv_id, first and step (their order), role and text."""
    left = (audited.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
            .select("conv_id", "first", F.explode(F.pandas_udf(_remaining, REMAINING)("turns", "begin", "letters")).alias("kept"))
            .select("conv_id", "first", "kept.step", (F.col("first") + F.col("kept.nth")).alias("place"),
                    F.col("kept.role").alias("new_role")))
    return left.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "first", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and one row per conversation with its faults, the cost of its edits and its audit.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by turn, null first, then by role and text. A
    null role or text counts as empty; a role's first letter decides where it
    fits. Rows without conv_id take no part. Repeated rows are duplicates.
    """
    turns = ordered(conversations)
    audited = store(audits(faults(turns)), "audits")
    return repaired(turns, audited), audited.drop("parts")


def report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: faults, cost, audit, and a digest of the repaired turns as ``role:text`` lines."""
    turns, audited = repair(conversations)
    line = F.concat_ws(":", "role", "text").alias("line")
    lines = F.array_sort(F.collect_list(F.struct("first", "step", line)))
    digests = turns.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"), 256).alias("digest"))
    return audited.join(digests, "conv_id", "left").select(
        *audited.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

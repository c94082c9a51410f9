"""Conversation repair against a search through all edits; all turns are made up for the test."""

import hashlib
import heapq
import random
import re

from featurecast.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def best_audit(turns):
    """Cheapest, then first audit: edits are tried in order of (cost, letters) until one gives the form."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 5, letters + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, letters + "D", at + 1, roles))
            if fault not in "bd":
                more = 5 * (fault == "t")
                heapq.heappush(waiting, (cost + more, letters + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(waiting, (cost + more + 1, letters + "R", at + 1, roles + role))


def made_up_turns(rng, count):
    return [(rng.choice("suuaaa-"), rng.choice("------bdt")) for _ in range(count)]


def test_audits_are_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(300):
        turns = made_up_turns(rng, rng.randrange(8))
        codes = "".join(a + b for a, b in turns)
        cut = 2 * rng.randrange(len(turns) + 1)
        for segments in ([codes], [codes[:cut], codes[cut:]]):
            tables = [{begin: conversations.cheapest_edits(own, begin) for begin in range(4)} for own in segments]
            cost, parts = conversations.joined_edits(tables)
            assert (cost, "".join(letters for _, letters in parts)) == best_audit(turns)


def test_order_of_edits_with_equal_hashes(monkeypatch):
    rng = random.Random(5)
    for prime in (conversations.HASH_PRIME, 7, 1):  # with the small ones, different letters often have the same hash
        monkeypatch.setattr(conversations, "HASH_PRIME", prime)
        made = [conversations.Edits(None, "")]
        for _ in range(150):
            made.append(conversations.Edits(rng.choice(made[-20:]), rng.choice("DIKR")))
        for a in made:
            assert str(a.first(a.length // 2)) == str(a)[:a.length // 2]
            assert all(conversations.sorts_before(a, b) == (str(a) < str(b)) for b in rng.sample(made, 40))


def test_repaired_conversations(spark, monkeypatch):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 5, "user", "All good?\n"),
            (2, None, None, None), (2, 3, "user", "\t \n"), (3, None, "user", "One."), (3, 0, "tool", "Two!"),
            (None, 1, "user", "Lost."), (4, 0, "assistant", "Cut"), (5, 0, "user", "Q?"), (5, 1, "assistant", "A. " * 100_000)]
    made = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = {row.pop("conv_id"): row for row in (r.asDict() for r in conversations.report(made).collect())}

    def expected(gaps, blank, duplicate, truncated, illegal, cost, audit, *lines):
        return {"gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost,
                "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}

    assert found == {
        1: expected(3, 0, 1, 0, 2, 3, "KKDR", "system:Be kind.", "user:Hello.", "assistant:All good?\n"),
        2: expected(0, 2, 0, 0, 1, 4, "DD"),
        3: expected(0, 0, 0, 0, 1, 1, "KR", "user:One.", "assistant:Two!"),
        4: expected(0, 0, 0, 1, 0, 2, "D"),
        5: expected(0, 0, 0, 0, 0, 0, "KK", "user:Q?", "assistant:" + "A. " * 100_000),
    }
    assert conversations.report(made.limit(0)).count() == 0


def test_long_conversations_are_edited_in_segments(spark, monkeypatch):
    rng = random.Random(8)
    roles = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    made = [(n % 3, n, roles[rng.choice("suuaaa-")], rng.choice(["Fine.", "Cut", "", f"Turn {n}."])) for n in range(150)]
    frame = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    whole = sorted(conversations.report(frame).collect())
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 7)
    assert sorted(conversations.report(frame).collect()) == whole

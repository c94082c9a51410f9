"""URL rules and terms, on URLs made up for the test."""

import random
import re

from featurecast.llm import url_filter
from featurecast.llm.url_filter import Rule

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow"), Rule("org", "/fr/", "block"),
         Rule("a.org", "/", "allow")]


def test_verdicts(spark):
    expected = {
        "https://Blog.Example.net/en/5?x#y": ("blog.example.net", "/en/5", "example.net/en/", "allow"),
        "https://example.net/EN/5": ("example.net", "/EN/5", "net/", "block"),
        "https://notexample.net": ("notexample.net", "", None, "allow"),
        "http://b.org/fr/cheap-pills": ("b.org", "/fr/cheap-pills", "org/fr/", "block"),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "block"),
        "http://a.org/porn": ("a.org", "/porn", "a.org/", "allow"),
        "http://www.cheap-pills.com/": ("www.cheap-pills.com", "/", None, "block"),
        "http://www.cheappills.com/": ("www.cheappills.com", "/", None, "block"),
        "http://x.com/pills?pills=pills": ("x.com", "/pills", None, "allow"),
        "http://x.com/free%2Dp%6Frn": ("x.com", "/free%2Dp%6Frn", None, "block"),
        "http://essex.com/therapist/cheapest-spills": ("essex.com", "/therapist/cheapest-spills", None, "allow"),
        "a://b://c\nd/e": ("b:", "//c\nd/e", None, "allow"),
        "no scheme/porn": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.com/" + "a/" * 100_000 + "xxx": ("x.com", "/" + "a/" * 100_000 + "xxx", None, "block"),
    }
    pages = spark.createDataFrame([(url, "own", 1) for url in expected], "url string, Verdict string, _page int")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert {row["url"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in found} == expected
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_terms_against_a_search_of_every_split():
    """A stretch of letters counts where terms cover it from one boundary to the next, overlaps apart."""
    rng, strict, soft = random.Random(4), ("ab", "abc"), ("c", "ba", "a")
    vocabulary = url_filter.automaton(strict, soft)

    def covers(word):
        return [[]] if not word else [[t, *rest] for t in (*strict, *soft) if word.startswith(t) for rest in covers(word[len(t):])]

    for _ in range(500):
        text = "".join(rng.choice("abcd-") for _ in range(10))
        found = {term for word in re.split("-", text) for cover in covers(word) for term in cover}
        bad, doubtful = url_filter.terms_in(text, vocabulary)
        assert found <= bad | doubtful and (found or "d" in text or not bad | doubtful)
    assert url_filter.terms_in("ab", url_filter.automaton((), ())) == (set(), set())

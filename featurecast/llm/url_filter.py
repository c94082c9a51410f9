"""Filtering web pages by their URL.

Rules for hosts and paths decide first. All other URLs are searched for a
vocabulary of unwanted terms in one pass (Aho-Corasick). One strict term, or
several distinct soft ones, reject a URL. A term counts only where no letter or
digit stands beside it, except those of other terms: ``cheappills`` holds two
terms, while ``essex`` and ``therapist`` hold none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that mark a page as spam, adult or gambling content on their own.
STRICT = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "viagra", "cialis", "levitra", "phentermine",
          "linkfarm", "spamfarm", "warez", "keygen", "payday-loans", "sportsbook", "malware")
#: Terms that do so only together.
SOFT = ("adult", "bet", "betting", "bonus", "buy", "casino", "cheap", "coupon", "crack", "dating", "discount", "farm", "free",
        "gambling", "jackpot", "link", "loan", "loans", "nude", "online", "pharmacy", "pill", "pills", "poker", "replica",
        "serial", "sex", "sexy", "slots", "spam", "torrent", "webcam", "win")


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host and its subdomains, where the path begins with the rule's."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            made.add_word(term.lower(), (len(term), term.lower(), is_strict))
    made.make_automaton()
    return made


def terms_in(url: str | None, vocabulary: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The distinct strict and soft terms of a URL, percent-encoding undone."""
    text = unquote(url or "").lower()
    found = [(end + 1 - length, end + 1, term, strict) for end, (length, term, strict) in vocabulary.iter(text)] if len(vocabulary) else []
    starts = {start for start, *_ in found if start == 0 or not text[start - 1].isalnum()}
    ends = {end for _, end, *_ in found if end == len(text) or not text[end].isalnum()}
    for start, end, *_ in sorted(found):
        if start in starts:
            starts.add(end)
    for start, end, *_ in sorted(found, key=lambda f: -f[1]):
        if end in ends:
            ends.add(start)
    whole = [(term, strict) for start, end, term, strict in found if start in starts and end in ends]
    return {term for term, strict in whole if strict}, {term for term, strict in whole if not strict}


class Rules:
    """The rule for a host and path: the longest that fits; of equally long ones that of the longer host, then a block."""

    def __init__(self, rules: Iterable[Rule]):
        self.of_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: (-len(r.text), r.verdict != "block")):
            self.of_host.setdefault(rule.host, []).append(rule)

    def fitting(self, host: str, path: str) -> Rule | None:
        labels, best = host.split("."), None
        for at in range(len(labels)):
            for rule in self.of_host.get(".".join(labels[at:]), ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.text) > len(best.text):
                        best = rule
                    break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = (), strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT,
               soft_needed: int = 2) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block), strict_terms and soft_terms.

    ``pages`` needs url; columns of the added names are replaced. A null URL,
    and one without ``://``, has an empty host and path, and its terms still
    count. Rules and terms are sent to every worker: they are lists that people
    keep, not data.
    """
    fitting, vocabulary = Rules(rules), (tuple(strict), tuple(soft))

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        terms = automaton(*vocabulary)
        for urls, hosts, paths in batches:
            out = []
            for url, host, path in zip(urls, hosts, paths):
                rule, (bad, doubtful) = fitting.fitting(host, path), terms_in(url, terms)
                verdict = rule.verdict if rule else "block" if bad or len(doubtful) >= soft_needed else "allow"
                out.append((rule.text if rule else None, verdict, sorted(bad), sorted(doubtful)))
            yield pd.DataFrame(out, columns=["rule", "verdict", "strict_terms", "soft_terms"])

    kind = "struct<rule: string, verdict: string, strict_terms: array<string>, soft_terms: array<string>>"
    added = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    found = F.pandas_udf(judge, kind)(F.col("url"), host_of("url"), path_of("url"))
    own = [name for name in pages.columns if name.lower() not in added]
    return pages.select(*own, host_of("url").alias("host"), path_of("url").alias("path"), *[found[name].alias(name) for name in added[2:]])

"""URL filters: pattern rules found by their rarest literal token."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

TOKEN = re.compile(r"[0-9a-z]+")


class Rule(NamedTuple):
    """``pattern`` is searched in host and path; every match of it contains all ``tokens`` whole."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool


def site_rule(site: str, verdict: str) -> Rule:
    """A rule like ``example.org/news/``: the host with all its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    host = host.lower()
    ends = TOKEN.findall(host) + [t for t in re.findall(r"(?<![0-9A-Za-z])[0-9a-z]+(?=[^0-9A-Za-z])", slash + path)]
    rest = re.escape(slash + path) if slash else "(?:/|$)"
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{rest}", tuple(ends), True)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for a word, or words joined by hyphens, in the host name."""
    return Rule(word, verdict, rf"^[^/]*(?<![0-9a-z]){re.escape(word)}(?![0-9a-z])", tuple(TOKEN.findall(word)), False)


# Sites to keep or to leave out; the longest fitting entry decides.
SITE_RULES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)
# Words in host names of gambling, pill, adult and piracy sites.
HOST_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "casinos", "cialis", "crack", "escort", "escorts", "gambling", "jackpot",
    "pharmacy", "pills", "poker", "porn", "sex", "slots", "torrent", "torrents", "viagra", "warez", "xxx",
)
DEFAULT_RULES = (*SITE_RULES, *(word_rule(w) for w in HOST_WORDS))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = (url or "").partition("://")[2]
    found = re.match(r"([^/?#]*)([^?#]*)", rest)
    return found[1].translate(_LOWER), found[2]


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def token_counts(urls: DataFrame, url: str, rules: Iterable[Rule]) -> dict[str, int]:
    """In how many rows each token of the rules occurs; the result is as large as the rules, not the urls."""
    known = sorted({t for r in rules for t in r.tokens})
    if not known:
        return {}
    found = urls.select(F.explode(F.array_distinct(F.split(F.lower(url), "[^0-9a-z]+"))).alias("token"))
    return {r.token: r["count"] for r in found.filter(F.col("token").isin(known)).groupBy("token").count().collect()}


def index_rules(rules: Iterable[Rule], counts: dict[str, int]) -> tuple[dict[str, list], list]:
    """Rules by their rarest token, and those without any, which every url is tried on."""
    index, rest = defaultdict(list), []
    for rule in rules:
        entry = (rule, re.compile(rule.pattern, re.DOTALL))
        if rule.tokens:
            index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(entry)
        else:
            rest.append(entry)
    return dict(index), rest


def judge(url: str | None, index: dict[str, list], rest: list) -> tuple[str, str, str | None, str, str | None]:
    """Host, path, the listed site rule that fits (the longest), the verdict, and the rule behind it."""
    host, path = split_url(url)
    where = host + path
    tokens = set(TOKEN.findall(where.lower()))
    fits = [rule for token in tokens & index.keys() for rule, pattern in index[token] if pattern.search(where)]
    fits += [rule for rule, pattern in rest if pattern.search(where)]
    site = max((r for r in fits if r.listed), key=lambda r: (len(r.name), r.name), default=None)
    by = site or min((r for r in fits if not r.listed), key=lambda r: (r.verdict != "block", r.name), default=None)
    return host, path, site.name if site else None, by.verdict if by else "allow", by.name if by else None


def filter_urls(urls: DataFrame, url: str = "url", rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``urls`` as ``row`` with ``host``, ``path``, ``rule``, ``verdict`` and ``reason``.

    One pass counts the rules' literal tokens in all urls. Each rule is then
    filed under its rarest token, and a url runs only the patterns filed under
    tokens it has. ``rule`` is the longest fitting site rule; without one, host
    words decide (block before allow), and a url that no rule fits is allowed.
    A null url has an empty host and path. Rows are neither moved nor merged.
    """
    index, rest = index_rules(rules, token_counts(urls, url, rules))

    @F.pandas_udf("host string, path string, rule string, verdict string, reason string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([judge(u, index, rest) for u in batch], columns=["host", "path", "rule", "verdict", "reason"])

    return urls.select(F.struct("*").alias("row"), judged(F.col(url)).alias("judged")).select("row", "judged.*")

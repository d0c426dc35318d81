"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerfold.llm.spellings import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(counts: dict) -> list:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()), key=repr)


def test_equals_all_pairs_with_runs_ties_and_very_long_words(spark):
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 6))) for _ in range(250)} | {"l" * 3000, "l" * 3001, "l" * 1500 + "k" + "l" * 1500, "aaaa", "aaaaa"}
    counts = {w: pick.choice([3, 3, 6, 12, 24, 48, 100]) for w in words}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=repr) == by_all_pairs(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Über über ÉTAT été colour, COLOUR-colour", None, "", "colour÷colour été日été", "straßen " * 5]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 word", "2 n").repartition(3)
    lowered = [re.sub("[A-Z]", lambda m: m.group().lower(), t or "") for t in texts]
    plain = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    got = {r.word: r.n for r in count_words(docs, min_length=3, min_count=2).collect()}
    assert got == {w: n for w, n in plain.items() if len(w) >= 3 and n >= 2}
    assert got["colour"] == 3


def test_no_words_and_closing_chains(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(none, times=1)

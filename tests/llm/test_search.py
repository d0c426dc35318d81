"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerfold.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_ranking(docs, items, k):
    """Every document scored for every item; ``docs`` and ``items`` are (id, text)."""
    counted = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents, words = len(counted), sum(n for *_, n in counted)
    holding = Counter(term for _, c, _ in counted for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counted:
            length = 25 + 75 * n * documents // words
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t, times in Counter(TERM.findall(lower(text))).items() if t in c)
            if score:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def ranking(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("postings", [search.POSTINGS, 40])
def test_equals_a_plain_ranking_with_ties_nulls_and_repeats(spark, monkeypatch, postings):
    monkeypatch.setattr(search, "POSTINGS", postings)
    pick = random.Random(3)
    words = ["the", "The", "Ünder", "ünder", "river", "x9", "日本", "bank", "of", "loan"]
    docs = [(i, " ".join(pick.choices(words, weights=range(10, 0, -1), k=pick.randint(0, 30)))) for i in range(120)]
    docs += [(None, "river bank"), (200, None), (201, ""), (202, "loan"), (203, "loan"), (203, "loan"), (204, "-- !"), (205, "river " * 20_000)]
    items = [(1, "river bank loan"), (2, "the the of"), (3, "absent"), (4, None), (5, ""), (6, "LOAN; loan, Ünder"), (None, "x9")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 item_id", "2 score", "3 id").repartition(3)
    got = search.search(table, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert ranking(got) == plain_ranking(docs, items, 4)


def test_stored_documents_in_blocks_of_queries(spark, small_dir, monkeypatch):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain_ranking([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    monkeypatch.setattr(search, "QUERY_BYTES", 3000)
    assert ranking(search.search(docs, items)) == expected


def test_no_documents_or_no_items(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_terms_after_the_limit_open_no_accumulators():
    # Term 0 is in documents 0 and 1 and worth much; term 1 is everywhere and worth little.
    sizes, owners = np.full(50, 10), np.concatenate(([0, 1], np.arange(50)))
    found, counts = np.concatenate(([0, 0], np.ones(50, dtype=int))), np.ones(52, dtype=np.int64)
    block = search.Postings(sizes, owners, found, counts, np.array([9000, 5]), 50, 500)
    rows, scores = block.search([(0, 1), (1, 1)], k=2)
    assert list(rows) == [0, 1] and len(set(scores)) == 1
    assert len(block.search([(0, 1), (1, 1)], k=3)[0]) == 50

"""What the pipeline's stages remove and keep among odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgerfold.llm import line_copies
from support import in_one_crowd, lines_with_a_slip

WORDS = "river stone garden window letter market summer bridge teacher kitchen forest island copper velvet harbour lantern".split()


def made_up(start: int) -> str:
    """A made-up text of distinct word order for the tests."""
    return " ".join(WORDS[(start * 7 + i * (start + 3)) % len(WORDS)] + str(start) for i in range(40)) + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    a, b, c, d = (made_up(i) for i in range(4))
    rows = [(1, a, "x"), (1, b, "x"),  # one id, two texts
            (2, a, "y"), (None, c, "x"), (None, c, "x"), (3, d, None), (3, d, None),  # copies, some without an id, some wholly repeated
            (4, None, "x"), (5, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "doc_id", "text", "'en' lang", "source", "length(text) n_chars", "1 extra")


def test_one_row_of_each_text_stays_whatever_its_id(spark, odd_docs, small_dir):
    got = corpus_pipeline.one_of_near_copies(spark, odd_docs, small_dir)
    assert got.columns == odd_docs.columns
    texts = sorted((r.text or "", r.doc_id or 0) for r in got.collect())
    assert texts == sorted([(made_up(0), 1), (made_up(1), 1), (made_up(2), 0), (made_up(3), 3), ("", 4)])


def test_documents_of_near_copied_lines_go_though_their_bucket_is_crowded(spark, small_dir, monkeypatch):
    monkeypatch.setattr(line_copies, "_candidates", in_one_crowd(line_copies._candidates))
    docs = spark.createDataFrame(lines_with_a_slip(8), "doc_id int, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_lines(spark, docs, small_dir).collect()) == list(range(8))


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, small_dir, stage):
    if stage is corpus_pipeline.good_quality:  # it learns from labelled rows of the table that it filters
        labelled = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text", "lang", "source", "n_chars", "1 extra")
        odd_docs = odd_docs.unionByName(labelled.selectExpr("doc_id - 1000 doc_id", "text", "lang", "source", "n_chars", "extra"))
    got = stage(spark, odd_docs, small_dir)
    assert got.columns == odd_docs.columns
    assert {r.text for r in got.select("text").distinct().collect()} <= {r.text for r in odd_docs.select("text").distinct().collect()} | {None, ""}
    if stage is not corpus_pipeline.good_quality:
        assert stage(spark, odd_docs.limit(0), small_dir).count() == 0

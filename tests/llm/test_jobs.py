"""The corpus jobs over stored tables, odd ones included, and the pipeline from end to end."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ledgerfold.llm import jobs
from support import data_root

JOBS = ("repeated_lines", "url_verdicts", "quality_scores", "near_copies", "rule_verdicts", "benchmark_hits", "section_tokens",
        "license_findings", "toxicity_scores", "source_mix", "token_digests")


@pytest.mark.parametrize("name", JOBS)
def test_jobs_cover_every_row_of_a_table_with_nulls_and_repeats(spark, name):
    odd = os.path.join(data_root(), "odd")
    table, key = ("pages", "page_id") if name == "url_verdicts" else ("documents", "doc_id")
    got, rows = getattr(jobs, name)(spark, odd), spark.read.parquet(f"{odd}/{table}.parquet")
    if name == "section_tokens":
        got = got.filter("section = 0")
    assert sorted(map(repr, got.select(key).collect())) == sorted(map(repr, rows.select(key).collect()))


def test_pipeline_keeps_clean_documents_and_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}
    before = docs
    for _, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, small_dir)
        assert after.columns == docs.columns
        assert ids(after) <= ids(before)
        before = after
    assert ids(corpus_pipeline.run(spark, small_dir)) == ids(after)
    assert len(ids(after)) > 0.3 * docs.count()

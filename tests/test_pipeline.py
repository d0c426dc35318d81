"""The whole register pipeline: every output it writes, and the SQL views of its stages."""

from __future__ import annotations

import os
from ledgerfold.plans.curate import curate_register
from ledgerfold.plans.pipeline import register_views


def test_stage_views_answer_sql(spark, sf_dir):
    register_views(spark, sf_dir)
    n = spark.sql("SELECT count(*) FROM curated_treatments").first()[0]
    assert n == curate_register(spark, sf_dir).count()
    kept = spark.sql("SELECT count(*) FROM kept_treatments").first()[0]
    assert kept == n

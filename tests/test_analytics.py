"""Analyses: exact ones against DuckDB, estimates against exact answers within their stated error."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from support import as_bag, data_root, duck, spark_bag, with_curated
from ledgerfold.plans import analytics
from ledgerfold.plans.analytics_sql import ANALYTICS_SQL, PATIENT_RESOLUTION
from ledgerfold.plans.curate import curate_register

TREATMENTS = ("treatments_recent", "treatments_middle", "treatments_first")


def roots():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_exact_analysis_matches_reference_sql(spark, name, root):
    df = getattr(analytics, name)(spark, root)
    rel = duck(root, TREATMENTS).sql(ANALYTICS_SQL[name])
    assert df.columns == rel.columns
    assert spark_bag(df) == as_bag(rel.fetchall())


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
def test_patients_match_reference_sql(spark, root):
    df = analytics.patient_resolution(spark, root)
    rel = with_curated(duck(root, ()), curate_register(spark, root)).sql(PATIENT_RESOLUTION)
    assert df.columns == rel.columns
    assert spark_bag(df) == as_bag(rel.fetchall())


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
def test_distinct_patients_are_counted_exactly(spark, root):
    curated = curate_register(spark, root).select("file_year", "name", "approx_year_of_birth").collect()
    exact = defaultdict(set)
    for r in curated:
        if r["name"] is not None and r["approx_year_of_birth"] is not None:
            exact[r["file_year"]].add((r["name"], r["approx_year_of_birth"]))
    got = {r["file_year"]: r["n_patients_approx"] for r in analytics.distinct_patients_approx(spark, root).collect()}
    assert got == {year: len(patients) for year, patients in exact.items()}


def test_large_years_are_counted_exactly(spark):
    # Made-up patients: one large year and one small one.
    rows = [(2020, f"p{i}", 1950 + i % 40) for i in range(30_000)] + [(2021, "solo", 1960)] * 3
    df = spark.createDataFrame(rows, "file_year int, name string, approx_year_of_birth int")
    assert {r[0]: r[1] for r in analytics.distinct_patients(df).collect()} == {2020: 30_000, 2021: 1}


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
def test_age_quartiles_within_rank_error(spark, root):
    ages = defaultdict(list)
    for r in curate_register(spark, root).select("site", "age").collect():
        if r["age"] is not None:
            ages[r["site"]].append(r["age"])
    got = {r["site"]: r for r in analytics.age_quantiles_by_site(spark, root).collect()}
    assert set(got) == set(ages)
    for site, values in ages.items():
        values.sort()
        n = len(values)
        assert got[site]["n_ages"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[site][col]
            lo, hi = bisect_left(values, v) + 1, bisect_right(values, v)
            assert lo <= hi, f"{v} not among the ages of {site}"
            target = math.ceil(q * n)
            assert lo - tol <= target <= hi + tol


def test_patient_chaining_links_consecutive_years(spark):
    # Made-up curated rows: three chained years, a gap, and a name that cleans to nothing.
    rows = [("ann lee", 1950), ("ann lee", 1951), ("ann lee", 1952), ("ann lee", 1952),
            ("ann lee", 1955), ("123", 1950), ("bo", None)]
    df = spark.createDataFrame(rows, "name string, approx_year_of_birth int")
    got = sorted(tuple(r) for r in analytics.resolve_patients(df).collect())
    assert got == [("annlee", 1950, 1950, 1), ("annlee", 1951, 1950, 1), ("annlee", 1952, 1950, 2),
                   ("annlee", 1955, 1955, 1)]


def test_subtype_model_beats_majority_label(spark, sf_dir):
    pairs = analytics.subtype_training_pairs(curate_register(spark, sf_dir))
    accuracy, majority = analytics.held_out_accuracy(pairs)
    assert accuracy > majority

"""Follow-up, findings, headers and patient matches on made-up rows, against results worked out by hand or by trying everything."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import write_treatments
from ledgerfold.functions import rules as R
from ledgerfold.plans import matching, outcomes

GRID = "source string, modified_at timestamp, sheet_index int, sheet string, row_index long, cells array<string>"


def rows_of(spark, root, rows, job):
    write_treatments(spark, root, [{"name": "Ann Lee", "age": "60", "m_f": "F", "q": "1", **r} for r in rows])
    for name in ("address_sheet_rows", "patient_address_rows"):
        spark.createDataFrame([("/a.xlsx", None, 0, "All", 0, ["Patient ID", "Full Name", "Area/Code", "Street", None, "Phone"]),
                               ("/a.xlsx", None, 0, "All", 1, ["P1", "ann lee", "A1", "1 Old St", None, "555"])], GRID).write.parquet(os.path.join(root, f"{name}.parquet"))
    return job(spark, root)


def test_denials_reach_to_the_end_of_their_clause(spark, scratch):
    texts = {"No nodular or micro; melanoma": {"nodular": (1, 1), "micro": (1, 1), "melanoma": (1, 0)},
             "micronodular": {"nodular": (1, 0), "micro": (1, 0)},
             "melanoma, not in situ but actinic\nwell": {"melanoma": (1, 0), "situ": (1, 1), "actinic": (1, 0), "well": (1, 0)},
             "noted melanoma. without melanoma": {"melanoma": (2, 1)}, "nothing": {}, None: {}}
    got = rows_of(spark, scratch, [{"other": t} for t in texts], outcomes.finding_mentions).collect()
    assert {(r.other, r.finding): (r.n_mentions, r.n_denied) for r in got} == {(t.lower(), f): n for t, found in texts.items() for f, n in found.items()}
    assert {r.n_rows for r in got} == {1}


def test_incomplete_excisions_are_followed_to_the_next_day_at_the_site(spark, scratch):
    bad = {"scc": "Y", "incomplete_excision": "Y"}
    rows = [{"date": "2020-01-02", "site": "nose", **bad}, {"date": "2020-01-02", "site": "nose", "notes": "again"}, {"date": "2020-03-02", "site": "nose"},
            {"date": "2020-02-02", "site": "back", **bad}, {"date": "2020-02-05", "site": "?", **bad}, {"date": "2020-02-06", "site": "?"}, {"date": "tbc", "site": "nose", **bad}]
    got = {(r.site, str(r.incomplete_date)): (r.n_rows, str(r.next_date), r.days_to_next) for r in rows_of(spark, scratch, rows, outcomes.incomplete_excision_followup).collect()}
    assert got == {("nose", "2020-01-02"): (1, "2020-03-02", 60), ("back", "2020-02-02"): (1, "None", None), ("N/A", "2020-02-05"): (1, "None", None)}
    assert outcomes.untraceable_incomplete_excisions(spark, scratch) == 1


def test_survival_counts_those_still_watched(spark, scratch):
    people = [("Ann Lee", ["2020-01-01", "2020-01-11"]), ("Bob Ray", ["2020-01-01", "2020-01-21"]), ("Cat Doe", ["2020-01-06"]), ("Dan Fox", ["2020-01-21"])]
    rows = [{"name": name, "date": day, "scc": "Y"} for name, days in people for day in days]
    got = [tuple(r)[1:] for r in rows_of(spark, scratch, rows, outcomes.cancer_free_survival).orderBy("days").collect()]
    # Cat was watched for 15 days, Dan for none.
    assert [g[:3] for g in got] == [(10, 3, 1), (20, 1, 1)]
    assert got[0][3] == pytest.approx(2 / 3) and got[1][3] == 0


def test_survival_counts_the_diagnoses_of_the_first_day(spark, scratch):
    rows = [{"date": "2020-01-01", "scc": "Y"}, {"date": "2020-01-01", "bcc": "Y"}, {"date": "2020-01-01", "bcc": "Y"}, {"date": "2020-01-11", "mm": "Y"}, {"date": "2020-01-31", "scc": "Y"},
            {"name": "Bob Ray", "date": "2020-01-06", "bcc": "Y"}, {"name": "Bob Ray", "date": "tbc", "scc": "Y"}, {"name": "Bob Ray", "date": None, "scc": "Y"},
            {"name": "Cat Doe", "date": "2020-02-09", "scc": "Y", "age": None}, {"name": None, "date": "2020-02-09", "scc": "Y"}, {"name": "Dan Fox", "date": "2020-02-09"}]
    survival = rows_of(spark, scratch, rows, outcomes.cancer_free_survival)
    assert {tuple(r) for r in survival.collect()} == {("Squamous Cell Carcinoma", 10, 1, 1, 0.0), ("Basal Cell Carcinoma", 10, 2, 1, 0.5)}
    scans = survival._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert scans <= 2 * 3  # of the three tables: for the treatments and for their patients


def test_survival_without_treatments_is_empty(spark, scratch):
    assert rows_of(spark, scratch, [], outcomes.cancer_free_survival).collect() == []


def test_patient_records_take_known_and_most_frequent_values(spark, scratch):
    rows = [{"dob": "1 may 60", "q": "9"}, {"dob": "1 may 60", "q": "2", "scc": "Y", "notes": "x"}, {"dob": "2 may 60", "q": "3", "m_f": "?"}, {"name": "Bo Li", "age": None}]
    got = [tuple(r) for r in rows_of(spark, scratch, rows, outcomes.patient_index).collect()]
    assert got == [("annlee", 1960, "Female", "2", "1 may 60", 3, 1, 2020, 2020, None, "A1", "1 Old St", "555")[:9] + ("P1", "A1", "1 Old St", "555")]


def test_patients_without_an_address_are_spread_over_tasks(spark, scratch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        names = ["".join(letters) for letters in itertools.product("abcd", repeat=3)]
        index = rows_of(spark, scratch, [{"name": name} for name in names], outcomes.patient_index)
        tasks = [len(part) for part in index.select("name_key").rdd.glom().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == len(names) and max(tasks) < len(names) / 2


def test_expected_complications_add_up_to_the_real_ones(spark, small_dir):
    got = outcomes.practice_complication_ratio(spark, small_dir).toPandas()
    assert len(got) > 1 and got["n_expected"].sum() == pytest.approx(got["n_complicated"].sum())


def test_the_fit_is_the_least_of_its_neighbourhood():
    pick = np.random.default_rng(2)
    design = np.column_stack([np.ones(12), pick.integers(0, 2, (12, 4))]).astype(float)
    n = pick.integers(1, 50, 12).astype(float)
    positive = np.floor(n * pick.random(12))

    def loss(w):
        x = design @ w
        return (n * np.logaddexp(0, x) - positive * x).sum() / n.sum() + 0.0005 * (w[1:] ** 2).sum()

    w = outcomes.fit_log_odds(design, n, positive, 0.0005)
    assert all(loss(w) <= loss(w + step) for step in pick.normal(0, 1e-3, (200, 5)))


def best_by_trying_all(names, columns):
    """Every way to bind made-up names to columns, compared by unbound names, edits, then the order of columns."""
    columns = sorted(columns)
    options = [[j for j, c in enumerate(columns) if 2 * matching.edits(n, c) <= max(len(n), len(c))] + [None] for n in names]
    best = None
    for way in itertools.product(*options):
        used = [j for j in way if j is not None]
        if len(used) == len(set(used)):
            cost = (way.count(None), sum(matching.edits(n, columns[j]) for n, j in zip(names, way) if j is not None), [len(columns) if j is None else j for j in way])
            best = min(best or (cost, way), (cost, way), key=lambda b: b[0])
    return [None if j is None else columns[j] for j in best[1]]


def test_headers_bind_as_well_as_any_way_could():
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("ab", k=pick.randint(1, 4)))
    for _ in range(300):
        names, columns = [f"{w}x" for w in {word() for _ in range(5)}], list({word() for _ in range(5)})
        got = matching.bind_headers(names, [False] * len(names), columns)
        assert [column for column, *_ in got] == best_by_trying_all(names, columns), (names, columns)


def test_drifted_headers_are_bound_and_missing_columns_reported(spark, scratch):
    names = [c for c in R.LAYOUT_FIRST if c != "bcc"]
    heads = ["Datte" if n == "date" else n for n in names] + [None, "Zzzzzzzzzz"]
    rows = [("/w.xlsx", None, 0, "2008", i, c) for i, c in enumerate((heads, [None] * len(heads)))]
    spark.createDataFrame(rows, GRID).write.parquet(os.path.join(scratch, "sheet_rows.parquet"))
    got = {r.position: (r.layout_column, r.edits, r.status) for r in matching.header_layout_match(spark, scratch).collect()}
    assert got == {i: (n, 1, "repaired") if n == "date" else (n, 0, "exact") for i, n in enumerate(names)} | {i: (None, None, "unbound") for i in (len(names), len(names) + 1)}
    assert matching.missing_layout_columns(spark, scratch).first().missing == ["bcc"]


def test_planted_duplicates_are_found(spark):
    pick = random.Random(6)
    people, planted = {}, set()
    for i in range(3000):
        name = "".join(pick.choices("abcdefghij", k=5)) + pick.choice(["son", "sen", "man"])
        people[name, pick.randint(1930, 2000)] = (pick.choice(["Male", "Female"]), pick.choice(["A1", "B2", "C3", "D4", None]))
    for (name, year), (gender, area) in list(people.items())[:150]:
        copy = (name[:2] + "z" + name[3:], year + 2 * pick.randint(0, 1) - 1)
        if copy not in people:
            people[copy] = (gender, area)
            planted.add(frozenset([(name, year), copy]))
    rows = [(n, y, g, a) for (n, y), (g, a) in people.items()]
    scores = matching.match_scores(spark.createDataFrame(rows, "name_key string, patient_birth_year int, gender string, area string")).collect()
    likely = {frozenset([(r.name_key_a, r.patient_birth_year_a), (r.name_key_b, r.patient_birth_year_b)]) for r in scores if r.chance >= 0.5}
    assert len(likely & planted) / len(planted) >= 0.9
    assert len(likely & planted) / len(likely) >= 0.8
    assert all(math.isfinite(r.weight) for r in scores)


def test_rows_are_classified_once_to_match_patients(spark, scratch, monkeypatch):
    classified, curate = spark.sparkContext.accumulator(0), matching.curate_register

    def seen(name):
        classified.add(1)
        return name

    monkeypatch.setattr(matching, "curate_register", lambda *of: curate(*of).withColumn("name", F.udf(seen, "string")("name")))
    rows_of(spark, scratch, [{"name": name} for name in ("Ann Lee", "Ann Lea", "Bob Ray")], matching.patient_match_scores).count()
    assert classified.value == 3

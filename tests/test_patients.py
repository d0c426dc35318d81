"""Patient and address jobs on made-up rows whose results are worked out by hand or by comparing all pairs."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import write_treatments
from ledgerfold.plans import patients

DAY = datetime.datetime
GRID = "source string, modified_at timestamp, sheet_index int, sheet string, row_index long, cells array<string>"
HEADER = ["Patient ID", "Full Name", "Area/Code", "Street", None, "Phone"]


def row(name, age="60", **cells):
    return {"name": name, "age": age, "m_f": "F", "q": "1", **cells}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Invented patients: Ann Lee has one address, Bob Ray two ids, Cat Doe none; Ann Lea may be Ann Lee."""
    root = str(tmp_path_factory.mktemp("patients"))
    rows = [row("Ann Lee", scc="Y", clinical_indication_scc="Y"), row("ann-lee", scc="Y", date="12/01/2020", clinical_indication_bcc="1"),
            row("Ann Lee", mm="Y", date="2020-01-12 00:00:00", site="nose"), row("Ann Lee", scc="Y", date="2020-02-30"), row("Ann Lea", age="61"),
            row("Bob Ray", bcc="Y", clinical_indication_bcc="BCC"), row("Cat Doe", age=None), row("Cat Doe", age=None), row("X", source_file="/other/2020.csv"), row("Dan Fox", q="5")]
    write_treatments(spark, root, rows)
    listed = [("/a.xlsx", DAY(2024, 1, 1), 0, "All", 0, HEADER), ("/a.xlsx", DAY(2024, 1, 1), 0, "All", 1, ["P1", "ANN LEE ", " a1 ", "1 Old St", None, "555"]),
              ("/a.xlsx", DAY(2024, 1, 1), 0, "All", 2, ["P2", "Bob Ray", "B2", None, None, None]), ("/a.xlsx", DAY(2024, 1, 1), 0, "All", 3, [None, "Cat Doe", "C3", None, None, None])]
    moved = [("/b.xlsx", DAY(2024, 2, 1), 0, "New", 0, HEADER[:4] + [None, None]), ("/b.xlsx", DAY(2024, 2, 1), 0, "New", 1, ["P1", "Ann Lee", "a9", None, None, "777"]),
             ("/b.xlsx", DAY(2024, 2, 1), 0, "New", 2, ["P3", "bob ray", "B2", None, None, None])]
    for name, grid in zip(patients.ADDRESS_TABLES, (listed, moved)):
        spark.createDataFrame(grid, GRID).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_names_are_linked_to_the_ids_listed_under_them(spark, root):
    got = {r.name_key: tuple(r)[1:] for r in patients.address_register_link(spark, root).collect()}
    assert got == {"annlee": (4, 1, ["P1"], "matched"), "annlea": (1, 1, [], "unmatched"), "bobray": (1, 1, ["P2", "P3"], "ambiguous"),
                   "catdoe": (1, 0, [], "unmatched"), "danfox": (1, 1, [], "unmatched")}


def test_the_newest_row_gives_the_whole_address(spark, root, tmp_path):
    patients.publish_address_book(spark, root, str(tmp_path / "book"))
    patients.publish_address_book(spark, root, str(tmp_path / "book"))
    got = {r.patient_id: tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "book")).collect()}
    assert got == {"P1": ("Ann Lee", "a9", None, None, DAY(2024, 2, 1), 2), "P2": ("Bob Ray", "B2", None, None, DAY(2024, 1, 1), 1),
                   "P3": ("bob ray", "B2", None, None, DAY(2024, 2, 1), 1)}


def test_cancers_are_counted_where_patients_live(spark, root):
    got = {r.area: tuple(r)[1:] for r in patients.cancer_counts_by_area(spark, root).collect()}
    assert got == {"A9": (1, 4, 4, 1, 1.0), "N/A": (4, 4, 1, 0, 0.25)}


def test_misspelt_patients_pair_within_a_year(spark, root):
    assert [tuple(r) for r in patients.misspelt_patient_pairs(spark, root).collect()] == [("annlea", 1959, 1, "annlee", 1960, 4)]


def one_slip(a: str, b: str) -> bool:
    """By making every text that one slip turns ``a`` into."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return a != b and b in {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in "abc"} | {
        x + c + y[1:] for x, y in cuts if y for c in "abc"} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(150)})
    got = {tuple(r) for r in patients.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert got == {(a, b) for a in names for b in names if a < b and one_slip(a, b)}


def test_similar_names_may_be_long_repeated_empty_or_absent(spark):
    rng = random.Random(4)
    long = ["".join(rng.choices("abc", k=rng.randint(7, 9))) for _ in range(40)]
    slips = [name[:i] + put + name[i + cut:] for name in long for i in (0, 1, 3, len(name) - 2, len(name) - 1) for put, cut in (("", 1), ("a", 0), ("b", 1), (name[i:i + 2][::-1], 2))]
    names = [*long, *slips, "", "a", "a", "ab"]
    found = patients.similar_names(spark.createDataFrame([(n,) for n in [*names, None]], "name string"))
    got = [tuple(r) for r in found.collect()]
    assert sorted(got) == sorted((a, b) for a in set(names) for b in set(names) if a < b and one_slip(a, b))
    assert "hashpartitioning(text" not in found._jdf.queryExecution().executedPlan().toString()  # names are shuffled, not every text made of them


def test_treatment_days(spark):
    day = datetime.date(2020, 2, 29)
    texts = {"2020-02-29": day, " 2020-02-29 ": day, "29/02/2020": day, "2020-02-29 13:05:00": day, "2019-02-29": None, "2020-02-29 25:00:00": None,
             "29/2/2020": None, "2020-02-29x": None, "tbc": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", patients.treatment_day(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_cancer_days_follow_each_other(spark, root):
    got = sorted(tuple(r) for r in patients.repeat_cancer_intervals(spark, root).collect())
    day = datetime.date
    assert got == [("annlee", 1960, day(2020, 1, 2), 1, 1, None), ("annlee", 1960, day(2020, 1, 12), 2, 2, 10), ("bobray", 1960, day(2020, 1, 2), 1, 1, None)]


def test_only_common_groups_are_shared_and_patients_stay_apart(spark, tmp_path):
    people = [row(f"Person {c * 3}", date=f"2020-01-0{d}", notes="x") for c in "abcde" for d in (1, 2)]
    write_treatments(spark, str(tmp_path), people + [row("Rare One", q="5"), row("Rare Two", q="5")])
    assert patients.publish_research_extract(spark, str(tmp_path), str(tmp_path / "out"), "made-up secret") == 2
    got = spark.read.parquet(str(tmp_path / "out"))
    tokens = Counter(r.patient_token for r in got.collect())
    assert sorted(tokens.values()) == [2] * 5 and not {"name", "dob", "age", "approx_year_of_birth"} & set(got.columns)
    other = {r.patient_token for r in patients.research_extract(spark, str(tmp_path)).collect()}
    assert len(other) == 5 and not other & set(tokens)


def test_practice_report_counts_every_row(spark, root):
    got = {r.practice: tuple(r)[2:] for r in patients.practice_quality_report(spark, root).collect()}
    assert got == {"x": (9, 8, 0, 2, 0, 0, 8, 5), None: (1, 1, 1, 0, 0, 0, 0, 0)}


def test_suspected_and_recorded_diagnoses(spark, root):
    got = {r.diagnosis: tuple(r)[2:] for r in patients.clinical_diagnosis_accuracy(spark, root).collect()}
    assert got == {"Squamous Cell Carcinoma": (1, 3, 1, 1.0, 1 / 3), "Basal Cell Carcinoma": (2, 1, 1, 0.5, 1.0), "Melanoma": (0, 1, 0, None, 0.0)}

"""Uncertain matches: drifted sheet headers against the known layout, and patients who may be one person."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators import grid as G
from ..sources.parquet import table
from .curate import curate_register
from .outcomes import PATIENT, most_frequent
from .patients import address_ids, current_address_book, similar_names, with_patient
from .registers import REGISTER_GRID, sheet_year


# Headers --------------------------------------------------------------------------------------

def edits(a: str, b: str) -> int:
    """The least number of inserted, deleted and replaced characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def cheapest_assignment(costs: list[list[int]]) -> list[int]:
    """The column of each row, each column used once at most, with the least total cost; no more rows than columns.

    Rows are added one after another. Each takes the cheapest chain of moves that frees a column for it, where
    costs are reduced by what rows and columns already pay, so that no reduced cost is negative.
    """
    n, m = len(costs), len(costs[0]) if costs else 0
    pays_row, pays_column, holder = [0] * n, [0] * m, [None] * m
    for row in range(n):
        slack, before, done = [None] * m, [None] * m, [False] * m
        at, column = row, None
        while at is not None:
            best = None
            for j in range(m):
                if not done[j]:
                    reduced = costs[at][j] - pays_row[at] - pays_column[j]
                    if slack[j] is None or reduced < slack[j]:
                        slack[j], before[j] = reduced, column
                    if best is None or slack[j] < slack[best]:
                        best = j
            step = slack[best]
            pays_row[row] += step
            for j in range(m):
                if done[j]:
                    pays_row[holder[j]] += step
                    pays_column[j] -= step
                else:
                    slack[j] -= step
            done[best], column, at = True, best, holder[best]
        while column is not None:  # move everyone along the chain
            previous = before[column]
            holder[column] = row if previous is None else holder[previous]
            column = previous
    found = [0] * n
    for j, row in enumerate(holder):
        if row is not None:
            found[row] = j
    return found


def bind_headers(names: list[str], blank: list[bool], layout: list[str]) -> list[tuple[str | None, int | None, str]]:
    """(layout column, edits, status) of each name.

    Equal names bind first. The others bind one to one, as many as possible and with the fewest edits in all, each at most half
    of the longer name's length. Of equally good ways, the first name takes the column first in order, then the second, and so on.
    """
    bound = {i: (name, 0, "exact") for i, name in enumerate(names) if name in layout and not blank[i]}
    columns = sorted(set(layout) - {c for c, *_ in bound.values()})
    loose = [i for i in range(len(names)) if i not in bound and not blank[i]]
    base = len(columns) + 1
    one_edit = base ** len(loose)  # more than all ranks add up to
    unbound = one_edit * (1 + sum(max(map(len, [names[i], *columns])) for i in loose))  # more than all edits add up to
    costs, distances = [], {}
    for place, i in enumerate(loose):
        rank = base ** (len(loose) - 1 - place)
        row = []
        for j, column in enumerate(columns):
            distances[i, j] = d = edits(names[i], column)
            row.append(d * one_edit + j * rank if 2 * d <= max(len(names[i]), len(column)) else 2 * len(loose) * unbound)
        costs.append(row + [unbound + len(columns) * rank] * len(loose))
    for i, j in zip(loose, cheapest_assignment(costs)):
        if j < len(columns):
            bound[i] = columns[j], distances[i, j], "repaired"
    return [bound.get(i, (None, None, "unbound")) for i in range(len(names))]


def _bind(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for names, blanks, layouts in batches:
        yield pd.Series([[dict(zip(("layout_column", "edits", "status"), found)) for found in bind_headers(list(n), list(b), list(c))]
                         for n, b, c in zip(names, blanks, layouts)])


def bound_headers(grid: DataFrame) -> DataFrame:
    """Per year sheet its column names (``names``), the year's ``layout`` and what each name binds to (``bound``)."""
    blank = G.header_rows(grid, R.REGISTER_HEADER_ROWS).select(*G.SHEET, F.zip_with("h0", "h1", lambda a, b: a.isNull() & b.isNull()).alias("blank"))
    layout = F.coalesce(*[F.when(F.col("year").between(*R.LAYOUT_YEARS[k]), F.array(*map(F.lit, columns))) for k, columns in R.LAYOUT_COLUMNS.items()])
    sheets = G.sheet_header_names(grid, R.REGISTER_HEADER_ROWS).withColumn("year", sheet_year()).filter("year IS NOT NULL") \
        .join(blank, list(G.SHEET)).select(*G.SHEET, "names", "blank", layout.alias("layout"))
    binding = F.pandas_udf(_bind, "array<struct<layout_column string, edits int, status string>>")
    return sheets.withColumn("bound", binding("names", "blank", "layout"))


def header_layout_match(spark: SparkSession, root: str) -> DataFrame:
    """Every column name of the year sheets with the layout column that it stands for."""
    each = F.posexplode(F.arrays_zip("names", "bound")).alias("position", "c")
    return bound_headers(table(spark, root, REGISTER_GRID)).select(*G.SHEET, each).select(*G.SHEET, "position", F.col("c.names").alias("column"), "c.bound.*")


def missing_layout_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per year sheet the layout columns that none of its names binds to."""
    found = F.transform("bound", lambda b: b.layout_column)
    return bound_headers(table(spark, root, REGISTER_GRID)).select(*G.SHEET, F.array_except("layout", found).alias("missing"))


# Patients -------------------------------------------------------------------------------------

MOST_YEARS = 10  # between the birth years of two records of one person
EVIDENCE = ("birth_year", "gender", "area")


def _agreement(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), "unknown").when(a == b, "equal").otherwise("different")


def candidate_pairs(patients: DataFrame) -> DataFrame:
    """Pairs of patients whose names are equal or one slip apart and whose birth years are close, with how each piece of evidence compares."""
    names = patients.select(F.col("name_key").alias("name")).distinct()
    pairs = similar_names(names).union(names.select("name", "name"))
    side = lambda s: patients.select(*[F.col(c).alias(f"{c}_{s}") for c in patients.columns])
    gap = F.abs(F.col("patient_birth_year_a") - F.col("patient_birth_year_b"))
    both = pairs.join(side("a"), F.col("a") == F.col("name_key_a")).join(side("b"), F.col("b") == F.col("name_key_b"))
    both = both.filter((gap <= MOST_YEARS) & ((F.col("a") != F.col("b")) | (F.col("patient_birth_year_a") < F.col("patient_birth_year_b"))))
    return both.select(*[f"{c}_{s}" for s in "ab" for c in PATIENT], F.when(F.col("a") == F.col("b"), "equal").otherwise("one slip").alias("name"),
                       F.when(gap <= 1, "within 1").when(gap <= 3, "within 3").otherwise("further").alias("birth_year"),
                       _agreement(F.col("gender_a"), F.col("gender_b")).alias("gender"), _agreement(F.col("area_a"), F.col("area_b")).alias("area"))


def chance_outcomes(patients: DataFrame) -> dict:
    """How often each outcome comes up between two patients picked at random."""
    years = patients.groupBy("patient_birth_year").count().toPandas()  # as many rows as there are birth years
    year, n = years["patient_birth_year"].to_numpy(int), years["count"].to_numpy(float)
    gap, pairs = np.abs(year[:, None] - year), np.outer(n, n) - np.diag(n)
    near, total = [pairs[gap <= most].sum() for most in (1, 3)], max(pairs[gap <= MOST_YEARS].sum(), 1)
    out = {("birth_year", "within 1"): near[0] / total, ("birth_year", "within 3"): (near[1] - near[0]) / total, ("birth_year", "further"): 1 - near[1] / total}
    for column in ("gender", "area"):
        counts = patients.filter(F.col(column).isNotNull()).groupBy(column).count()
        known, equal = counts.agg(F.sum("count"), F.sum(F.col("count") * (F.col("count") - 1))).first()
        both = ((known or 0) / max(n.sum(), 1)) ** 2
        same = (equal or 0) / max((known or 0) * ((known or 0) - 1), 1)
        out |= {(column, "equal"): both * same, (column, "different"): both * (1 - same), (column, "unknown"): 1 - both}
    return {key: max(float(p), 1e-6) for key, p in out.items()}


# What is assumed of two records of one person, as strongly as that many known pairs would tell.
EXPECTED = {("birth_year", "within 1"): 0.9, ("birth_year", "within 3"): 0.07, ("birth_year", "further"): 0.03,
            ("gender", "equal"): 0.95, ("gender", "different"): 0.05, ("area", "equal"): 0.8, ("area", "different"): 0.2}
EXPECTED_PAIRS = 10


def learn_weights(patterns: pd.DataFrame, random: dict, rounds: int = 500) -> tuple[float, dict]:
    """The share of matches, and for each outcome its chance among matches and among other pairs.

    ``patterns`` has a row per combination of outcomes with its count ``n``; ``random`` gives the chances among other pairs. No pair is
    known to match, so share and chances among matches are estimated by expectation-maximisation. An unknown value says nothing.
    """
    n = patterns["n"].to_numpy(float)
    rows = {key: (patterns[key[0]] == key[1]).to_numpy() for key in EXPECTED}
    known = {e: sum(random[k] for k in EXPECTED if k[0] == e) for e in EVIDENCE}
    others = {key: random[key] / known[key[0]] for key in EXPECTED}
    share, weights = 0.5, dict(EXPECTED)
    for _ in range(rounds):
        ratio = np.prod([np.where(rows[k], weights[k] / others[k], 1.0) for k in EXPECTED], axis=0)
        match = share * ratio / (share * ratio + 1 - share)
        before, share = share, ((n * match).sum() + 0.5) / (n.sum() + 1)
        seen = {e: sum((n * match)[rows[k]].sum() for k in EXPECTED if k[0] == e) for e in EVIDENCE}
        weights = {k: ((n * match)[rows[k]].sum() + EXPECTED_PAIRS * p) / (seen[k[0]] + EXPECTED_PAIRS) for k, p in EXPECTED.items()}
        if abs(share - before) < 1e-9:
            break
    return share, {key: (weights[key], others[key]) for key in EXPECTED}


def match_scores(patients: DataFrame) -> DataFrame:
    """Candidate pairs with their evidence, its ``weight`` (in bits, for or against a match) and the ``chance`` of one person.

    ``patients`` has ``name_key``, ``patient_birth_year``, ``gender`` and ``area``; the last two may be NULL.
    The weights are learned from the counts of at most a few dozen combinations of outcomes.
    """
    patients = patients.checkpoint(eager=True)
    pairs = candidate_pairs(patients).checkpoint(eager=True)
    patterns = pairs.groupBy(*EVIDENCE).agg(F.count(F.lit(1)).alias("n")).toPandas()
    if patterns.empty:
        return pairs.withColumns({"weight": F.lit(0.0), "chance": F.lit(0.0)})
    share, weights = learn_weights(patterns, chance_outcomes(patients))
    bits = sum((F.when(F.col(e) == o, F.lit(float(np.log2(m / u)))).otherwise(0.0) for (e, o), (m, u) in weights.items()), F.lit(0.0))
    prior = float(np.log2(share / (1 - share)))
    return pairs.withColumn("weight", bits).withColumn("chance", 1 / (1 + F.pow(F.lit(2.0), -(F.col("weight") + prior))))


def patient_match_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely register patients with like names are one person."""
    curated = curate_register(spark, root).select("name", "approx_year_of_birth", "gender").checkpoint(eager=True)  # classified once for all uses
    rows = with_patient(curated).filter("patient_birth_year IS NOT NULL").select(*PATIENT, "gender").checkpoint(eager=True)
    genders = most_frequent(rows, PATIENT, ("gender",), (R.GENDER_DEFAULT,))
    single = address_ids(spark, root).filter(F.size("address_ids") == 1).select("name_key", F.col("address_ids")[0].alias("patient_id"))
    areas = single.join(current_address_book(spark, root), "patient_id").select("name_key", F.upper(F.trim("area_code")).alias("area"))
    patients = rows.select(*PATIENT).distinct().join(genders, list(PATIENT), "left").join(areas, "name_key", "left")
    return match_scores(patients.select(*PATIENT, "gender", F.nullif("area", F.lit("")).alias("area")))

"""What became of patients: their records, follow-up, complications, survival, cancer factors and findings in free text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators import tables as T
from ..sources.parquet import treatments
from .curate import classify_rows, curate_register, keep_condition
from .patients import address_register_link, current_address_book, repeat_cancer_intervals, treatments_by_day, with_patient

PATIENT = ("name_key", "patient_birth_year")
INCOMPLETE = "Incomplete Excision"

# Findings that the histology rules look for, anywhere in a text.
FINDINGS = ("well", "mod", "poor", "kerato", "nodular", "micro", "infil", "sclerosing", "morpho", "situ", "melanoma", "actinic", "superficial")
DENIALS = ("no", "not", "nil", "without")
_WORD = r"(?<!\p{L})(?:%s)(?!\p{L})"
CLAUSE_END = r"[.;\r\n]|" + _WORD % "but"


def denied_part(clause: Column) -> Column:
    """What follows the first word of denial in a clause; empty without one."""
    return F.regexp_extract(clause, "(?s)" + _WORD % "|".join(DENIALS) + "(.*)", 1)


def finding_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct free text, the findings in it, how often each is mentioned, and how often it is denied.

    A mention is denied if a word of denial stands before it in its clause.
    """
    texts = curate_register(spark, root).filter("other IS NOT NULL").groupBy("other").agg(F.count(F.lit(1)).alias("n_rows"))
    denied = F.array_join(F.transform(F.split("other", CLAUSE_END), denied_part), "\n")
    counts = [F.struct(F.lit(f).alias("finding"), F.regexp_count("other", F.lit(f)).cast("bigint").alias("n_mentions"),
                       F.regexp_count("denied", F.lit(f)).cast("bigint").alias("n_denied")) for f in FINDINGS]
    return texts.withColumn("denied", denied).select("other", "n_rows", F.explode(F.array(*counts)).alias("f")).filter("f.n_mentions > 0") \
        .select("other", "f.*", "n_rows")


def most_frequent(rows: DataFrame, keys, columns, unknown=()) -> DataFrame:
    """Per key the most frequent known value of each text column; of equally frequent ones the first in binary order."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    counts = rows.select(*keys, values.alias("v")).filter(F.col("v.value").isNotNull() & ~F.col("v.value").isin(*unknown)).groupBy(*keys, "v").agg(
        F.count(F.lit(1)).alias("n"))
    best = lambda c: F.min(F.when(F.col("v.column") == c, F.struct(-F.col("n"), F.col("v.value").alias("value")))).getField("value").alias(c)
    return counts.groupBy(*keys).agg(*[best(c) for c in columns])


def patient_index(spark: SparkSession, root: str) -> DataFrame:
    """One record per register patient: best-known details, treatment history, and the current address if it is certain."""
    rows = with_patient(curate_register(spark, root)).filter("patient_birth_year IS NOT NULL")
    history = rows.groupBy(*PATIENT).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("cancer_flag") == 1).alias("n_cancer"),
                                         F.min("file_year").alias("first_year"), F.max("file_year").alias("last_year"))
    details = most_frequent(rows, PATIENT, ("gender", "quintile", "dob"), (R.GENDER_DEFAULT, R.QUINTILE_DEFAULT))
    certain = address_register_link(spark, root).filter("status = 'matched' AND n_patients = 1").select("name_key", F.col("address_ids")[0].alias("patient_id"))
    book = current_address_book(spark, root).select("patient_id", "area_code", "street", "phone")
    addresses = certain.join(book, "patient_id", "left")  # before the patients, as those without an address would all meet in one task
    return history.join(details, list(PATIENT), "left").join(addresses, "name_key", "left").select(
        *PATIENT, "gender", "quintile", "dob", "n_rows", "n_cancer", "first_year", "last_year", "patient_id", "area_code", "street", "phone")


def incomplete_excision() -> Column:
    return (F.col("cancer_flag") == 1) & (F.col("surgical_results") == INCOMPLETE)


def incomplete_excision_followup(spark: SparkSession, root: str) -> DataFrame:
    """Every day on which a patient's cancer was not fully removed, with the next treatment of the same site."""
    days = treatments_by_day(curate_register(spark, root)).filter("patient_birth_year IS NOT NULL AND day IS NOT NULL") \
        .groupBy(*PATIENT, "site", "day").agg(F.count_if(incomplete_excision()).alias("n_rows"))
    later = F.lead("day").over(Window.partitionBy(*PATIENT, "site").orderBy("day"))
    days = days.withColumn("next_date", F.when(F.col("site") != R.SITE_DEFAULT, later))
    return days.filter("n_rows > 0").select(*PATIENT, "site", F.col("day").alias("incomplete_date"), "n_rows", "next_date",
                                            F.date_diff("next_date", "day").alias("days_to_next"))


def untraceable_incomplete_excisions(spark: SparkSession, root: str) -> int:
    """How many incomplete excisions have no known patient or no readable day, and so no follow-up."""
    return treatments_by_day(curate_register(spark, root)).filter(incomplete_excision() & F.expr("patient_birth_year IS NULL OR day IS NULL")).count()


def practice_complication_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each practice's complications beside those expected from all practices' shares for its sites and procedures."""
    practice = F.nullif(F.regexp_extract("source_file", "/extract/([^/]+)", 1), F.lit("")).alias("practice")
    rows = T.union_all([T.align(df, layout, carry=(practice,)) for layout, df in treatments(spark, root).items()]).distinct().filter(keep_condition())
    case = ("site", "procedure_type")
    cases = classify_rows(rows, carry=("practice",)).groupBy("practice", *case).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("surgical_results") != R.OUTCOME_DEFAULT).alias("bad"))
    chances = cases.groupBy(*case).agg((F.sum("bad") / F.sum("n")).alias("chance"))
    known = cases.join(chances, list(case)).groupBy("practice").agg(
        F.sum("n").alias("n_rows"), F.sum("bad").alias("n_complicated"), F.sum(F.col("n") * F.col("chance")).alias("n_expected"),
        F.sqrt(F.sum(F.col("n") * F.col("chance") * (1 - F.col("chance")))).alias("spread"))
    return known.withColumn("ratio", F.try_divide("n_complicated", "n_expected"))


def cancer_free_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis the share of patients still without another cancer treatment after so many days (Kaplan-Meier).

    A day's diagnoses are kept with it, and the end of the register is found among the counts, so the register is gone through once.
    """
    labels = {f"{marker.column}_flag": marker.label for marker in R.MARKERS.values()}
    days = repeat_cancer_intervals(spark, root, tuple(F.bool_or(F.col(flag) == label).alias(flag) for flag, label in labels.items()))
    own = Window.partitionBy(*PATIENT).orderBy("treatment_date")
    firsts = days.withColumn("second", F.lead("treatment_date").over(own)) \
        .withColumn("last", F.last("treatment_date").over(own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).filter("cancer_day_number = 1")
    diagnosis = F.explode(F.array_compact(F.array(*[F.when(F.col(flag), label) for flag, label in labels.items()]))).alias("diagnosis")
    watched = firsts.select(diagnosis, F.date_diff("second", "treatment_date").alias("to_second"),
                            F.when(F.col("second").isNull(), F.col("treatment_date")).alias("since"), "last")
    counts = watched.groupBy("diagnosis", "to_second", "since").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"))
    end = F.max("last").over(Window.partitionBy())  # over a few rows per day of the register's years, as below
    events = F.when(F.col("to_second").isNotNull(), F.col("n")).otherwise(0)
    counts = counts.select("diagnosis", F.coalesce("to_second", F.date_diff(end, "since")).alias("days"), "n", events.alias("events")) \
        .groupBy("diagnosis", "days").agg(F.sum("n").alias("n"), F.sum("events").alias("n_events"))
    order = Window.partitionBy("diagnosis").orderBy("days")  # as many rows as there are days in the register's years
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))).filter("n_events > 0")
    free = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("diagnosis", "days", "n_at_risk", "n_events", free.alias("free_share"))


FACTORS = ("age_group", "gender", "quintile")
PENALTY = 0.0005


def fit_log_odds(design: np.ndarray, n: np.ndarray, positive: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients that minimise the mean negative log-likelihood plus ``penalty`` times the squares of all but the first, by Newton's method."""
    total, ridge = n.sum(), 2 * penalty * np.r_[0.0, np.ones(design.shape[1] - 1)]
    share = min(max(positive.sum() / total, 1e-9), 1 - 1e-9)
    weights = np.r_[np.log(share / (1 - share)), np.zeros(design.shape[1] - 1)]
    loss = lambda w: (n * np.logaddexp(0, design @ w) - positive * (design @ w)).sum() / total + (ridge * w * w).sum() / 2
    for _ in range(200):
        chance = 1 / (1 + np.exp(-(design @ weights)))
        slope = design.T @ (n * chance - positive) / total + ridge * weights
        step = np.linalg.solve((design.T * (n * chance * (1 - chance))) @ design / total + np.diag(ridge + 1e-15), slope)
        size = 1.0
        while loss(weights - size * step) > loss(weights) and size > 1e-9:
            size /= 2
        weights = weights - size * step
        if np.abs(step).max() < 1e-12:
            break
    return weights


def cancer_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Per age group, sex and quintile the share of cancers, and that share with the other two factors held equal.

    The rows are counted by label first, so the model is fitted to one row per combination: a few hundred at most.
    """
    cells = curate_register(spark, root).groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("cancer_flag").alias("cancer")).toPandas()
    schema = "factor string, level string, n_rows bigint, cancer_share double, adjusted_share double"
    if cells.empty:
        return spark.createDataFrame([], schema)
    levels = [(f, level) for f in FACTORS for level in sorted(cells[f].unique())]
    design = np.column_stack([np.ones(len(cells)), *[(cells[f] == level).to_numpy(float) for f, level in levels]])
    n, cancer = cells["n"].to_numpy(float), cells["cancer"].to_numpy(float)
    same = cancer.sum() in (0, n.sum())
    weights = None if same else fit_log_odds(design, n, cancer, PENALTY)
    rows = []
    for factor, level in levels:
        own = (cells[factor] == level).to_numpy()
        moved = design.copy()
        moved[:, 1:] = [[float(v == level) if f == factor else x for x, (f, v) in zip(row, levels)] for row in design[:, 1:]]
        adjusted = cancer.sum() / n.sum() if same else (n / (1 + np.exp(-(moved @ weights)))).sum() / n.sum()
        rows.append((factor, level, int(n[own].sum()), float(cancer[own].sum() / n[own].sum()), float(adjusted)))
    return spark.createDataFrame(rows, schema)

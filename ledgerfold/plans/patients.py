"""Patients across registers and address sheets: links, addresses, areas, repeat treatments and a shareable extract.

Names are compared by their letters only. Groups are reduced before they are
shuffled: jobs join one row per name, patient or address id, not raw rows.
"""

from __future__ import annotations

import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..operators import grid as G
from ..operators import tables as T
from ..sources.parquet import table, treatments
from .analytics import name_key, resolve_patients
from .curate import classify_rows, curate_register, keep_condition, reject_reason
from .registers import address_rows
from .reports import combine_years

ADDRESS_TABLES = ("address_sheet_rows", "patient_address_rows")
ADDRESS_COLUMNS = ("full_name", "area_code", "street", "phone")

# Distinct patients that a group of equal age band, sex and quintile needs to be shared.
LEAST_GROUP = 5


def listed_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a patient id of both address tables, with the time and place each was listed."""
    parts = []
    for rank, name in enumerate(ADDRESS_TABLES):
        grid = table(spark, root, name)
        times = grid.groupBy("source").agg(F.max("modified_at").alias("listed_at"))
        parts.append(address_rows(grid).select(
            *G.SHEET, "row_index", F.lit(rank).alias("rank"),
            *[G.pick("names", "cells", c).alias(c) for c in ("patient_id", *ADDRESS_COLUMNS)])
            .filter(F.col("patient_id").isNotNull()).join(times, "source"))
    return T.union_all(parts)


def current_address_book(spark: SparkSession, root: str) -> DataFrame:
    """Per patient id the address on the newest row that lists it, and how many rows do."""
    newest = F.max(F.struct("listed_at", "source", "sheet", "row_index", "rank", *ADDRESS_COLUMNS))
    book = listed_addresses(spark, root).groupBy("patient_id").agg(newest.alias("row"), F.count(F.lit(1)).alias("n_rows"))
    return book.select("patient_id", *[f"row.{c}" for c in ADDRESS_COLUMNS], "row.listed_at", "n_rows")


def publish_address_book(spark: SparkSession, root: str, path: str) -> None:
    """Replace the table at ``path`` with the current address book."""
    current_address_book(spark, root).write.mode("overwrite").parquet(path)


def address_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per name key the address ids listed under it, sorted."""
    listed = listed_addresses(spark, root).select(X.letters_key("full_name").alias("name_key"), "patient_id")
    return listed.filter("name_key <> ''").groupBy("name_key").agg(F.array_sort(F.collect_set("patient_id")).alias("address_ids"))


def address_register_link(spark: SparkSession, root: str) -> DataFrame:
    """Every name of the classified table with its patients and the address ids listed under it."""
    curated = curate_register(spark, root)
    names = curated.groupBy(name_key("name").alias("name_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    patients = resolve_patients(curated).groupBy("name_key").agg(F.count_distinct("patient_birth_year").alias("n_patients"))
    ids = F.coalesce("address_ids", F.array().cast("array<string>"))
    status = F.when(F.size(ids) == 0, "unmatched").when(F.size(ids) == 1, "matched").otherwise("ambiguous")
    return names.join(patients, "name_key", "left").join(address_ids(spark, root), "name_key", "left").select(
        "name_key", "n_rows", F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"), ids.alias("address_ids"), status.alias("status"))


def cancer_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Treatments and cancers by the area of the one address listed under the patient's name, else 'N/A'."""
    names = curate_register(spark, root).groupBy(name_key("name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("cancer_flag") == 1).alias("cancer"),
        F.count_if(F.col("mm_flag") != R.MARKER_DEFAULT).alias("mm"))
    single = address_ids(spark, root).filter(F.size("address_ids") == 1).select("name_key", F.col("address_ids")[0].alias("patient_id"))
    areas = current_address_book(spark, root).select("patient_id", F.upper(X.strip_edges("area_code")).alias("area"))
    area = F.when(F.col("area") != "", F.col("area")).otherwise("N/A")
    return names.join(single, "name_key", "left").join(areas, "patient_id", "left").groupBy(area.alias("area")).agg(
        F.count(F.lit(1)).alias("n_names"), F.sum("rows").alias("n_rows"), F.sum("cancer").alias("n_cancer"), F.sum("mm").alias("n_mm"),
        (F.sum("cancer") / F.sum("rows")).alias("cancer_share"))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one letter inserted, deleted or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    edits = F.levenshtein(a, b)
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                                 F.substring(a, i + 2, F.length(a))) == b
    swap = (edits == 2) & (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)
    return (edits == 1) | swap


def without_letter(name: Column, i: Column) -> Column:
    """``name`` without its letter number ``i``; all of it for 0."""
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a before b, of the distinct keys ``name`` that are one slip apart.

    Such names share a text that is one of them or either with one letter
    left out. So few names share each text that all of them are compared.
    Texts meet by their first and last two letters. These are the name's own
    unless one of its outer letters is left out, so a name is shuffled five
    times at most, and its other texts are made afterwards.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # not fewer for few bytes, as the texts take more room
    name, left_out, length = F.col("name"), F.col("left_out"), F.length("name")
    outer = F.filter(F.array_distinct(F.array(F.lit(0), F.lit(1), F.lit(2), length - 1, length)), lambda i: i.between(0, length))
    text = without_letter(name, left_out)
    dealt = names.select("name", F.explode(outer).alias("left_out")) \
        .select("name", "left_out", F.concat(F.left(text, F.lit(2)), F.right(text, F.lit(2))).alias("ends")).repartition(tasks, "ends")
    inner = F.when((left_out == 0) & (length >= 5), F.concat(F.array(F.lit(0)), F.sequence(F.lit(3), length - 2))).otherwise(F.array(left_out))
    texts = dealt.select("name", "ends", F.explode(inner).alias("left_out")).select("name", "ends", text.alias("text"))
    before = Window.partitionBy("ends", "text").orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    pairs = texts.select(F.collect_list("name").over(before).alias("earlier"), F.col("name").alias("b")).select(F.explode("earlier").alias("a"), "b")
    return pairs.distinct().filter(one_slip_apart(F.col("a"), F.col("b")))


def misspelt_patient_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Patients born within a year of each other whose names are one slip apart."""
    patients = resolve_patients(curate_register(spark, root)).groupBy("name_key", "patient_birth_year").agg(F.sum("n_rows").alias("n_rows"))
    side = lambda s: patients.select(F.col("name_key").alias(f"name_key_{s}"), F.col("patient_birth_year").alias(f"birth_year_{s}"), F.col("n_rows").alias(f"n_rows_{s}"))
    names = similar_names(patients.select(F.col("name_key").alias("name")).distinct())
    pairs = names.join(side("a"), F.col("a") == F.col("name_key_a")).join(side("b"), F.col("b") == F.col("name_key_b"))
    apart = F.abs(F.col("birth_year_a").cast("bigint") - F.col("birth_year_b"))
    return pairs.filter(apart <= 1).drop("a", "b")


def with_patient(curated: DataFrame) -> DataFrame:
    """``curated`` with ``name_key`` and the birth year of the row's patient (NULL without one)."""
    known = resolve_patients(curated).select("name_key", F.col("approx_year_of_birth").alias("_year"), "patient_birth_year")
    rows = curated.withColumn("name_key", name_key("name"))
    return rows.join(known.withColumnRenamed("name_key", "_key"), (F.col("name_key") == F.col("_key")) & (F.col("approx_year_of_birth") == F.col("_year")), "left") \
        .drop("_key", "_year")


def treatment_day(text: Column) -> Column:
    """The date written yyyy-MM-dd, with or without a time, or dd/MM/yyyy; NULL for anything else."""
    text = F.trim(text)
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"), F.substring(text, 1, 10))
    british = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.regexp_replace(text, "^(..)/(..)/(....)", "$3-$2-$1"))
    return F.coalesce(iso, british).try_cast("date")


def treatments_by_day(curated: DataFrame) -> DataFrame:
    return with_patient(curated).withColumn("day", treatment_day(F.col("date_of_treatment")))


def repeat_cancer_intervals(spark: SparkSession, root: str, of_day: tuple[Column, ...] = ()) -> DataFrame:
    """Every patient's cancer treatment days in order, with the days since the one before.

    ``of_day`` adds aggregates of a day's cancer rows.
    """
    rows = treatments_by_day(curate_register(spark, root)).filter((F.col("cancer_flag") == 1) & F.col("patient_birth_year").isNotNull() & F.col("day").isNotNull())
    days = rows.groupBy("name_key", "patient_birth_year", F.col("day").alias("treatment_date")).agg(F.count(F.lit(1)).alias("n_rows"), *of_day)
    order = Window.partitionBy("name_key", "patient_birth_year").orderBy("treatment_date")
    return days.withColumn("cancer_day_number", F.row_number().over(order)) \
        .withColumn("days_since_previous", F.date_diff("treatment_date", F.lag("treatment_date").over(order)))


def shareable(curated: DataFrame, secret: str) -> tuple[DataFrame, DataFrame]:
    """Rows without identities, and the groups whose rows are withheld for having too few patients."""
    group = ["age_group", "gender", "quintile"]
    rows = with_patient(curated)
    groups = rows.select(*group, "name_key", "patient_birth_year").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("n_patients"))
    inner = F.sha2(F.concat_ws("|", F.lit(secret), "name_key", F.coalesce(F.col("patient_birth_year").cast("string"), F.lit(""))), 256)
    token = F.sha2(F.concat_ws("|", F.lit(secret), inner), 256)
    kept = rows.join(groups.filter(F.col("n_patients") >= LEAST_GROUP), group).select(
        token.alias("patient_token"), "file_year", *group, "cancer_flag", "sub_type", "site", "procedure_type", "surgical_results")
    return kept, groups.filter(F.col("n_patients") < LEAST_GROUP)


def research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The classified table without names, dates and free text; rare groups are withheld.

    Patients appear as tokens keyed by ``secret``; without one, a new secret is drawn and kept nowhere.
    """
    return shareable(curate_register(spark, root), secret or secrets.token_hex(32))[0]


def publish_research_extract(spark: SparkSession, root: str, path: str, secret: str | None = None) -> int:
    """Replace ``path`` with the extract; returns how many rows were withheld."""
    curated = curate_register(spark, root)
    shareable(curated, secret or secrets.token_hex(32))[0].write.mode("overwrite").parquet(path)
    return curated.count() - spark.read.parquet(path).count()


def practice_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per practice and year how many rows are repeated, rejected or lack a usable value."""
    practice = F.nullif(F.regexp_extract("source_file", "/extract/([^/]+)", 1), F.lit("")).alias("practice")
    rows = T.union_all([T.align(df, layout, carry=(practice,)) for layout, df in treatments(spark, root).items()])
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).withColumn("rejected", reject_reason().isNotNull())
    rows = classify_rows(distinct, carry=("practice", "n", "rejected"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    usable = lambda condition: total(~F.col("rejected") & condition)
    return rows.groupBy("practice", "file_year").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), total(F.col("rejected")).alias("n_rejected"),
        usable(F.col("age").isNull()).alias("n_no_age"), usable(F.col("gender") == R.GENDER_DEFAULT).alias("n_no_gender"),
        usable(F.col("quintile") == R.QUINTILE_DEFAULT).alias("n_no_quintile"), usable(F.col("site") == R.SITE_DEFAULT).alias("n_no_site"),
        usable((F.col("cancer_flag") == 1) & F.col("sub_type").isNull()).alias("n_cancer_no_subtype"))


def clinical_diagnosis_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per year and cancer type, how often the diagnosis suspected before surgery was the recorded one."""
    rows = combine_years(treatments(spark, root)["recent"]).withColumnRenamed("date", "date_of_treatment") \
        .withColumn("file_year", X.digits_int("file_year")).filter(keep_condition())
    both = [(m.label, X.marker_set(replace(m, column=f"clinical_indication_{m.column}")), X.marker_set(m)) for m in R.MARKERS.values()]
    counts = rows.groupBy("file_year").agg(*[F.struct(
        F.lit(label).alias("diagnosis"), F.count_if(suspected).alias("n_suspected"), F.count_if(confirmed).alias("n_confirmed"),
        F.count_if(suspected & confirmed).alias("n_both")).alias(f"_{i}") for i, (label, suspected, confirmed) in enumerate(both)])
    each = counts.select("file_year", F.explode(F.array(*[f"_{i}" for i in range(len(both))])).alias("d")).select("file_year", "d.*")
    return each.withColumn("predictive_value", F.try_divide("n_both", "n_suspected")).withColumn("sensitivity", F.try_divide("n_both", "n_confirmed"))

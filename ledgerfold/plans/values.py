"""Lookup tables of the register's cleaning rules over the values that occur.

Each job takes every distinct raw value of one or more columns across the
three yearly extract tables and shows what the cleaning rule makes of it.
They are the quickest way to review a rule change: the output is small (one
row per distinct spelling) however large the register grows.

Plan shape: the three scans read only the named columns, a partial aggregate
de-duplicates each side before the single shuffle, and the rule itself is a
projection inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..sources.parquet import treatments
from .curate import aligned_layouts, subtype, compound_subtype


def distinct_raw(spark: SparkSession, root: str, columns_by_layout: dict[str, tuple[str, ...]]) -> DataFrame:
    """Distinct values, NULL included once, of the given columns of each layout, as ``raw``."""
    tables = treatments(spark, root)
    parts = [tables[layout].select(F.col(c).cast("string").alias("raw"))
             for layout, cols in columns_by_layout.items() for c in cols]
    return reduce(DataFrame.union, parts).distinct()


def _same_column(name: str) -> dict[str, tuple[str, ...]]:
    return {layout: (name,) for layout in R.LAYOUT_COLUMNS}


def _closure_columns() -> dict[str, tuple[str, ...]]:
    return {"recent": ("closure_type",), "middle": ("flap_graft",), "first": ("flap_graft",)}


def distinct_markers(spark: SparkSession, root: str, with_text: bool = False) -> DataFrame:
    cols = ["scc", "bcc", "mm"] + (["other"] if with_text else [])
    tables = treatments(spark, root)
    return reduce(DataFrame.union, [t.select(*cols) for t in tables.values()]).distinct()


def lenient_int(spark: SparkSession, root: str) -> DataFrame:
    """Integer age read from every distinct age text."""
    raw = distinct_raw(spark, root, _same_column("age"))
    return raw.select("raw", X.lenient_int("raw").alias("age"))


def letters_key(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _same_column("site"))
    return raw.select("raw", X.letters_key("raw").alias("key"))


def trimmed_key(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _closure_columns())
    return raw.select("raw", X.trimmed_key("raw").alias("key"))


def gender_decode(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _same_column("m_f"))
    return raw.select("raw", X.recode(X.trimmed_key("raw"), R.GENDER_CODES, R.GENDER_DEFAULT).alias("gender"))


def quintile_validate(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _same_column("q"))
    return raw.select("raw", X.keep_allowed("raw", R.QUINTILES, R.QUINTILE_DEFAULT).alias("quintile"))


def site_canonical(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _same_column("site"))
    return raw.select("raw", X.recode(X.letters_key("raw"), R.SITES, R.SITE_DEFAULT).alias("site"))


def procedure_canonical(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, _closure_columns())
    return raw.select("raw", X.recode(X.trimmed_key("raw"), R.PROCEDURES, R.PROCEDURE_DEFAULT)
                      .alias("procedure_type"))


def lowercase_text(spark: SparkSession, root: str) -> DataFrame:
    raw = distinct_raw(spark, root, {layout: ("name", "other") for layout in R.LAYOUT_COLUMNS})
    return raw.select("raw", X.lowercase("raw").alias("lowered"))


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct integer age (NULL once) with its reporting band."""
    ages = distinct_raw(spark, root, _same_column("age")).select(X.lenient_int("raw").alias("age")).distinct()
    return ages.select("age", X.band("age", R.AGE_BANDS, R.AGE_TOP_BAND, R.AGE_DEFAULT).alias("age_group"))


def approx_birth_year(spark: SparkSession, root: str) -> DataFrame:
    aligned = reduce(DataFrame.union, [df.select("file_year", X.lenient_int("age").alias("age"))
                                       for df in aligned_layouts(treatments(spark, root))])
    pairs = aligned.distinct()
    return pairs.select("file_year", "age", X.birth_year("file_year", "age").alias("approx_year_of_birth"))


def diagnosis_flags(spark: SparkSession, root: str) -> DataFrame:
    return distinct_markers(spark, root).select(
        "scc", "bcc", "mm",
        X.flag_label(R.MARKERS["S"]).alias("scc_flag"),
        X.flag_label(R.MARKERS["B"]).alias("bcc_flag"),
        X.flag_label(R.MARKERS["M"]).alias("mm_flag"),
    )


def cancer_flag(spark: SparkSession, root: str) -> DataFrame:
    return distinct_markers(spark, root).select("scc", "bcc", "mm",
                                                X.any_flag(R.MARKERS.values()).alias("cancer_flag"))


def histology_subtype(spark: SparkSession, root: str) -> DataFrame:
    return distinct_markers(spark, root, True).select("scc", "bcc", "mm", "other",
                                                      subtype("as_written").alias("sub_type"))


def histology_subtype_corrected(spark: SparkSession, root: str) -> DataFrame:
    return distinct_markers(spark, root, True).select("scc", "bcc", "mm", "other",
                                                      subtype("corrected").alias("sub_type"))


def compound_subtype_labels(spark: SparkSession, root: str) -> DataFrame:
    sub = subtype("as_written")
    return distinct_markers(spark, root, True).select(
        "scc", "bcc", "mm", "other", sub.alias("sub_type"),
        compound_subtype(sub, F.lower("other")).alias("subtype_cpy"))


def surgical_outcome(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c, _ in R.OUTCOMES]
    aligned = reduce(DataFrame.union, [df.select(*cols) for df in aligned_layouts(treatments(spark, root))])
    return aligned.distinct().select(*cols, X.first_present(R.OUTCOMES, R.OUTCOME_DEFAULT)
                                     .alias("surgical_results"))

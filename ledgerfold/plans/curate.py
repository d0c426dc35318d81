"""Curation: aligned yearly layouts -> the 19-column classified treatment table.

Plan shape: three scans (only the 17 needed columns are read) -> per-layout
projection -> one union -> one distinct (partial aggregate on each side of a
single shuffle) -> one fused filter + projection. The classification rules
are built-in expressions inside whole-stage code generation; the site and
procedure dictionaries are constant-folded map literals, so no join and no
broadcast are needed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..operators import tables as T
from ..sources.parquet import treatments


def aligned_layouts(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Each yearly layout projected onto the 17 common columns."""
    return [T.align(df, layout) for layout, df in tables.items()]


def aligned_distinct(tables: dict[str, DataFrame]) -> DataFrame:
    """Set union of the aligned layouts on raw values, before any cleaning."""
    return T.union_distinct(aligned_layouts(tables))


def keep_condition() -> Column:
    """The three curation filters: a real date, a year and a plausible name."""
    return (~T.sentinel_date("date_of_treatment")) & F.col("file_year").isNotNull() & \
        (~T.bad_name("name"))


def reject_reason() -> Column:
    """First failing curation check, or NULL for a kept row."""
    return (F.when(T.sentinel_date("date_of_treatment"), F.lit("sentinel_date"))
            .when(F.col("file_year").isNull(), F.lit("missing_year"))
            .when(T.bad_name("name"), F.lit("bad_name")))


def subtype(mode: str = "as_written", text: Column | None = None) -> Column:
    """Histology subtype of ``text`` (else of lower-cased ``other``) under the chosen rule table."""
    return X.classify(F.lower("other") if text is None else text, R.SUBTYPE_RULES[mode])


def compound_subtype(sub_type: Column, text: Column) -> Column:
    """Compound finding from keyword pairs of lower-cased text, else ``sub_type``."""
    return X.classify(text, R.COMPOUND_RULES, default=sub_type)


def classify_rows(df: DataFrame, mode: str = "as_written", carry: tuple[str, ...] = ()) -> DataFrame:
    """Derive the 19 curated columns from aligned rows (no filtering), followed by those named in ``carry``.

    The free text is lower-cased, and its subtype found, in steps of their own, so that no rule repeats them.
    """
    age = X.lenient_int("age")
    sub, lowered_other = F.col("_sub_type"), F.col("_lowered")
    df = df.withColumn("_lowered", F.lower("other"))
    return df.withColumn("_sub_type", subtype(mode, lowered_other)).select(
        F.col("file_year").cast("int").alias("file_year"),
        F.lower("date_of_treatment").alias("date_of_treatment"),
        F.lower("name").alias("name"),
        F.lower("dob").alias("dob"),
        age.alias("age"),
        lowered_other.alias("other"),
        X.recode(X.trimmed_key("gender"), R.GENDER_CODES, R.GENDER_DEFAULT).alias("gender"),
        X.keep_allowed("quintile", R.QUINTILES, R.QUINTILE_DEFAULT).alias("quintile"),
        X.flag_label(R.MARKERS["S"]).alias("scc_flag"),
        X.flag_label(R.MARKERS["B"]).alias("bcc_flag"),
        X.flag_label(R.MARKERS["M"]).alias("mm_flag"),
        sub.alias("sub_type"),
        X.any_flag(R.MARKERS.values()).alias("cancer_flag"),
        X.recode(X.letters_key("site"), R.SITES, R.SITE_DEFAULT).alias("site"),
        X.recode(X.trimmed_key("closure_type"), R.PROCEDURES, R.PROCEDURE_DEFAULT)
        .alias("procedure_type"),
        X.first_present(R.OUTCOMES, R.OUTCOME_DEFAULT).alias("surgical_results"),
        X.band(age, R.AGE_BANDS, R.AGE_TOP_BAND, R.AGE_DEFAULT).alias("age_group"),
        compound_subtype(sub, lowered_other).alias("subtype_cpy"),
        X.birth_year(F.col("file_year").cast("int"), age).alias("approx_year_of_birth"),
        *carry,
    )


def curate(aligned: DataFrame, mode: str = "as_written") -> DataFrame:
    """Filter distinct aligned rows and derive the classified table."""
    return classify_rows(aligned.filter(keep_condition()), mode)


def quarantine(aligned: DataFrame) -> DataFrame:
    """Aligned rows the curation filters reject, with the first failing check."""
    reason = reject_reason()
    return aligned.select(*aligned.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


def curate_tables(tables: dict[str, DataFrame], mode: str = "as_written") -> DataFrame:
    return curate(aligned_distinct(tables), mode)


# Jobs over a folder of input tables --------------------------------------------------------

def curate_register(spark: SparkSession, root: str) -> DataFrame:
    """The classified treatment table from the three yearly extract tables."""
    return curate_tables(treatments(spark, root), "as_written")


def curate_register_corrected(spark: SparkSession, root: str) -> DataFrame:
    """As curate_register, with the subtype rules lower-cased and 'morpho' tied to BCC."""
    return curate_tables(treatments(spark, root), "corrected")


def layout_align(spark: SparkSession, root: str) -> DataFrame:
    """The three layouts on the 17 common columns, as a bag."""
    return T.union_all(aligned_layouts(treatments(spark, root)))


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    return aligned_distinct(treatments(spark, root))


def filter_sentinels(spark: SparkSession, root: str) -> DataFrame:
    return T.drop_sentinels(layout_align(spark, root))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    return T.require_present(layout_align(spark, root), ["file_year"])


def filter_name_pattern(spark: SparkSession, root: str) -> DataFrame:
    return T.require_pattern(layout_align(spark, root), "name")


def rejected_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aligned rows that curation drops, each with its reason."""
    return quarantine(union_distinct(spark, root))


def kept_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aligned rows that pass the curation filters."""
    return union_distinct(spark, root).filter(keep_condition())


def preview_limit(spark: SparkSession, root: str) -> DataFrame:
    """Up to 300 curated rows, for a quick look."""
    return T.preview(curate_register(spark, root), 300)

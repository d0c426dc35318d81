"""Reports over the classified treatment table and the aligned register rows.

Every report is a grouped aggregate: Spark computes partial counts on each
map task and shuffles only one small row per group and task, so the shuffle
volume depends on the number of groups (years, bands, sites), not on the
number of treatments. A hot group, such as one large practice's year, costs
nothing extra because it is pre-aggregated before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..operators import tables as T
from ..sources.parquet import treatments
from .curate import curate_register, kept_aligned, union_distinct


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def cancer_counts(curated: DataFrame) -> DataFrame:
    """Rows, per-diagnosis and any-cancer counts per register year."""
    return curated.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("scc_flag") != R.MARKER_DEFAULT).alias("n_scc"),
        _count_if(F.col("bcc_flag") != R.MARKER_DEFAULT).alias("n_bcc"),
        _count_if(F.col("mm_flag") != R.MARKER_DEFAULT).alias("n_mm"),
        _count_if(F.col("cancer_flag") == 1).alias("n_cancer"),
    )


def cancer_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return cancer_counts(curate_register(spark, root))


def age_gender_profile(spark: SparkSession, root: str) -> DataFrame:
    return curate_register(spark, root).groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("cancer_flag") == 1).alias("n_cancer"))


def quintile_cancer_rates(spark: SparkSession, root: str) -> DataFrame:
    counts = curate_register(spark, root).groupBy("quintile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("cancer_flag") == 1).alias("n_cancer"))
    return counts.withColumn("cancer_share", F.col("n_cancer") / F.col("n_rows"))


def site_subtype_matrix(spark: SparkSession, root: str) -> DataFrame:
    return curate_register(spark, root).groupBy("site", "sub_type").agg(F.count(F.lit(1)).alias("n_rows"))


def complication_rates_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    """Share of each surgical result within its procedure type.

    The window runs over the already aggregated (procedure, result) pairs,
    a few dozen rows, never over treatments.
    """
    pairs = curate_register(spark, root).groupBy("procedure_type", "surgical_results") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    per_proc = F.sum("n_rows").over(Window.partitionBy("procedure_type"))
    return pairs.withColumn("share", F.col("n_rows") / per_proc)


def precancerous_counts(spark: SparkSession, root: str) -> DataFrame:
    return curate_register(spark, root) \
        .filter(F.col("subtype_cpy").startswith("Actinic Keratosis")) \
        .groupBy("file_year", "subtype_cpy").agg(F.count(F.lit(1)).alias("n_rows"))


def incomplete_excision_by_site(spark: SparkSession, root: str) -> DataFrame:
    counts = curate_register(spark, root).groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("surgical_results") == "Incomplete Excision").alias("n_incomplete"))
    return counts.withColumn("incomplete_share", F.col("n_incomplete") / F.col("n_rows"))


def unmapped_site_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw site spellings of kept rows that the site dictionary does not know."""
    kept = kept_aligned(spark, root).filter(F.col("site").isNotNull())
    label = X.recode(X.letters_key("site"), R.SITES, R.SITE_DEFAULT)
    return kept.filter(label == R.SITE_DEFAULT).groupBy(F.col("site").alias("site_raw")) \
        .agg(F.count(F.lit(1)).alias("n_rows")) \
        .select("site_raw", X.letters_key("site_raw").alias("key"), "n_rows")


def unmapped_procedure_values(spark: SparkSession, root: str) -> DataFrame:
    """Closure keys of kept rows missing from the procedure dictionary.

    Two-level aggregate: (key, spelling) counts first, then per key, so no
    group ever collects raw values.
    """
    kept = kept_aligned(spark, root).filter(F.col("closure_type").isNotNull())
    key = X.trimmed_key("closure_type")
    by_spelling = kept.select(key.alias("key"), "closure_type") \
        .filter(~F.col("key").isin(*R.PROCEDURES)) \
        .groupBy("key", "closure_type").agg(F.count(F.lit(1)).alias("n"))
    return by_spelling.groupBy("key").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                          F.count(F.lit(1)).cast("bigint").alias("n_spellings"))


def cross_year_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Aligned rows repeated verbatim (NULL equal to NULL) in files of several years.

    The distinct rows are grouped on the 16 non-year columns; only the
    distinct years of a group are collected, at most one per register year.
    """
    rest = list(R.ALIGNED_COLUMNS[1:])
    rows = union_distinct(spark, root).filter(F.col("file_year").isNotNull())
    grouped = rows.groupBy(*rest).agg(F.array_sort(F.collect_set("file_year")).alias("years"))
    return grouped.withColumn("n_years", F.size("years")).filter(F.col("n_years") >= 2)


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Total and unique rows per yearly layout, with lineage reduced to the year."""
    tables = {name: T.tag_source(df) for name, df in treatments(spark, root).items()}
    return T.duplicate_report(tables, by="layout")


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    t = treatments(spark, root)
    return T.union_all([t["recent"], t["middle"], t["first"]])


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return T.deduplicate(treatments(spark, root)["first"])


def file_year_tag(spark: SparkSession, root: str) -> DataFrame:
    return T.tag_source(treatments(spark, root)["middle"])


def combine_years(df: DataFrame) -> DataFrame:
    """Yearly rows tagged with the text year of their file, exact copies removed."""
    return T.deduplicate(T.tag_source(df))


def combine_recent_years(spark: SparkSession, root: str) -> DataFrame:
    return combine_years(treatments(spark, root)["recent"])


def combine_middle_years(spark: SparkSession, root: str) -> DataFrame:
    return combine_years(treatments(spark, root)["middle"])

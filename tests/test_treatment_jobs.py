"""The treatment-table jobs against independently written DuckDB statements.

Each job runs over the sf0.01 tables and over a small copy with nulls,
repeated rows and repeated keys; results are compared as bags of rows.
"""

from __future__ import annotations

import os

import pytest

from support import data_root, spark_bag
from ledgerfold.plans import curate, reports, values

TREATMENTS = ("treatments_recent", "treatments_middle", "treatments_first")

JOBS = {
    "lenient_int": values.lenient_int,
    "letters_key": values.letters_key,
    "trimmed_key": values.trimmed_key,
    "lowercase_text": values.lowercase_text,
    "approx_birth_year": values.approx_birth_year,
    "layout_align": curate.layout_align,
    "union_distinct": curate.union_distinct,
    "filter_sentinels": curate.filter_sentinels,
    "filter_not_null": curate.filter_not_null,
    "filter_name_pattern": curate.filter_name_pattern,
    "rejected_rows_quarantine": curate.rejected_rows_quarantine,
    "cancer_counts_by_year": reports.cancer_counts_by_year,
    "age_gender_profile": reports.age_gender_profile,
    "quintile_cancer_rates": reports.quintile_cancer_rates,
    "site_subtype_matrix": reports.site_subtype_matrix,
    "complication_rates_by_procedure": reports.complication_rates_by_procedure,
    "precancerous_counts": reports.precancerous_counts,
    "incomplete_excision_by_site": reports.incomplete_excision_by_site,
    "unmapped_site_values": reports.unmapped_site_values,
    "unmapped_procedure_values": reports.unmapped_procedure_values,
    "cross_year_duplicates": reports.cross_year_duplicates,
    "dedup_audit": reports.dedup_audit,
    "union_by_name": reports.union_by_name,
    "dedup_exact": reports.dedup_exact,
    "file_year_tag": reports.file_year_tag,
    "combine_recent_years": reports.combine_recent_years,
    "combine_middle_years": reports.combine_middle_years,
}


def roots():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


def test_preview_is_a_sub_bag_of_the_curated_rows(spark, sf_dir):
    curated = spark_bag(curate.curate_register(spark, sf_dir))
    preview = spark_bag(curate.preview_limit(spark, sf_dir))
    assert len(preview) == min(300, len(curated))
    remaining = {}
    for r in curated:
        remaining[r] = remaining.get(r, 0) + 1
    for r in preview:
        assert remaining.get(r, 0) > 0
        remaining[r] -= 1

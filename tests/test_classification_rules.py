"""The classification rules on worked cases: made-up treatment rows with the labels they must get."""

from __future__ import annotations

import pytest

from support import write_treatments
from ledgerfold.plans import curate, values

# Cells of a treatment row, and columns of the classified table as the rules always were.
CASES = (
    ({"m_f": " m "}, {"gender": "Male"}), ({"m_f": "F"}, {"gender": "Female"}), ({"m_f": "male"}, {"gender": "N/A"}), ({}, {"gender": "N/A"}),
    ({"q": "5"}, {"quintile": "5"}), ({"q": "3.0"}, {"quintile": "Not Provided"}), ({"q": "0"}, {"quintile": "Not Provided"}), ({}, {"quintile": "Not Provided"}),
    ({"age": " 70 "}, {"age": 70, "age_group": "61-70", "approx_year_of_birth": 1950}), ({"age": "61.0"}, {"age": 61, "age_group": "61-70"}),
    ({"age": "45y"}, {"age": None, "age_group": "N/A", "approx_year_of_birth": None}), ({"age": "1e2"}, {"age": None}), ({"age": "-3.7"}, {"age": -3, "age_group": "0-30"}),
    ({"age": "30"}, {"age_group": "0-30"}), ({"age": "31"}, {"age_group": "31-40"}), ({"age": "90"}, {"age_group": "81-90"}), ({"age": "91"}, {"age_group": ">90"}),
    ({"scc": "Y"}, {"scc_flag": "Squamous Cell Carcinoma", "cancer_flag": 1}), ({"scc": "y"}, {"scc_flag": "N/A", "cancer_flag": 0}),
    ({"bcc": "1.0"}, {"bcc_flag": "Basal Cell Carcinoma", "cancer_flag": 1}), ({"bcc": "SCC"}, {"bcc_flag": "N/A", "cancer_flag": 0}),
    ({"mm": "MM"}, {"mm_flag": "Melanoma", "cancer_flag": 1}), ({"mm": " 1"}, {"mm_flag": "N/A", "cancer_flag": 0}),
    ({"site": "Face"}, {"site": "face"}), ({"site": "R. Shoulder"}, {"site": "trunk"}), ({"site": "L-limb"}, {"site": "lower limb"}), ({"site": "U/Limb"}, {"site": "upper limb"}),
    ({"site": "temple"}, {"site": "face"}), ({"site": "mouth"}, {"site": "lip"}), ({"site": "Tounge"}, {"site": "tongue"}), ({"site": "elbow"}, {"site": "N/A"}), ({}, {"site": "N/A"}),
    ({"closure_type": " Biopsy"}, {"procedure_type": "biospy"}), ({"closure_type": "Keystone Flap"}, {"procedure_type": "flap"}), ({"closure_type": "H.Graft"}, {"procedure_type": "graft"}),
    ({"closure_type": "\u221a & graft"}, {"procedure_type": "flap&graft"}), ({"closure_type": "flap/graft"}, {"procedure_type": "flap/graft"}), ({"closure_type": "direct"}, {"procedure_type": "excision"}),
    ({"wound_infection": "x", "incomplete_excision": "x"}, {"surgical_results": "Wound/Infection"}), ({"prohylatic_antibiotics": "no", "incomplete_excision": "x"}, {"surgical_results": "Prophylactic Antibiotic"}),
    ({"incomplete_excision": "n"}, {"surgical_results": "Incomplete Excision"}), ({}, {"surgical_results": "No Complications"}),
    ({"scc": "1", "other": "Poorly diff."}, {"sub_type": "Poorly_differentiated-SCC"}), ({"scc": "1", "other": "Well diff."}, {"sub_type": "SCC"}), ({"scc": "1"}, {"sub_type": None}),
    ({"bcc": "1", "other": "Micronodular"}, {"sub_type": "Micronodular-BCC"}), ({"bcc": "1", "other": "nodular"}, {"sub_type": "BCC"}), ({"bcc": "1", "other": "sclerosing"}, {"sub_type": "Sclerosing-BCC"}),
    ({"other": "Morphoeic"}, {"sub_type": "Sclerosing-BCC"}), ({"mm": "1", "other": "melanoma in situ"}, {"sub_type": "Melanoma In Situ-MM"}), ({"mm": "1", "other": "Melanoma"}, {"sub_type": "Melanoma_invasive_MM"}),
    ({"mm": "1", "other": "level 2"}, {"sub_type": "MM"}), ({"other": "naevus"}, {"sub_type": None}),
    ({"other": "Actinic keratosis, insitu"}, {"subtype_cpy": "Actinic Keratosis;In Situ-SCC"}), ({"other": "actinic, superficial"}, {"subtype_cpy": "Actinic Keratosis;Superficial-BCC"}),
    ({"other": "micronodular"}, {"subtype_cpy": "Nodular-BCC;Micronodular-BCC"}), ({"other": "in situ and nodular"}, {"subtype_cpy": "In Situ-SCC;Nodular-BCC"}),
    ({"mm": "1", "other": "level 3"}, {"subtype_cpy": "MM"}),
)
# The same where the corrected rules give another subtype.
CORRECTED = (
    ({"scc": "1", "other": "Well diff."}, "Well_differentiated-SCC"), ({"scc": "1", "other": "MODERATELY diff."}, "Moderately_differentiated-SCC"), ({"scc": "1", "other": "keratoacanthoma"}, "Low_grade-SCC"),
    ({"bcc": "1", "other": "nodular"}, "Nodular-BCC"), ({"bcc": "1", "other": "infiltrating"}, "Infiltrating-BCC"), ({"bcc": "1", "other": "morphoeic"}, "Sclerosing-BCC"),
    ({"other": "morphoeic"}, None), ({"scc": "1", "other": "ulcer"}, "SCC"),
)


@pytest.fixture(scope="module")
def classified(spark, tmp_path_factory):
    """The classified table of one row per case, by rule set and case number."""
    def run(name, cells, job):
        root = str(tmp_path_factory.mktemp(name))
        write_treatments(spark, root, [{"name": f"Case {i}", **c} for i, c in enumerate(cells)])
        return {int(r.name.split()[1]): r for r in job(spark, root).collect()}

    return run("written", [c for c, _ in CASES], curate.curate_register), run("corrected", [c for c, _ in CORRECTED], curate.curate_register_corrected)


def test_labels_of_worked_cases(classified):
    got = classified[0]
    wrong = [(cells, column, want, got[i][column]) for i, (cells, labels) in enumerate(CASES) for column, want in labels.items() if got[i][column] != want]
    assert len(got) == len(CASES) and wrong == []


def test_corrected_subtypes_of_worked_cases(classified):
    assert [(c, classified[1][i].sub_type) for i, (c, _) in enumerate(CORRECTED)] == list(CORRECTED)


RULES = {  # job over the values that occur: its columns that the classified table has too
    "gender_decode": ("gender",), "quintile_validate": ("quintile",), "site_canonical": ("site",), "procedure_canonical": ("procedure_type",),
    "age_band": ("age", "age_group"), "diagnosis_flags": ("scc_flag", "bcc_flag", "mm_flag"), "cancer_flag": ("cancer_flag",), "histology_subtype": ("sub_type",),
    "compound_subtype_labels": ("sub_type", "subtype_cpy"), "surgical_outcome": ("surgical_results",),
}


@pytest.mark.parametrize("name", RULES)
def test_rule_jobs_give_every_label_of_the_classified_table(spark, sf_dir, name):
    labels = lambda df: {tuple(r) for r in df.select(*RULES[name]).distinct().collect()}
    assert labels(curate.curate_register(spark, sf_dir)) <= labels(getattr(values, name)(spark, sf_dir))

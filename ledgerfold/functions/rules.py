"""Register vocabulary: layouts, dictionaries and classification rules, as data.

The operators in this package are generic; everything specific to the
skin-surgery register lives here so it can be reviewed, versioned and swapped
without touching code. The clinical vocabulary (site and closure spellings,
histology rules, labels) is kept exactly as the register's reports use it,
misspellings included, because downstream reports depend on the exact labels.
"""

from __future__ import annotations

from dataclasses import dataclass

# Cell texts that spreadsheet readers treat as missing by default (pandas'
# default NA tokens). Empty cells and error cells are missing as well.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Substring repairs for header names orphaned under a merged header cell,
# applied in this order after cleaning.
HEADER_ALIASES = (
    ("nan_bcc", "clinical_indication_bcc"),
    ("nan_mm", "clinical_indication_mm"),
    ("nan_other", "clinical_indication_other"),
    ("nan_malignant", "malignant"),
)

# Whole-cell substitutions for tick marks in register sheets.
TICK_REPLACEMENTS = {"√": "Y", "√& graft": "√ & graft"}

# Sheets whose cleaned name matches this hold register years.
YEAR_SHEET_PATTERN = "^[0-9]"

# Header rows at the top of register and address sheets.
REGISTER_HEADER_ROWS = 2
ADDRESS_HEADER_ROWS = 1

# Number of leading (patient) columns that are filled down on follow-on rows.
PATIENT_COLUMNS = 8

# Column lists of the three yearly layouts, after header cleaning.
LAYOUT_RECENT = (
    "date", "sc_number", "name", "dob", "age", "m_f", "q", "sp",
    "clinical_indication_scc", "clinical_indication_bcc", "clinical_indication_mm",
    "clinical_indication_other", "site", "closure_type", "size", "scc", "bcc", "mm",
    "other", "code", "wound_infection", "prohylatic_antibiotics", "type_of_referral",
    "incomplete_excision", "pigmented_lesion_benign", "malignant", "notes",
)
LAYOUT_MIDDLE = (
    "date", "name", "age", "m_f", "q", "sp", "site", "flap_graft", "scc", "bcc", "mm",
    "other", "code", "wound_infection", "type_of_referral", "incomplete_excision",
)
LAYOUT_FIRST = (
    "date", "name", "age", "m_f", "q", "site", "flap_graft", "scc", "bcc", "mm", "other",
    "wound_infection", "type_of_referral", "incomplete_excision",
)

# Register years and the layout each one uses.
LAYOUT_YEARS = {
    "recent": (2015, 2023),
    "middle": (2009, 2014),
    "first": (2008, 2008),
}
LAYOUT_COLUMNS = {"recent": LAYOUT_RECENT, "middle": LAYOUT_MIDDLE, "first": LAYOUT_FIRST}

# The 17 common columns every layout is aligned to, in order.
ALIGNED_COLUMNS = (
    "file_year", "date_of_treatment", "name", "dob", "age", "gender", "quintile", "site",
    "closure_type", "scc", "bcc", "mm", "other", "wound_infection",
    "prohylatic_antibiotics", "type_of_referral", "incomplete_excision",
)

# Aligned column -> source column per layout; None pads with a string NULL.
ALIGN_SOURCES = {
    "recent": {
        "date_of_treatment": "date", "name": "name", "dob": "dob", "age": "age",
        "gender": "m_f", "quintile": "q", "site": "site", "closure_type": "closure_type",
        "scc": "scc", "bcc": "bcc", "mm": "mm", "other": "other",
        "wound_infection": "wound_infection",
        "prohylatic_antibiotics": "prohylatic_antibiotics",
        "type_of_referral": "type_of_referral", "incomplete_excision": "incomplete_excision",
    },
    "middle": {
        "date_of_treatment": "date", "name": "name", "dob": None, "age": "age",
        "gender": "m_f", "quintile": "q", "site": "site", "closure_type": "flap_graft",
        "scc": "scc", "bcc": "bcc", "mm": "mm", "other": "other",
        "wound_infection": "wound_infection", "prohylatic_antibiotics": None,
        "type_of_referral": "type_of_referral", "incomplete_excision": "incomplete_excision",
    },
}
ALIGN_SOURCES["first"] = dict(ALIGN_SOURCES["middle"])

# Treatment dates (lower-cased, untrimmed) that mark a row as not a treatment.
SENTINEL_DATES = ("incomplete", "infection", "date")

# A kept row's lower-cased name must contain this pattern.
NAME_PATTERN = "[a-z]{3}"

# Sex codes after lower-casing and trimming spaces.
GENDER_CODES = {"m": "Male", "f": "Female"}
GENDER_DEFAULT = "N/A"

# Valid deprivation quintiles, compared as exact text.
QUINTILES = ("1", "2", "3", "4", "5")
QUINTILE_DEFAULT = "Not Provided"


@dataclass(frozen=True)
class Marker:
    """A diagnosis marker column, the exact texts that set it and its label."""

    column: str
    tokens: tuple[str, ...]
    label: str


# Diagnosis markers: case-sensitive, untrimmed matches.
MARKERS = {
    "S": Marker("scc", ("1", "Y", "SCC", "1.0"), "Squamous Cell Carcinoma"),
    "B": Marker("bcc", ("1", "Y", "BCC", "1.0"), "Basal Cell Carcinoma"),
    "M": Marker("mm", ("1", "Y", "MM", "1.0"), "Melanoma"),
}
MARKER_DEFAULT = "N/A"


@dataclass(frozen=True)
class TextRule:
    """One ordered classification rule over lower-cased free text.

    ``marker`` names a key of MARKERS that must be set (None: not checked);
    ``has`` are patterns that must all match, ``any_of`` a group of which at
    least one must match, ``lacks`` patterns none of which may match.
    Patterns are unanchored, case-sensitive regular expressions.
    """

    label: str
    marker: str | None = None
    has: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()


# Histology subtype rules as the register has always applied them. Patterns with
# capitals are tested against lower-cased text and so never match; the 'morpho'
# rule checks no marker. First match wins; no match gives NULL.
SUBTYPE_RULES_AS_WRITTEN = (
    TextRule("Well_differentiated-SCC", "S", has=("Well",)),
    TextRule("Moderately_differentiated-SCC", "S", has=("Mod",)),
    TextRule("Poorly_differentiated-SCC", "S", has=("poor",)),
    TextRule("Low_grade-SCC", "S", has=("Kerato",), lacks=("Well",)),
    TextRule("SCC", "S", lacks=("Well", "Mod", "poor", "Kerato")),
    TextRule("Nodular-BCC", "B", has=("Nodular",), lacks=("micro",)),
    TextRule("Infiltrating-BCC", "B", has=("Infil",), lacks=("Nodular",)),
    TextRule("Micronodular-BCC", "B", has=("micro",)),
    TextRule("Sclerosing-BCC", "B", has=("sclerosing",)),
    TextRule("Sclerosing-BCC", None, has=("morpho",)),
    TextRule("BCC", "B", lacks=("sclerosing", "micro", "Infil", "Nodular")),
    TextRule("Melanoma In Situ-MM", "M", has=("situ",)),
    TextRule("Melanoma_invasive_MM", "M", has=("melanoma",), lacks=("situ",)),
    TextRule("MM", "M", lacks=("melanoma", "situ")),
)


def corrected_rules(rules: tuple[TextRule, ...]) -> tuple[TextRule, ...]:
    """Lower-case every pattern and require marker B for the 'morpho' rule."""
    out = []
    for r in rules:
        marker = "B" if r.marker is None and r.has == ("morpho",) else r.marker
        out.append(TextRule(
            r.label, marker,
            has=tuple(p.lower() for p in r.has),
            any_of=tuple(p.lower() for p in r.any_of),
            lacks=tuple(p.lower() for p in r.lacks),
        ))
    return tuple(out)


SUBTYPE_RULES_CORRECTED = corrected_rules(SUBTYPE_RULES_AS_WRITTEN)

SUBTYPE_RULES = {"as_written": SUBTYPE_RULES_AS_WRITTEN, "corrected": SUBTYPE_RULES_CORRECTED}

# Compound findings: keyword pairs over the lower-cased text, markers ignored.
# First match wins, else the single subtype.
COMPOUND_RULES = (
    TextRule("Actinic Keratosis;In Situ-SCC", has=("actinic",), any_of=("in situ", "insitu")),
    TextRule("Actinic Keratosis;Nodular-BCC", has=("actinic", "nodular")),
    TextRule("Actinic Keratosis;Superficial-BCC", has=("actinic", "superficial")),
    TextRule("Nodular-BCC;Micronodular-BCC", has=("nodular", "micronodular")),
    TextRule("In Situ-SCC;Nodular-BCC", has=("nodular",), any_of=("in situ", "insitu")),
    TextRule("Superficial-BCC;Micronodular-BCC", has=("superficial", "micronodular")),
)

# Body-site dictionary: canonical label -> letters-only keys that map to it.
SITE_KEYS = {
    "face": ("ace", "faace", "facd", "facde", "face", "fae", "faec", "fave", "faxce",
             "fcace", "fcae", "fce", "frace", "temple"),
    "trunk": ("chest", "flap", "ftrunk", "lshoulder", "rshoulder", "runk", "thrunk",
              "trnk", "truck", "trudnk", "truk", "trunck", "trunk", "trunkj", "trunl",
              "tunk", "turunk"),
    "lower limb": ("lleg", "llib", "llimb", "llimbe", "llimbn", "llimbs", "llimg", "llimp",
                   "llimv", "lllimb", "llmb", "llmib", "llomb", "llumb", "lower", "lowerl",
                   "lowerlimb", "lowerllimb"),
    "upper limb": ("fulimb", "limb", "ulib", "ulim", "ulimb", "ulimbs", "ulimv", "ulinb",
                   "ullimb", "ulmb", "ulumb", "uper", "upperlimb", "upperlimbs", "upperlmb"),
    "scalp": ("sca", "scako", "scalp", "scap", "sclap"),
    "lip": ("lip", "lipface", "lup", "mouth"),
    "neck": ("neck", "necl", "nekc"),
    "nose": ("nise", "nose", "ose"),
    "eye": ("eye", "faceeye"),
    "eyelid": ("eyelid", "eylid"),
    "foot": ("foot", "footd"),
    "tongue": ("tongue", "tounge"),
    "thigh": ("lthigh",),
    "back": ("back",),
    "biopsy": ("biopsy",),
    "caudal": ("caudal",),
    "chin": ("chin",),
    "cranial": ("cranial",),
    "ear": ("ear",),
    "finger": ("finger",),
    "groin": ("groin",),
    "hand": ("hand",),
    "shave": ("shave",),
    "vas": ("vas",),
}
SITE_DEFAULT = "N/A"

# Closure (procedure) dictionary: canonical label -> trimmed lower-case keys.
# 'biospy' is the label as the register reports it.
PROCEDURE_KEYS = {
    "biospy": ("biopst", "biopsu", "biopsuy", "biopsy", "biosp", "biospy", "biosy",
               "biposy", "bopsy", "iopsy", "shave biopsy"),
    "flap": ("falp", "fla", "flao", "flap", "flapo", "flaps", "flp", "keystone flap", "lfap"),
    "graft": ("graft", "grap", "grfat", "h graaft", "h graf", "h grafft", "h graft",
              "h.graft", "halo graft", "hgraft"),
    "shave": ("sahve", "save", "scross", "shanve", "shave", "shve"),
    "flap&graft": ("flap & graft", "graft & flap", "√ & graft", "√ graft"),
    "flap/graft": ("flap / graft", "flap/graft", "graft / flap", "graft/flap", "√/graft"),
}
PROCEDURE_DEFAULT = "excision"


def invert(groups: dict[str, tuple[str, ...]]) -> dict[str, str]:
    """Turn label -> keys groups into a key -> label lookup."""
    return {key: label for label, keys in groups.items() for key in keys}


SITES = invert(SITE_KEYS)
PROCEDURES = invert(PROCEDURE_KEYS)

# Outcome columns in priority order and the label each gives when filled.
OUTCOMES = (
    ("wound_infection", "Wound/Infection"),
    ("prohylatic_antibiotics", "Prophylactic Antibiotic"),
    ("incomplete_excision", "Incomplete Excision"),
)
OUTCOME_DEFAULT = "No Complications"

# Age bands: inclusive upper bound and label; above the last bound is '>90'.
AGE_BANDS = (
    (30, "0-30"), (40, "31-40"), (50, "41-50"), (60, "51-60"),
    (70, "61-70"), (80, "71-80"), (90, "81-90"),
)
AGE_TOP_BAND = ">90"
AGE_DEFAULT = "N/A"

# Output columns of the classified treatment table, in order.
CURATED_COLUMNS = (
    "file_year", "date_of_treatment", "name", "dob", "age", "other", "gender",
    "quintile", "scc_flag", "bcc_flag", "mm_flag", "sub_type", "cancer_flag", "site",
    "procedure_type", "surgical_results", "age_group", "subtype_cpy",
    "approx_year_of_birth",
)

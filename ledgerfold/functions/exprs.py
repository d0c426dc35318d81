"""Column expressions for cleaning and classifying register values.

Everything here returns a ``pyspark.sql.Column`` built from JVM-side
functions, so the rules stay inside whole-stage code generation and no row
ever visits a Python worker. All comparisons are on text as stored: callers
read inputs as strings and cast once, here.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules as R

# White space of any kind, as Python's str.strip removes it: the ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space and the
# Unicode spaces and separators.
EDGE_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                   + "".join(chr(c) for c in range(0x2000, 0x200B))
                   + "\u2028\u2029\u202f\u205f\u3000")
_LENIENT_INT = r"^ *([+-]?[0-9]+)(?:[.][0-9]+)? *\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing; spaces and punctuation are kept."""
    return F.lower(col_(c))


def lenient_int(c: Column | str) -> Column:
    """Integer of a dirty number text; fractions truncate toward zero.

    Accepts optional spaces, a sign, digits and an optional fraction; anything
    else, and values outside 32-bit integers, give NULL.
    """
    c = col_(c)
    digits = F.regexp_extract(c, _LENIENT_INT, 1)
    return F.when(c.rlike(_LENIENT_INT), digits.try_cast("int"))


def letters_key(c: Column | str) -> Column:
    """Lower-case, then delete every character outside a-z."""
    return F.regexp_replace(F.lower(col_(c)), "[^a-z]+", "")


def trimmed_key(c: Column | str) -> Column:
    """Lower-case and trim U+0020 spaces at both edges; inner text stays."""
    return F.trim(F.lower(col_(c)))


def map_literal(mapping: dict[str, str]) -> Column:
    """A map<string,string> literal, folded to a constant by Catalyst."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def recode(key: Column, mapping: dict[str, str], default: str | Column | None) -> Column:
    """Look a key up in a dictionary; unknown and NULL keys give the default."""
    found = F.try_element_at(map_literal(mapping), key)
    if default is None:
        return found
    return F.coalesce(found, default if isinstance(default, Column) else F.lit(default))


def keep_allowed(c: Column | str, allowed: tuple[str, ...], default: str) -> Column:
    """The value itself when it is exactly one of ``allowed``, else default."""
    c = col_(c)
    return F.when(c.isin(*allowed), c).otherwise(F.lit(default))


def marker_set(marker: R.Marker) -> Column:
    """True when a marker column holds one of its tokens; NULL is not set."""
    return F.coalesce(F.col(marker.column).isin(*marker.tokens), F.lit(False))


def flag_label(marker: R.Marker, default: str = R.MARKER_DEFAULT) -> Column:
    return F.when(marker_set(marker), F.lit(marker.label)).otherwise(F.lit(default))


def any_flag(markers) -> Column:
    """1 when any marker is set, else 0; never NULL."""
    return F.when(reduce(or_, [marker_set(m) for m in markers]), F.lit(1)).otherwise(F.lit(0))


def _rule_condition(rule: R.TextRule, text: Column, markers: dict[str, R.Marker]) -> Column:
    parts: list[Column] = []
    if rule.marker is not None:
        parts.append(marker_set(markers[rule.marker]))
    parts.extend(text.rlike(p) for p in rule.has)
    if rule.any_of:
        parts.append(reduce(or_, [text.rlike(p) for p in rule.any_of]))
    parts.extend(~text.rlike(p) for p in rule.lacks)
    return reduce(and_, parts)


def classify(text: Column, rule_table, default: Column | None = None,
             markers: dict[str, R.Marker] = R.MARKERS) -> Column:
    """First matching rule's label, else ``default`` (NULL when None).

    A rule whose text test is NULL (NULL text) does not match.
    """
    out = None
    for rule in rule_table:
        cond = _rule_condition(rule, text, markers)
        out = F.when(cond, F.lit(rule.label)) if out is None else out.when(cond, F.lit(rule.label))
    return out.otherwise(default if default is not None else F.lit(None).cast("string"))


def first_present(labels_by_col, default: str) -> Column:
    """Label of the first non-NULL column; any text counts, blanks included."""
    out = None
    for name, label in labels_by_col:
        cond = F.col(name).isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def band(c: Column | str, bounds, top_label: str, default: str) -> Column:
    """Band label by inclusive upper bounds; above the last is ``top_label``."""
    c = col_(c)
    out = None
    for bound, label in bounds:
        cond = c <= F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(c.isNotNull(), F.lit(top_label)).otherwise(F.lit(default))


def birth_year(year: Column | str, age: Column | str) -> Column:
    """Year minus age; NULL when either is NULL or the result overflows."""
    return F.try_subtract(col_(year), col_(age))


def file_year_text(path: Column | str) -> Column:
    """Last path segment with the '.csv' suffix removed."""
    return F.regexp_replace(F.regexp_extract(col_(path), r"([^/]*)\z", 1), r"\.csv\z", "")


def digits_int(c: Column | str) -> Column:
    """Integer of an all-digit text, else NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (a character-set trim, no regex)."""
    return F.btrim(col_(c), F.lit(EDGE_WHITESPACE))


def normalize_identifier(c: Column | str) -> Column:
    """Snake-case a raw header or sheet name.

    Strip edge white space, delete every '_nan', lower-case, then turn each run
    of characters other than ASCII letters and digits into one '_'.
    """
    s = F.replace(strip_edges(c), F.lit("_nan"), F.lit(""))
    return F.regexp_replace(F.lower(s), "[^a-z0-9]+", "_")


def apply_aliases(c: Column | str, aliases=R.HEADER_ALIASES) -> Column:
    """Ordered whole-text substring replacements."""
    out = col_(c)
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def clean_header(c: Column | str) -> Column:
    return apply_aliases(normalize_identifier(c))


def missing_to_null(c: Column, tokens=R.MISSING_TOKENS) -> Column:
    """NULL for a missing-value token, else the value unchanged."""
    return F.when(~c.isin(*tokens), c) if tokens else c

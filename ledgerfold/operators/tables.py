"""Table-level operators: tagging, alignment, unions, de-duplication, filters.

Each operator is a plain ``DataFrame -> DataFrame`` function that Catalyst
can fuse with its neighbours: projections collapse, filters are pushed below
unions and the de-duplicating aggregates run partial (map-side) before their
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R

LINEAGE = ("source_file", "_source", "_sheet", "_row")


def tag_source(df: DataFrame, path_col: str = "source_file", name: str = "file_year",
               as_int: bool = False, drop_path: bool = True) -> DataFrame:
    """Append the file name minus '.csv' of ``path_col`` as ``name``.

    With ``as_int`` the tag is an int, NULL unless the name is all digits.
    """
    tag = X.file_year_text(path_col)
    tag = X.digits_int(tag) if as_int else tag
    out = df.withColumn(name, tag)
    return out.drop(path_col) if drop_path else out


def align(df: DataFrame, layout: str, year: Column | None = None, carry: tuple[Column, ...] = ()) -> DataFrame:
    """Map one yearly layout onto the 17 common columns.

    Renames per ``rules.ALIGN_SOURCES``; absent columns are string NULLs.
    ``year`` supplies file_year (default: the layout's literal year when it
    spans one year, else the int tag of ``source_file``). ``carry`` adds columns after them.
    """
    sources = R.ALIGN_SOURCES[layout]
    if year is None:
        lo, hi = R.LAYOUT_YEARS[layout]
        year = F.lit(lo) if lo == hi else X.digits_int(X.file_year_text("source_file"))
    cols = [year.cast("int").alias("file_year")]
    for out_name in R.ALIGNED_COLUMNS[1:]:
        src = sources[out_name]
        cols.append((F.col(src).cast("string") if src else F.lit(None).cast("string")).alias(out_name))
    return df.select(*cols, *carry)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns a table lacks become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(dfs: list[DataFrame]) -> DataFrame:
    """Set union by name: one row per distinct tuple, NULL equal to NULL."""
    return union_all(dfs).distinct()


def deduplicate(df: DataFrame, ignore=LINEAGE) -> DataFrame:
    """Rows equal in every column but the lineage ones, kept once."""
    return df.drop(*[c for c in ignore if c in df.columns]).distinct()


def duplicate_report(tables: dict[str, DataFrame], by: str = "layout") -> DataFrame:
    """Total and unique row counts per named table.

    Unique rows count NULL-holding rows too (a group-by over all columns,
    not count_distinct, which skips rows with a NULL).
    """
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.sum("_n").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).cast("bigint").alias("unique_rows"),
        ).select(F.lit(name).alias(by), F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                 "unique_rows"))
    return reduce(DataFrame.unionByName, parts)


def sentinel_date(c: Column | str, tokens=R.SENTINEL_DATES) -> Column:
    """True when the lower-cased, untrimmed date is missing or a sentinel."""
    c = X.col_(c)
    return F.coalesce(F.lower(c).isin(*tokens), F.lit(True))


def bad_name(c: Column | str, pattern: str = R.NAME_PATTERN) -> Column:
    """True when the lower-cased name lacks the pattern (NULL names too)."""
    return F.coalesce(~F.lower(X.col_(c)).rlike(pattern), F.lit(True))


def drop_sentinels(df: DataFrame, col: str = "date_of_treatment",
                   tokens=R.SENTINEL_DATES) -> DataFrame:
    """Drop rows whose lower-cased date is NULL or one of ``tokens``."""
    return df.filter(~F.lower(F.col(col)).isin(*tokens))


def require_present(df: DataFrame, cols=("file_year",)) -> DataFrame:
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def require_pattern(df: DataFrame, col: str = "name", pattern: str = R.NAME_PATTERN) -> DataFrame:
    """Keep rows whose lower-cased ``col`` matches ``pattern``; NULL goes."""
    return df.filter(F.lower(F.col(col)).rlike(pattern))


def replace_cells(df: DataFrame, mapping: dict[str, str], cols=None) -> DataFrame:
    """Whole-cell substitution in string columns; partial matches stay."""
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: X.recode(F.col(c), mapping, F.col(c)) for c in cols})


def preview(df: DataFrame, n: int = 300, order_by=None) -> DataFrame:
    """At most ``n`` rows of ``df``; ``order_by`` makes the choice stable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else for a sort-merge join.

    The count reads at most ``max_rows + 1`` rows of a catalogue-sized
    table. Beyond the bound the join shuffles both sides, and adaptive
    execution splits a skewed key across tasks.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df.hint("merge")

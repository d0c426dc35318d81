"""Jobs over decoded register and address workbook grids.

The register extract turns every year sheet of every workbook into named,
filled, tick-normalised rows; the address extract names every sheet by its
single header row. Both keep rows wide (a ``cells`` array beside the sheet's
``names``) until the last step, so one plan serves the long per-cell views,
the per-sheet files and the classified treatment table.

Plan shape of the register extract: one scan of the grid, a small aggregate
over the header rows (a pushed-down ``row_index < 2`` filter), a partial
aggregate per block of rows for the fill carry, and one shuffle of the data
rows on (source, sheet, block). No group ever holds more than a block of
rows, however large one practice's sheet grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R
from ..operators import grid as G
from ..operators import tables as T
from ..sources.parquet import table
from .curate import curate

REGISTER_GRID = "sheet_rows"
ADDRESS_GRID = "address_sheet_rows"

# A per-source snapshot catalogue up to this many rows is broadcast to the grid scan.
CATALOGUE_BROADCAST_ROWS = 100_000


# Reusable steps over grid DataFrames --------------------------------------------------------

def register_rows(grid: DataFrame, block_size: int = G.DEFAULT_BLOCK_SIZE, tasks: int | None = None) -> DataFrame:
    """Wide data rows of the year sheets: missing tokens NULL, patient cells filled, ticks read 'Y'.

    Each row also carries its sheet's ``file_year`` and ``_pos`` (see
    ``sheet_layout``), computed once per sheet.
    """
    return G.promote(grid, R.REGISTER_HEADER_ROWS, R.PATIENT_COLUMNS, R.MISSING_TOKENS,
                     R.TICK_REPLACEMENTS, block_size, sheet_pattern=R.YEAR_SHEET_PATTERN,
                     sheet_columns=sheet_layout(), tasks=tasks)


def address_rows(grid: DataFrame) -> DataFrame:
    """Wide data rows of every address sheet: missing tokens NULL, nothing filled or replaced."""
    return G.promote(grid, R.ADDRESS_HEADER_ROWS, 0, R.MISSING_TOKENS, None)


def sheet_year() -> Column:
    """The register year of a sheet whose cleaned name is exactly a covered year, else NULL."""
    clean = G.clean_sheet_name("sheet")
    lo = min(lo for lo, _ in R.LAYOUT_YEARS.values())
    hi = max(hi for _, hi in R.LAYOUT_YEARS.values())
    year = F.when(clean.rlike(r"^[0-9]{4}\z"), clean.cast("int"))
    return F.when(year.between(lo, hi), year)


def sheet_layout() -> dict[str, Column]:
    """Per-sheet columns: ``file_year`` and ``_pos``, the 1-based cell position of each aligned column.

    The layout follows the sheet's year; a column outside the layout, or one
    the sheet lacks, has position 0 (NULL when picked).
    """
    year = sheet_year()
    positions = []
    for out_name in R.ALIGNED_COLUMNS[1:]:
        expr = None
        for layout, (lo, hi) in R.LAYOUT_YEARS.items():
            src = R.ALIGN_SOURCES[layout][out_name]
            value = F.array_position("names", F.lit(src)) if src else F.lit(0)
            cond = year.between(lo, hi)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        positions.append(expr.otherwise(F.lit(0)).cast("int"))
    own = None
    for layout, (lo, hi) in R.LAYOUT_YEARS.items():
        cols = R.LAYOUT_COLUMNS[layout]
        value = F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in cols])
        cond = year.between(lo, hi)
        own = F.when(cond, value) if own is None else own.when(cond, value)
    return {"file_year": year, "_pos": F.array(*positions), "_layout_pos": own}


def layout_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """Per yearly layout, the year-sheet rows as a table of that layout's columns plus ``file_year``.

    These are the per-year tables a register extract publishes (one set of
    columns per layout); columns a sheet lacks are NULL.
    """
    out = {}
    for layout, (lo, hi) in R.LAYOUT_YEARS.items():
        rows = wide.filter(F.col("file_year").between(lo, hi))
        cols = []
        for i, name in enumerate(R.LAYOUT_COLUMNS[layout]):
            pos = F.col("_layout_pos")[i]
            cols.append(F.when(pos > 0, F.element_at("cells", pos)).alias(name))
        out[layout] = rows.select(*cols, F.col("file_year").cast("string").alias("file_year"))
    return out


def align_wide(wide: DataFrame, carry=()) -> DataFrame:
    """Map wide year-sheet rows onto the 17 common columns, by each year's layout.

    Uses the per-sheet ``file_year`` and ``_pos`` of ``register_rows``; rows
    of sheets that are not a bare covered year are dropped. ``carry``
    columns are passed through after the 17.
    """
    rows = wide.filter(F.col("file_year").isNotNull())
    cols = [F.col("file_year").cast("int").alias("file_year")]
    for i, out_name in enumerate(R.ALIGNED_COLUMNS[1:]):
        pos = F.col("_pos")[i]
        cols.append(F.when(pos > 0, F.element_at("cells", pos)).cast("string").alias(out_name))
    return rows.select(*cols, *carry)


def curate_grid(grid: DataFrame, mode: str = "as_written") -> DataFrame:
    """The classified treatment table from a register grid."""
    return curate(align_wide(register_rows(grid)).distinct(), mode)


def latest_snapshots(grid: DataFrame) -> DataFrame:
    """Grid rows of the newest snapshot per practice, workbook file name and sheet.

    The choice is made on a per-sheet catalogue (one row per source and
    sheet, from a partial aggregate), then applied by a semi-join on
    (source, sheet); Spark's adaptive execution broadcasts the catalogue
    when it is small and splits a skewed sheet otherwise.
    """
    practice = F.regexp_extract("source", r"/registers/([^/]*)", 1)
    file_name = F.regexp_extract("source", r"([^/]*)\z", 1)
    catalogue = grid.groupBy(*G.SHEET).agg(F.max("modified_at").alias("modified_at"))
    newest = catalogue.groupBy(practice.alias("practice"), file_name.alias("file_name"), "sheet") \
        .agg(F.max_by("source", F.struct("modified_at", "source")).alias("source"))
    return grid.join(newest.select(*G.SHEET), list(G.SHEET), "left_semi").select(*grid.columns)


def _without_trailing_nulls(cells: Column) -> Column:
    """The cells up to the last non-NULL one, so a wider sheet does not make rows differ."""
    last = F.aggregate(cells, F.struct(F.lit(0).alias("i"), F.lit(0).alias("last")),
                       lambda acc, x: F.struct((acc["i"] + 1).alias("i"),
                                               F.when(x.isNotNull(), acc["i"] + 1)
                                               .otherwise(acc["last"]).alias("last")))
    return F.slice(cells, 1, last["last"])


def snapshot_changes(grid: DataFrame, catalogue_rows: int = CATALOGUE_BROADCAST_ROWS) -> DataFrame:
    """Grid rows a snapshot adds, drops or edits relative to the previous snapshot of its workbook.

    A workbook is a practice and a file name; its snapshots (sources) are
    ordered by ``modified_at``, then source. Rows pair up by exact sheet name
    and ``row_index``; trailing blank cells do not count as an edit. The first
    snapshot of a workbook has nothing to compare with and yields no rows.

    Plan shape: the snapshot order is a window over a one-row-per-source
    catalogue, broadcast to the grid scan when it has at most ``catalogue_rows``
    rows and sort-merge joined otherwise. In one scan, every grid row is
    emitted twice, as the newer side of its own snapshot's comparison and as
    the older side of the next one's, and one grouped aggregate on (pair,
    sheet, row_index) lines the two up. Exact copies collapse in the map-side
    partial aggregate, so no group holds more than the two sides of one row
    position, however large a sheet.
    """
    practice = F.regexp_extract("source", r"/registers/([^/]*)", 1)
    file_name = F.regexp_extract("source", r"([^/]*)\z", 1)
    catalogue = grid.groupBy("source").agg(F.max("modified_at").alias("modified_at")) \
        .select("source", practice.alias("practice"), file_name.alias("file_name"), "modified_at")
    order = Window.partitionBy("practice", "file_name").orderBy("modified_at", "source")
    catalogue = catalogue.select("source", "practice", "file_name",
                                 F.lag("source").over(order).alias("_previous"),
                                 F.lead("source").over(order).alias("_next"))
    rows = grid.select("source", "sheet", "row_index", "cells") \
        .join(T.broadcast_if_small(catalogue, catalogue_rows), "source")
    roles = F.array(
        F.struct(F.col("_previous").alias("previous_source"), F.col("source").alias("source"),
                 F.lit(1).alias("side")),
        F.struct(F.col("source").alias("previous_source"), F.col("_next").alias("source"),
                 F.lit(0).alias("side")))
    tagged = rows.select("practice", "file_name", "sheet", "row_index", "cells", F.explode(F.filter(
        roles, lambda r: r["previous_source"].isNotNull() & r["source"].isNotNull())).alias("_role"))
    paired = tagged.groupBy("practice", "file_name", F.col("_role.previous_source").alias("previous_source"),
                           F.col("_role.source").alias("source"), "sheet", "row_index") \
        .agg(F.max("_role.side").alias("_in_new"), F.min("_role.side").alias("_only_new"),
             F.first(F.when(F.col("_role.side") == 0, F.col("cells")), ignorenulls=True).alias("previous_cells"),
             F.first(F.when(F.col("_role.side") == 1, F.col("cells")), ignorenulls=True).alias("cells"))
    change = F.when(F.col("_only_new") == 1, F.lit("added")) \
        .when(F.col("_in_new") == 0, F.lit("dropped")) \
        .when(~_without_trailing_nulls(F.col("previous_cells"))
              .eqNullSafe(_without_trailing_nulls(F.col("cells"))), F.lit("edited"))
    return paired.select("practice", "file_name", "sheet", "row_index", "previous_source", "source",
                         change.alias("change"), "previous_cells", "cells") \
        .filter(F.col("change").isNotNull())


def address_conflicts(wide: DataFrame) -> DataFrame:
    """Patient ids listed under two or more distinct names, compared lower-cased and edge-trimmed.

    Two-level aggregate: (id, name) counts first, so a group per id holds
    one row per distinct spelling, never the raw rows.
    """
    rows = wide.select(G.pick("names", "cells", "patient_id").alias("patient_id"),
                       F.lower(X.strip_edges(G.pick("names", "cells", "full_name"))).alias("name"))
    pairs = rows.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", "name") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_id = pairs.groupBy("patient_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").cast("bigint").alias("n_rows"))
    return per_id.filter(F.size("names") >= 2)


# Jobs over a folder of input tables ---------------------------------------------------------

def _grid(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, REGISTER_GRID)


def _addresses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, ADDRESS_GRID)


def header_two_row(spark: SparkSession, root: str) -> DataFrame:
    """Raw column name per position of every register sheet, from its two header rows."""
    return G.header_name_rows(_grid(spark, root), R.REGISTER_HEADER_ROWS)


def header_single_row(spark: SparkSession, root: str) -> DataFrame:
    """Raw column name per position of every address sheet, from its header row."""
    return G.header_name_rows(_addresses(spark, root), R.ADDRESS_HEADER_ROWS)


def raw_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw header name and sheet name of both grids, as ``raw``."""
    parts = [
        header_two_row(spark, root).select(F.col("column").alias("raw")),
        header_single_row(spark, root).select(F.col("column").alias("raw")),
        _grid(spark, root).select(F.col("sheet").alias("raw")),
        _addresses(spark, root).select(F.col("sheet").alias("raw")),
    ]
    return T.union_distinct(parts)


def identifier_normalize(spark: SparkSession, root: str) -> DataFrame:
    return raw_identifiers(spark, root).select("raw", X.normalize_identifier("raw").alias("clean"))


def identifier_aliases(spark: SparkSession, root: str) -> DataFrame:
    return identifier_normalize(spark, root).withColumn("name", X.apply_aliases("clean"))


def header_promote(spark: SparkSession, root: str) -> DataFrame:
    """Year-sheet data cells bound to their cleaned column names, values as stored."""
    grid = _grid(spark, root)
    wide = G.promote(G.select_sheets(grid), R.REGISTER_HEADER_ROWS, 0, (), None, tasks=G.sort_tasks(grid))
    return G.to_long(wide)


def sheet_names(grid: DataFrame) -> DataFrame:
    return G.sheet_header_names(G.select_sheets(grid), R.REGISTER_HEADER_ROWS)


def sheet_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return G.schema_report(sheet_names(_grid(spark, root)))


def layout_drift(report: DataFrame) -> DataFrame:
    return report.groupBy("columns").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sheets"),
        F.count_distinct("source").cast("bigint").alias("n_sources"),
        F.min("clean_sheet").alias("first_sheet"),
        F.max("clean_sheet").alias("last_sheet"))


def layout_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return layout_drift(sheet_schema_report(spark, root))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Year-sheet data rows with blank patient cells filled from the nearest value above."""
    grid = _grid(spark, root)
    data = G.data_rows(G.select_sheets(grid), R.REGISTER_HEADER_ROWS).select(*G.BLOCK, "row_index", "cells")
    return G.forward_fill(data, R.PATIENT_COLUMNS, tasks=G.sort_tasks(grid)).select(*G.SHEET, "row_index", "cells")


def cell_replace(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root).select(*G.SHEET, "row_index", G.replace_in_cells("cells").alias("cells"))


def sheet_filter(spark: SparkSession, root: str) -> DataFrame:
    sheets = _grid(spark, root).select(*G.SHEET).distinct()
    return G.select_sheets(sheets).withColumn("clean_sheet", G.clean_sheet_name("sheet"))


def sheet_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.row_counts(_grid(spark, root), R.REGISTER_HEADER_ROWS) \
        .unionByName(G.row_counts(_addresses(spark, root), R.ADDRESS_HEADER_ROWS))


def extract_register_sheets(spark: SparkSession, root: str) -> DataFrame:
    grid = _grid(spark, root)
    return G.to_long(register_rows(grid, tasks=G.sort_tasks(grid)))


def extract_address_sheets(spark: SparkSession, root: str) -> DataFrame:
    return G.to_long(address_rows(_addresses(spark, root)))


def latest_snapshot_sheets(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshots(_grid(spark, root))


def snapshot_row_changes(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_changes(_grid(spark, root))


def register_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    return curate_grid(_grid(spark, root))


def address_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return address_conflicts(address_rows(_addresses(spark, root)))

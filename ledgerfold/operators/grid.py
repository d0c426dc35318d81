"""Operators over decoded workbook grids.

A grid is a DataFrame with one row per spreadsheet row:
``source`` (workbook path), ``sheet`` (name as typed), ``row_index`` (row
position, ascending in sheet order) and ``cells`` (array of cell texts by
column position, NULL for blank). A sheet is identified by (source, sheet).

Scale notes. One sheet may hold a large share of all rows, so no operator
here partitions data rows by sheet alone. Rows are grouped into fixed-size
blocks of consecutive ``row_index`` values instead; per-sheet facts (column
names, the fill value carried in from earlier blocks) are computed on
one-row-per-block summaries and joined back on (source, sheet, block), a key
whose groups hold at most ``block_size`` rows. The same hash partitioning
then serves the in-block window, so the data rows cross the network once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions import rules as R

SHEET = ("source", "sheet")
BLOCK = ("source", "sheet", "_block")
DEFAULT_BLOCK_SIZE = 8192
TASK_ROWS = 100_000  # of a large grid that one task sorts


def clean_sheet_name(c: Column | str = "sheet") -> Column:
    """Sheet name cleaned like a column name, without the alias repairs."""
    return X.normalize_identifier(c)


def year_sheet(pattern: str = R.YEAR_SHEET_PATTERN) -> Column:
    """Whether the cleaned name of ``sheet`` matches ``pattern`` (default: starts with a digit)."""
    return clean_sheet_name("sheet").rlike(pattern)


def select_sheets(grid: DataFrame, pattern: str = R.YEAR_SHEET_PATTERN) -> DataFrame:
    """Rows of sheets whose cleaned name matches ``pattern`` (default: starts with a digit)."""
    return grid.filter(year_sheet(pattern))


def header_rows(grid: DataFrame, rows: int) -> DataFrame:
    """One row per sheet that has every header row 0..rows-1: source, sheet, h0, h1, ...

    Only header rows are read (a pushed-down filter on row_index); the group
    per sheet holds at most ``rows`` rows. They are dealt to a set number of
    tasks: few bytes as they are, cleaning their names takes long for one task.
    """
    tasks = int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    head = grid.filter(F.col("row_index") < rows).select(*SHEET, "row_index", "cells").repartition(tasks, *SHEET)
    aggs = [F.first(F.when(F.col("row_index") == i, F.col("cells")), ignorenulls=True).alias(f"h{i}")
            for i in range(rows)]
    present = reduce(and_, [F.col(f"h{i}").isNotNull() for i in range(rows)])
    return head.groupBy(*SHEET).agg(*aggs).filter(present)


def raw_header_names(heads: DataFrame, rows: int) -> Column:
    """Array of raw names per position: header cells joined by '_', NULL read as 'nan'."""
    if rows == 1:
        return F.transform("h0", lambda c: F.coalesce(c, F.lit("nan")))
    out = F.col("h0")
    out = F.transform(out, lambda c: F.coalesce(c, F.lit("nan")))
    for i in range(1, rows):
        out = F.zip_with(out, F.col(f"h{i}"),
                         lambda a, b: F.concat(F.coalesce(a, F.lit("nan")), F.lit("_"),
                                               F.coalesce(b, F.lit("nan"))))
    return out


def dedupe_names(names: Column) -> Column:
    """Suffix repeated names in position order: the first stays, later ones get _1, _2, ..."""
    def one(x, i):
        seen = F.size(F.filter(F.slice(names, F.lit(1), i), lambda y: y == x))
        return F.when(seen > 0, F.concat(x, F.lit("_"), seen.cast("string"))).otherwise(x)
    return F.transform(names, one)


def sheet_header_names(grid: DataFrame, rows: int) -> DataFrame:
    """Per sheet: ``raw`` (raw names) and ``names`` (cleaned, aliased, de-duplicated)."""
    heads = header_rows(grid, rows)
    raw = raw_header_names(heads, rows)
    return heads.select(*SHEET, raw.alias("raw")) \
        .withColumn("names", dedupe_names(F.transform("raw", X.clean_header)))


def header_name_rows(grid: DataFrame, rows: int) -> DataFrame:
    """One row per sheet and position: source, sheet, position, column (the raw name)."""
    named = sheet_header_names(grid, rows)
    return named.select(*SHEET, F.posexplode("raw").alias("position", "column")) \
        .select(*SHEET, F.col("position").cast("int"), "column")


def null_tokens(cells: Column | str, tokens=R.MISSING_TOKENS) -> Column:
    """Cells equal to a missing-value token become NULL."""
    return F.transform(X.col_(cells), lambda c: F.when(~c.isin(*tokens), c))


def replace_in_cells(cells: Column | str, mapping: dict[str, str] = R.TICK_REPLACEMENTS) -> Column:
    """Whole-cell substitution; partial matches and NULLs stay."""
    return F.transform(X.col_(cells), lambda c: X.recode(c, mapping, c))


def data_rows(grid: DataFrame, header_rows_: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rows below the header, tagged with their block number."""
    return grid.filter(F.col("row_index") >= header_rows_) \
        .withColumn("_block", F.floor(F.col("row_index") / F.lit(block_size)))


def sort_tasks(grid: DataFrame) -> int | None:
    """Tasks that sort the rows of a large stored grid, so that none holds more as the grid grows; None for a small one.

    Counting a stored table reads no cells.
    """
    tasks = -(-grid.count() // TASK_ROWS)
    usual = int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks if tasks > usual else None


def _in_block_fill(data: DataFrame, positions: int, tasks: int | None = None) -> DataFrame:
    """Each row with ``_f<p>``: the last non-NULL cell at position p up to it within its block.

    One exchange on (source, sheet, block) and one sort serve this window and
    everything after it.
    """
    data = data.repartition(tasks, *BLOCK) if tasks else data
    upto = Window.partitionBy(*BLOCK).orderBy("row_index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = F.col("cells")
    return data.select(*BLOCK, "row_index", "cells",
                       *[F.last(F.get(cells, F.lit(p)), ignorenulls=True).over(upto).alias(f"_f{p}") for p in range(positions)])


def _carry_in(data: DataFrame, positions: int) -> DataFrame:
    """Per block: the nearest non-NULL value of each position in an earlier block of its sheet.

    A block's last values are an aggregate that is reduced before its shuffle; the
    carry is a window over these block summaries (rows / block_size of them).
    """
    cell = lambda p: F.get("cells", F.lit(p))
    summary = data.groupBy(*BLOCK).agg(
        *[F.max_by(cell(p), F.when(cell(p).isNotNull(), F.col("row_index"))).alias(f"_last{p}") for p in range(positions)])
    before = Window.partitionBy(*SHEET).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.last(f"_last{p}", ignorenulls=True).over(before) for p in range(positions)]
    return summary.select(*BLOCK, F.array(*carried).alias("_carry"))


def forward_fill(data: DataFrame, positions: int = R.PATIENT_COLUMNS,
                 per_sheet: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Fill NULLs in the first ``positions`` cells from the nearest non-NULL above.

    ``data`` holds source, sheet, _block, row_index and cells. A NULL takes
    the value of the nearest earlier row of the same sheet (by row_index)
    whose cell at that position is set, however far back; leading NULLs
    stay. ``per_sheet`` (keyed by source, sheet) is attached to every row
    through the same block join. Rows of sheets missing from ``per_sheet``
    are dropped.

    Data rows are shuffled once, on (source, sheet, block), whose groups hold
    at most one block of rows; the block summaries, the carry window and the
    per-sheet table are small and join back on the same key. ``tasks`` sets
    how many tasks sort them (see ``sort_tasks``). With nothing to fill, only
    the per-sheet table is joined.
    """
    if not positions:
        if tasks and per_sheet is not None:
            blocks = data.select(*BLOCK).distinct().join(per_sheet, list(SHEET))
            return data.repartition(tasks, *BLOCK).join(blocks.repartition(tasks, *BLOCK).hint("merge"), list(BLOCK)).drop("_block")
        return (data if per_sheet is None else data.join(per_sheet, list(SHEET))).drop("_block")
    filled, blocks = _in_block_fill(data, positions, tasks), _carry_in(data, positions)
    if per_sheet is not None:
        blocks = blocks.join(per_sheet, list(SHEET))
    joined = filled.join(blocks.repartition(tasks, *BLOCK).hint("merge") if tasks else blocks, list(BLOCK))
    cells = F.col("cells")
    head = F.slice(F.array(*[F.coalesce(F.col(f"_f{p}"), F.col("_carry")[p]) for p in range(positions)]),
                   1, F.least(F.size(cells), F.lit(positions)))
    rest = F.slice(cells, positions + 1, F.greatest(F.size(cells) - positions, F.lit(0)))
    return joined.withColumn("cells", F.concat(head, rest)) \
        .drop("_carry", "_block", *[f"_f{p}" for p in range(positions)])


def promote(grid: DataFrame, rows: int, fill_positions: int = 0, tokens=R.MISSING_TOKENS,
            replacements: dict[str, str] | None = None,
            block_size: int = DEFAULT_BLOCK_SIZE, sheet_pattern: str | None = None,
            sheet_columns: dict[str, Column] | None = None, tasks: int | None = None) -> DataFrame:
    """Data rows of every sheet with its column names attached, as wide rows.

    Output: source, sheet, row_index, cells, names, then ``sheet_columns``.
    Steps, all optional but the header: missing tokens become NULL, the first
    ``fill_positions`` positions are filled down within the sheet, then
    whole-cell ``replacements`` apply. Sheets lacking a header row give no
    rows.

    ``sheet_pattern`` keeps sheets whose cleaned name matches it, and
    ``sheet_columns`` are expressions over ``names`` and ``sheet`` computed
    once per sheet; both act on the one-row-per-sheet header table, and
    reach the data rows through the block join.
    """
    data = data_rows(grid, rows, block_size).select(*BLOCK, "row_index", "cells")
    if tokens:
        data = data.withColumn("cells", null_tokens("cells", tokens))
    names = sheet_header_names(grid, rows).select(*SHEET, "names")
    if sheet_pattern:
        names = names.filter(clean_sheet_name("sheet").rlike(sheet_pattern))
    extra = list(sheet_columns or {})
    if sheet_columns:
        names = names.withColumns(sheet_columns)
    out = forward_fill(data, fill_positions, per_sheet=names, tasks=tasks)
    cells = replace_in_cells("cells", replacements) if replacements else F.col("cells")
    return out.select(*SHEET, "row_index", cells.alias("cells"), "names", *extra)


def to_long(wide: DataFrame) -> DataFrame:
    """One row per data row and position: source, sheet, row_index, position, column, value."""
    return wide.select(*SHEET, "row_index", "names", F.posexplode("cells").alias("position", "value")) \
        .select(*SHEET, "row_index", F.col("position").cast("int"),
                F.col("names")[F.col("position")].alias("column"), "value")


def pick(names: Column | str, cells: Column | str, name: str) -> Column:
    """The cell under column ``name``, NULL when the sheet has no such column."""
    pos = F.array_position(X.col_(names), F.lit(name))
    return F.when(pos > 0, F.element_at(X.col_(cells), pos.cast("int")))


def row_counts(grid: DataFrame, header_rows_: int) -> DataFrame:
    """Rows below the header per sheet; 0 for a header-only sheet."""
    return grid.groupBy(*SHEET).agg(
        F.count_if(F.col("row_index") >= header_rows_).cast("bigint").alias("n_rows"))


def schema_report(names: DataFrame) -> DataFrame:
    """Per sheet, the cleaned column names in position order joined by ', '."""
    return names.select(*SHEET, clean_sheet_name("sheet").alias("clean_sheet"),
                        F.array_join("names", ", ").alias("columns"))

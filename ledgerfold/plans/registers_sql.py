"""Reference SQL (DuckDB dialect) stating what the grid jobs return.

Written independently of the Spark plans: grids are unnested to one row per
cell first, the fill is a plain window over each sheet and position, and
repeated names are numbered with a window instead of array arithmetic. The
tests compare both as bags of rows over the same Parquet tables.
"""

from __future__ import annotations

from ..functions import rules as R


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


# White space of any kind, as Python's str.strip removes it.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def clean_sql(x: str) -> str:
    """Identifier cleaning steps 1-3 as a DuckDB expression over ``x``."""
    stripped = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace(lower(replace({stripped}, '_nan', '')), '[^a-z0-9]+', '_', 'g')"


def alias_sql(x: str) -> str:
    out = x
    for old, new in R.HEADER_ALIASES:
        out = f"replace({out}, {_q(old)}, {_q(new)})"
    return out


_YEAR_SHEET = f"regexp_matches({clean_sql('sheet')}, '^[0-9]')"
_NA = _in_list(R.MISSING_TOKENS)

# One row per cell of every grid row.
_CELLS = """
SELECT source, sheet, row_index, CAST(i - 1 AS INTEGER) AS position, cells[i] AS value
FROM {grid}, LATERAL (SELECT unnest(generate_series(1, len(cells))) AS i)
"""

# Raw header names per position: rows 0 and 1 joined by '_' ('nan' for NULL).
HEADER_TWO_ROW = f"""
WITH h AS ({_CELLS.format(grid="sheet_rows")} WHERE row_index < 2)
SELECT a.source, a.sheet, a.position,
       coalesce(a.value, 'nan') || '_' || coalesce(b.value, 'nan') AS "column"
FROM (SELECT * FROM h WHERE row_index = 0) a
JOIN (SELECT * FROM h WHERE row_index = 1) b USING (source, sheet, position)
"""

HEADER_SINGLE_ROW = f"""
SELECT source, sheet, position, coalesce(value, 'nan') AS "column"
FROM ({_CELLS.format(grid="address_sheet_rows")}) WHERE row_index = 0
"""

_RAW_IDS = f"""
SELECT "column" AS raw FROM ({HEADER_TWO_ROW})
UNION SELECT "column" FROM ({HEADER_SINGLE_ROW})
UNION SELECT sheet FROM sheet_rows
UNION SELECT sheet FROM address_sheet_rows
"""

IDENTIFIER_NORMALIZE = f"SELECT raw, {clean_sql('raw')} AS clean FROM ({_RAW_IDS})"

IDENTIFIER_ALIASES = f"SELECT raw, clean, {alias_sql('clean')} AS name FROM ({IDENTIFIER_NORMALIZE})"


def _names(headers: str) -> str:
    """Cleaned, aliased names per (source, sheet, position); repeats numbered _1, _2."""
    return f"""
    SELECT source, sheet, position,
           CASE WHEN k = 0 THEN name ELSE name || '_' || CAST(k AS VARCHAR) END AS "column"
    FROM (SELECT *, row_number() OVER (PARTITION BY source, sheet, name ORDER BY position) - 1 AS k
          FROM (SELECT source, sheet, position, {alias_sql(clean_sql('"column"'))} AS name
                FROM ({headers})))
    """


_REGISTER_NAMES = _names(f"SELECT * FROM ({HEADER_TWO_ROW}) WHERE {_YEAR_SHEET}")
_ADDRESS_NAMES = _names(HEADER_SINGLE_ROW)

HEADER_PROMOTE = f"""
SELECT c.source, c.sheet, c.row_index, c.position, n."column", c.value
FROM ({_CELLS.format(grid="sheet_rows")}) c JOIN ({_REGISTER_NAMES}) n USING (source, sheet, position)
WHERE c.row_index >= 2
"""

# Register cells after missing tokens, the fill of the patient columns and tick replacement.
_REGISTER_VALUES = f"""
SELECT source, sheet, row_index, position,
       CASE WHEN v = '√' THEN 'Y' WHEN v = '√& graft' THEN '√ & graft' ELSE v END AS value
FROM (
  SELECT source, sheet, row_index, position,
         CASE WHEN position < {R.PATIENT_COLUMNS}
              THEN last_value(value IGNORE NULLS) OVER (
                   PARTITION BY source, sheet, position ORDER BY row_index
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE value END AS v
  FROM (SELECT source, sheet, row_index, position,
               CASE WHEN value IN {_NA} THEN NULL ELSE value END AS value
        FROM ({_CELLS.format(grid="sheet_rows")}) WHERE row_index >= 2 AND {_YEAR_SHEET}))
"""

EXTRACT_REGISTER_SHEETS = f"""
SELECT c.source, c.sheet, c.row_index, c.position, n."column", c.value
FROM ({_REGISTER_VALUES}) c JOIN ({_REGISTER_NAMES}) n USING (source, sheet, position)
"""

EXTRACT_ADDRESS_SHEETS = f"""
SELECT c.source, c.sheet, c.row_index, c.position, n."column",
       CASE WHEN c.value IN {_NA} THEN NULL ELSE c.value END AS value
FROM ({_CELLS.format(grid="address_sheet_rows")}) c
JOIN ({_ADDRESS_NAMES}) n USING (source, sheet, position)
WHERE c.row_index >= 1
"""

FORWARD_FILL = f"""
SELECT source, sheet, row_index,
       list_concat(list_slice([{", ".join(f"f{p}" for p in range(R.PATIENT_COLUMNS))}], 1, len(cells)),
                   list_slice(cells, {R.PATIENT_COLUMNS + 1}, len(cells))) AS cells
FROM (
  SELECT source, sheet, row_index, cells,
         {", ".join(
             f"last_value(cells[{p + 1}] IGNORE NULLS) OVER w AS f{p}" for p in range(R.PATIENT_COLUMNS))}
  FROM sheet_rows
  WHERE row_index >= 2 AND {_YEAR_SHEET}
  WINDOW w AS (PARTITION BY source, sheet ORDER BY row_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

CELL_REPLACE = """
SELECT source, sheet, row_index,
       list_transform(cells, lambda c: CASE WHEN c = '√' THEN 'Y' WHEN c = '√& graft' THEN '√ & graft'
                                       ELSE c END) AS cells
FROM sheet_rows
"""

SHEET_FILTER = f"""
SELECT DISTINCT source, sheet, {clean_sql('sheet')} AS clean_sheet FROM sheet_rows WHERE {_YEAR_SHEET}
"""

SHEET_ROW_COUNTS = """
SELECT source, sheet, CAST(count(*) FILTER (WHERE row_index >= 2) AS BIGINT) AS n_rows
FROM sheet_rows GROUP BY source, sheet
UNION ALL
SELECT source, sheet, CAST(count(*) FILTER (WHERE row_index >= 1) AS BIGINT)
FROM address_sheet_rows GROUP BY source, sheet
"""

SHEET_SCHEMA_REPORT = f"""
SELECT source, sheet, {clean_sql('sheet')} AS clean_sheet,
       string_agg("column", ', ' ORDER BY position) AS columns
FROM ({_REGISTER_NAMES}) GROUP BY source, sheet
"""

LAYOUT_DRIFT_REPORT = f"""
SELECT columns, CAST(count(*) AS BIGINT) AS n_sheets, CAST(count(DISTINCT source) AS BIGINT) AS n_sources,
       min(clean_sheet COLLATE "C") AS first_sheet, max(clean_sheet COLLATE "C") AS last_sheet
FROM ({SHEET_SCHEMA_REPORT}) GROUP BY columns
"""

LATEST_SNAPSHOT_SHEETS = """
WITH cat AS (
  SELECT source, sheet, max(modified_at) AS t,
         regexp_extract(source, '/registers/([^/]*)', 1) AS practice,
         regexp_extract(source, '([^/]*)$', 1) AS file_name
  FROM sheet_rows GROUP BY source, sheet),
ranked AS (
  SELECT source, sheet, row_number() OVER (PARTITION BY practice, file_name, sheet
                                           ORDER BY t DESC, source COLLATE "C" DESC) AS rk
  FROM cat)
SELECT g.source, g.modified_at, g.sheet_index, g.sheet, g.row_index, g.cells
FROM sheet_rows g JOIN ranked r ON g.source = r.source AND g.sheet = r.sheet AND r.rk = 1
"""

SNAPSHOT_ROW_CHANGES = """
WITH cat AS (
  SELECT source, max(modified_at) AS t,
         regexp_extract(source, '/registers/([^/]*)', 1) AS practice,
         regexp_extract(source, '([^/]*)$', 1) AS file_name
  FROM sheet_rows GROUP BY source),
ord AS (
  SELECT *, lag(source) OVER (PARTITION BY practice, file_name ORDER BY t, source COLLATE "C") AS prev
  FROM cat),
r AS (SELECT DISTINCT source, sheet, row_index, cells FROM sheet_rows),
n AS (SELECT o.practice, o.file_name, o.prev AS previous_source, r.source, r.sheet, r.row_index, r.cells
      FROM r JOIN ord o ON r.source = o.source WHERE o.prev IS NOT NULL),
p AS (SELECT o.practice, o.file_name, o.prev AS previous_source, o.source, r.sheet, r.row_index, r.cells
      FROM ord o JOIN r ON r.source = o.prev),
j AS (
  SELECT coalesce(n.practice, p.practice) AS practice, coalesce(n.file_name, p.file_name) AS file_name,
         coalesce(n.sheet, p.sheet) AS sheet, coalesce(n.row_index, p.row_index) AS row_index,
         coalesce(n.previous_source, p.previous_source) AS previous_source,
         coalesce(n.source, p.source) AS source,
         CASE WHEN p.row_index IS NULL THEN 'added' WHEN n.row_index IS NULL THEN 'dropped' ELSE 'edited' END
           AS change,
         p.cells AS previous_cells, n.cells AS cells
  FROM n FULL JOIN p ON n.source = p.source AND n.sheet = p.sheet AND n.row_index = p.row_index)
SELECT * FROM j
WHERE change <> 'edited'
   OR previous_cells[1:coalesce(list_max(list_filter(range(1, len(previous_cells) + 1),
                                                     lambda i: previous_cells[i] IS NOT NULL)), 0)]
      IS DISTINCT FROM
      cells[1:coalesce(list_max(list_filter(range(1, len(cells) + 1), lambda i: cells[i] IS NOT NULL)), 0)]
"""

ADDRESS_ID_CONFLICTS = f"""
WITH wide AS (
  SELECT source, sheet, row_index,
         max(value) FILTER (WHERE "column" = 'patient_id') AS patient_id,
         max(value) FILTER (WHERE "column" = 'full_name') AS full_name
  FROM ({EXTRACT_ADDRESS_SHEETS}) GROUP BY source, sheet, row_index),
named AS (
  SELECT patient_id, lower(regexp_replace(full_name, '^{_WS}+|{_WS}+$', '', 'g')) AS name
  FROM wide WHERE patient_id IS NOT NULL)
SELECT patient_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       CAST(count(*) AS BIGINT) AS n_rows
FROM named GROUP BY patient_id
HAVING count(DISTINCT name) >= 2
"""


def _aligned_from_extract(extract: str) -> str:
    """Distinct 17-column aligned rows from a long register extract, layout chosen by sheet year."""
    cols = []
    for out_name in R.ALIGNED_COLUMNS[1:]:
        branches = []
        for layout, (lo, hi) in R.LAYOUT_YEARS.items():
            src = R.ALIGN_SOURCES[layout][out_name]
            val = f"max(value) FILTER (WHERE \"column\" = {_q(src)})" if src else "CAST(NULL AS VARCHAR)"
            branches.append(f"WHEN y BETWEEN {lo} AND {hi} THEN {val}")
        cols.append(f"CASE {' '.join(branches)} END AS {out_name}")
    return f"""
    SELECT DISTINCT * FROM (
      SELECT y AS file_year, {", ".join(cols)}
      FROM (SELECT *, CASE WHEN regexp_full_match({clean_sql('sheet')}, '[0-9]{{4}}')
                           THEN CAST({clean_sql('sheet')} AS INTEGER) END AS y
            FROM ({extract}))
      WHERE y BETWEEN 2008 AND 2023
      GROUP BY source, sheet, row_index, y)
    """


# Extracted sheets on the common columns, before the classification.
ALIGNED_REGISTER = _aligned_from_extract(EXTRACT_REGISTER_SHEETS)

GRID_SQL = {
    "header_two_row": HEADER_TWO_ROW,
    "header_single_row": HEADER_SINGLE_ROW,
    "identifier_normalize": IDENTIFIER_NORMALIZE,
    "identifier_aliases": IDENTIFIER_ALIASES,
    "header_promote": HEADER_PROMOTE,
    "extract_register_sheets": EXTRACT_REGISTER_SHEETS,
    "extract_address_sheets": EXTRACT_ADDRESS_SHEETS,
    "forward_fill": FORWARD_FILL,
    "cell_replace": CELL_REPLACE,
    "sheet_filter": SHEET_FILTER,
    "sheet_row_counts": SHEET_ROW_COUNTS,
    "sheet_schema_report": SHEET_SCHEMA_REPORT,
    "layout_drift_report": LAYOUT_DRIFT_REPORT,
    "latest_snapshot_sheets": LATEST_SNAPSHOT_SHEETS,
    "snapshot_row_changes": SNAPSHOT_ROW_CHANGES,
    "address_id_conflicts": ADDRESS_ID_CONFLICTS,
}

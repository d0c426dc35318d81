"""Decode .xlsx workbooks, stored as binary rows, into headerless sheet grids.

Input is a DataFrame of raw files (``path``, ``modification_time``,
``content``), such as ``spark.read.format("binaryFile")`` gives or a table of
stored workbooks. Python only takes the filled cells out of the sheets' XML, in bounded
batches (``decode_workbooks``). Spark does the rest (``grid``): it looks up shared strings, converts dates,
and builds the rows, so a workbook's rows are spread over tasks and blank cells cost nothing until then.

Cell texts follow common spreadsheet-reader conventions:

- shared and inline strings give their text; rich-text runs are joined;
- numbers give their shortest decimal text, whole numbers without '.0';
- numbers under a date style give 'yyyy-MM-dd HH:mm:ss' in the workbook's
  date system (1900, with its leap-year quirk, or 1904);
- formulas give their cached value, booleans 'True' or 'False';
- error cells, skipped cells and texts equal to a missing-value token are NULL.

Rows are numbered from the sheet's own row numbers (0-based); rows missing
between data rows come out all-NULL, trailing blank rows are dropped and every
row is padded with NULLs to the sheet's widest row. A file that cannot be
decoded gives its error and no cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import tempfile
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import cached_property
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..operators.tables import broadcast_if_small

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ECMA-376 18.8.30).
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_FORMAT_NOISE = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
_CELL_REF = re.compile(r"([A-Z]+)")
_DAYS = range(-693_593, 2_958_466)  # serial dates of the years 1 to 9999

# What a decoded row is: a cell's text, a reference to a shared string, a date in one of
# the two date systems, an error cell, a shared string, or the reason why a file has no cells.
TEXT, SHARED, DATE_1900, DATE_1904, ERROR, STRING, FAILURE = "text", "shared", "date 1900", "date 1904", "error", "string", "failure"
CELLS = ("source string, modified_at timestamp, sheet_index int, sheet string, row_index long, position int, "
         "kind string, number double, value string")
_BATCH = 1 << 15  # cells passed on at once
_IN_MEMORY = 1 << 24  # bytes of a workbook's cells that wait in memory, before a temporary file takes them
CATALOGUE_ROWS = 100_000  # of workbooks whose chosen sheets are broadcast


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    return bool(_DATE_CODE.search(_FORMAT_NOISE.sub("", code)))


class _Workbook:
    """The parts of one workbook; only those asked for are read."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        path = self._main_part()
        self.base = posixpath.dirname(path)
        self.rels = self._relationships(posixpath.join(self.base, "_rels", posixpath.basename(path) + ".rels"))
        book = ET.fromstring(self.zip.read(path))
        pr = book.find(f"{_MAIN}workbookPr")
        self.date_kind = DATE_1904 if pr is not None and pr.get("date1904", "0").lower() in ("1", "true") else DATE_1900
        self.sheets = [(el.get("name"), self.rels.get(el.get(f"{_REL}id"))) for el in book.iter(f"{_MAIN}sheet")]

    def _main_part(self) -> str:
        if "_rels/.rels" in self.names:
            for rel in ET.fromstring(self.zip.read("_rels/.rels")).iter(f"{_PKG_REL}Relationship"):
                if rel.get("Type", "").endswith("/officeDocument"):
                    return rel.get("Target").lstrip("/")
        return "xl/workbook.xml"

    def _relationships(self, path: str) -> dict:
        out = {}
        if path in self.names:
            for rel in ET.fromstring(self.zip.read(path)).iter(f"{_PKG_REL}Relationship"):
                target = rel.get("Target", "")
                part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(self.base, target))
                out[rel.get("Id")] = part
                out.setdefault("type:" + rel.get("Type", "").rsplit("/", 1)[-1], part)
        return out

    def _elements(self, part: str | None, tag: str) -> Iterator[ET.Element]:
        """The elements of one kind in a part, each freed once it was used."""
        if part in self.names:
            with self.zip.open(part) as data:
                for _, el in ET.iterparse(data):
                    if el.tag == _MAIN + tag:
                        yield el
                        el.clear()

    def strings(self) -> Iterator[str]:
        """The strings that cells refer to by their place."""
        part = self.rels.get("type:sharedStrings") or posixpath.join(self.base, "sharedStrings.xml")
        return map(_text_of, self._elements(part, "si"))

    @cached_property
    def date_styles(self) -> set[int]:
        path = self.rels.get("type:styles") or "xl/styles.xml"
        if path not in self.names:
            return set()
        root = ET.fromstring(self.zip.read(path))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind(f"{_MAIN}numFmts/{_MAIN}numFmt")}
        formats = [int(xf.get("numFmtId", "0")) for xf in root.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")]
        return {i for i, f in enumerate(formats) if (_is_date_format(custom[f]) if f in custom else f in _DATE_FORMAT_IDS)}

    def cells(self, part: str | None) -> Iterator[tuple]:
        """(row, position, kind, number, value) of each cell that is not blank."""
        next_row = 0
        for row in self._elements(part, "row"):
            number = int(row.get("r")) - 1 if row.get("r") else next_row
            next_row, next_position = number + 1, 0
            for c in row.iter(f"{_MAIN}c"):
                found = _CELL_REF.match(c.get("r") or "")
                position = _column_number(found.group(1)) if found else next_position
                next_position = position + 1
                held = self._value(c)
                if held:
                    yield (number, position, *held)

    def _value(self, c: ET.Element) -> tuple | None:
        kind, v = c.get("t", "n"), c.find(f"{_MAIN}v")
        if kind == "inlineStr":
            text = _text_of(c.find(f"{_MAIN}is"))
            return (TEXT, None, text) if text else None
        if v is None or v.text is None:
            return None
        if kind == "s":
            return SHARED, float(int(v.text)), None
        if kind in ("str", "d"):
            return TEXT, None, v.text
        if kind == "b":
            return TEXT, None, "True" if v.text.strip() in ("1", "true") else "False"
        if kind == "e":
            return ERROR, None, None
        number = float(v.text)
        if int(c.get("s") or -1) in self.date_styles:
            if int(number) not in _DAYS:
                raise ValueError(f"{number} is no date")
            return self.date_kind, number, None
        return TEXT, None, _number_text(number)


def _text_of(node: ET.Element | None) -> str:
    """Plain text, or the runs of rich text; phonetic hints beside them are no part of it."""
    parts = [] if node is None else node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(x.text or "" for x in parts)


def _number_text(x: float) -> str:
    """The shortest decimal text that gives the number, without an exponent."""
    return format(Decimal(repr(x)), "f").removesuffix(".0")


def _decoded(book: _Workbook, wanted) -> Iterator[tuple]:
    """(sheet_index, sheet, row_index, position, kind, number, value) of the wanted sheets' cells and the shared strings."""
    referred = False
    for index, (name, part) in enumerate(book.sheets):
        if wanted is None or index in wanted:
            for cell in book.cells(part):
                referred = referred or cell[2] == SHARED
                yield (index, name, *cell)
    if referred:
        for place, text in enumerate(book.strings()):
            yield None, None, None, None, STRING, float(place), text


_SCHEMA = pa.schema([("source", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")), ("sheet_index", pa.int32()), ("sheet", pa.string()),
                     ("row_index", pa.int64()), ("position", pa.int32()), ("kind", pa.string()), ("number", pa.float64()), ("value", pa.string())])


def _batches(path: str, modified_at, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while held := [row for _, row in zip(range(_BATCH), rows)]:
        columns = [[path] * len(held), [modified_at] * len(held), *zip(*held)]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _decode(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, modified_at, content, wanted in (row.values() for batch in files for row in batch.to_pylist()):
        # A workbook gives all of its cells or none, so they wait until its last one is read.
        with tempfile.SpooledTemporaryFile(_IN_MEMORY) as waiting:
            try:
                with pa.ipc.new_stream(waiting, _SCHEMA) as stream:
                    for batch in _batches(path, modified_at, _decoded(_Workbook(content), wanted)):
                        stream.write_batch(batch)
            except Exception as error:  # an unreadable file is reported, not fatal
                yield from _batches(path, modified_at, iter([(None, None, None, None, FAILURE, None, f"{type(error).__name__}: {error}")]))
                continue
            waiting.seek(0)
            yield from pa.ipc.open_stream(waiting)


def _list(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in (row.values() for batch in files for row in batch.to_pylist()):
        try:
            names = [name for name, _ in _Workbook(content).sheets]
        except Exception:  # decode_workbooks reports it
            continue
        yield pa.RecordBatch.from_arrays([pa.array([path] * len(names), pa.string()), pa.array(range(len(names)), pa.int32()), pa.array(names, pa.string())],
                                         names=["source", "sheet_index", "sheet"])


def list_sheets(files: DataFrame) -> DataFrame:
    """One row per declared sheet, in workbook order, from each workbook's directory alone; unreadable files give none."""
    return files.select("path", "content").mapInArrow(_list, "source string, sheet_index int, sheet string")


def decode_workbooks(files: DataFrame, keep: Column | None = None) -> DataFrame:
    """The filled cells of every workbook, its shared strings and the errors of unreadable files, in the columns ``CELLS``.

    ``keep`` is a condition on ``sheet``, the sheet's name; the XML of other sheets is never read.
    The result is checkpointed, as ``grid`` and ``undecodable`` both read it.
    """
    raw = files.select("path", "modification_time", "content")
    if keep is None:
        raw = raw.withColumn("wanted", F.lit(None).cast("array<int>"))
    else:
        chosen = list_sheets(files).filter(keep).groupBy(F.col("source").alias("path")).agg(F.collect_set("sheet_index").alias("wanted"))
        raw = raw.join(broadcast_if_small(chosen, CATALOGUE_ROWS), "path", "left").select(*raw.columns, F.coalesce("wanted", F.array().cast("array<int>")).alias("wanted"))
    return raw.mapInArrow(_decode, CELLS).checkpoint(eager=True)


def _date_text(serial: Column, first_day: Column) -> Column:
    millis = F.rint(serial * 86_400_000).cast("long")
    days = F.floor(millis / 86_400_000).cast("int")
    time = F.make_dt_interval(days, F.lit(0), F.lit(0), ((millis - days.cast("long") * 86_400_000) / 1000).cast("decimal(18,6)"))
    return F.substring((first_day + time).cast("string"), 1, 19)


def grid(decoded: DataFrame, tokens=R.MISSING_TOKENS) -> DataFrame:
    """Sheet rows from decoded cells: source, modified_at, sheet_index, sheet, row_index, cells."""
    strings = decoded.filter(F.col("kind") == STRING).select("source", "number", F.col("value").alias("text"))
    shared = decoded.filter(F.col("kind") == SHARED).join(strings, ["source", "number"])
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    # Serial 60 of the 1900 system is a day that never was.
    first_day = F.when(F.col("kind") == DATE_1904, day("1904-01-01")).when(F.col("number") < 60, day("1899-12-31")).otherwise(day("1899-12-30"))
    text = F.when(F.col("kind").isin(DATE_1900, DATE_1904), _date_text(F.col("number"), first_day)).otherwise(F.col("value"))
    other = decoded.filter(~F.col("kind").isin(STRING, SHARED, FAILURE)).withColumn("text", text)
    sheet = ["source", "modified_at", "sheet_index", "sheet"]
    cell = F.struct("position", F.when(~F.col("text").isin(*tokens), F.col("text")).alias("text"))
    rows = shared.select(*other.columns).union(other).filter((F.col("kind") == ERROR) | (F.col("text") != "")).groupBy(*sheet, "row_index").agg(
        F.array_sort(F.collect_list(cell)).alias("filled"))
    # A sheet has 1,048,576 rows at most.
    own = Window.partitionBy("source", "sheet_index")
    blank = lambda n: F.array_repeat(F.lit(None).cast("string"), n)
    cells = F.aggregate("filled", F.array().cast("array<string>"),
                        lambda row, c: F.concat(F.slice(row, 1, c.position), blank(c.position - F.size(row)), F.array(c.text)))
    placed = rows.select(*sheet, "row_index", cells.alias("cells"),
                         F.coalesce(F.lag("row_index").over(own.orderBy("row_index")) + 1, F.lit(0)).alias("first"))
    placed = placed.withColumn("width", F.max(F.size("cells")).over(own))
    each = placed.select("*", F.explode(F.sequence("first", "row_index")).alias("at"))
    padded = F.when(F.col("at") == F.col("row_index"), F.concat("cells", blank(F.col("width") - F.size("cells")))).otherwise(blank(F.col("width")))
    return each.select(*sheet, F.col("at").alias("row_index"), padded.alias("cells"))


def read_workbooks(files: DataFrame, keep: Column | None = None, tokens=R.MISSING_TOKENS) -> DataFrame:
    """The grid of every sheet, or of those that fit ``keep``, of every readable workbook."""
    return grid(decode_workbooks(files, keep), tokens)


def undecodable(decoded: DataFrame) -> DataFrame:
    """Paths of files that could not be decoded, with the reason."""
    return decoded.filter(F.col("kind") == FAILURE).select(F.col("source").alias("path"), F.col("value").alias("error"))

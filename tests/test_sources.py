"""Sources and sinks: workbook decoding against hand-built workbooks, and exact text round trips."""

from __future__ import annotations

import io
import os
import zipfile

from support import spark_bag
from ledgerfold.operators import grid as G
from ledgerfold.plans import registers, workbooks
from ledgerfold.plans.reports import combine_recent_years
from ledgerfold.sources import workbooks as W

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_T = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/"


def make_workbook(sheets, shared=(), date1904=False) -> bytes:
    """A minimal .xlsx: ``sheets`` is [(name, sheetData xml)]; style 1 is a date format."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships {_PKG}><Relationship Id="rId1" '
                                  f'Type="{_T}officeDocument" Target="xl/workbook.xml"/></Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {_NS} {_R}>{pr}<sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{_T}worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        rels += f'<Relationship Id="rS" Type="{_T}styles" Target="styles.xml"/>'
        rels += f'<Relationship Id="rT" Type="{_T}sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {_PKG}>{rels}</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet {_NS}><numFmts count="1"><numFmt numFmtId="164" '
                                    f'formatCode="dd/mm/yyyy"/></numFmts><cellXfs count="3"><xf numFmtId="0"/>'
                                    f'<xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {_NS}><sheetData>{data}</sheetData></worksheet>")
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


# Made-up register sheet: shared and inline strings, a rich-text run, numbers, a date cell,
# a formula with its cached value, an error cell, a typed N/A, a skipped cell, a missing
# (inner blank) row, an empty-valued cell, and trailing blank rows.
SHEET = (
    f'<row r="1">{_inline("A1", "Date")}<c r="B1" t="s"><v>0</v></c><c r="C1" t="inlineStr">'
    f'<is><r><t>Ag</t></r><r><t>e</t></r></is></c></row>'
    f'<row r="2"><c r="A2" s="1"><v>45000</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"><v>61</v></c>'
    f'<c r="D2"><v>2.5</v></c></row>'
    f'<row r="4"><c r="A4" t="e"><v>#N/A</v></c><c r="C4"><f>1+1</f><v>2</v></c>{_inline("D4", "N/A")}</row>'
    f'<row r="5"><c r="A5" s="2"><v>1.5</v></c><c r="B5" t="str"><f>A1</f><v>Date</v></c>'
    f'<c r="E5" t="inlineStr"><is><t></t></is></c></row>'
    f'<row r="6"><c r="A6"/></row><row r="7"></row>'
)


def decoded_rows(spark, content: bytes, keep=None) -> list:
    """(sheet_index, sheet, row_index, cells) of one workbook, in order."""
    files = spark.createDataFrame([("/in/w.xlsx", None, bytearray(content))], "path string, modification_time timestamp, content binary")
    rows = W.read_workbooks(files, keep).orderBy("sheet_index", "row_index").collect()
    return [(r.sheet_index, r.sheet, r.row_index, r.cells) for r in rows]


def test_decode_grid_exact(spark):
    content = make_workbook([("2020", SHEET), ("Empty", ""), ("Summary", f'<row r="1">{_inline("A1", "x")}</row>')],
                            shared=("Name", "Zed"))
    got = decoded_rows(spark, content)
    assert got == [
        (0, "2020", 0, ["Date", "Name", "Age", None]),
        (0, "2020", 1, ["2023-03-15 00:00:00", "Zed", "61", "2.5"]),
        (0, "2020", 2, [None, None, None, None]),
        (0, "2020", 3, [None, None, "2", None]),
        (0, "2020", 4, ["1900-01-01 12:00:00", "Date", None, None]),
        (2, "Summary", 0, ["x"]),
    ]


def test_decode_1904_dates(spark):
    content = make_workbook([("S", '<row r="1"><c r="A1" s="1"><v>0</v></c></row>')], date1904=True)
    assert decoded_rows(spark, content) == [(0, "S", 0, ["1904-01-01 00:00:00"])]


def test_a_stray_value_in_the_last_column_is_one_more_cell(spark):
    rows = "".join(f'<row r="{i}">{_inline(f"A{i}", "x")}</row>' for i in range(1, 301))
    content = make_workbook([("2020", rows + '<row r="400"><c r="XFD400"><v>7</v></c></row>')])
    assert sum(1 for _ in W._decoded(W._Workbook(content), None)) == 301
    got = decoded_rows(spark, content)
    assert len(got) == 400 and {len(cells) for *_, cells in got} == {16_384}
    assert got[0][3][:2] == ["x", None] and got[399][3][-2:] == [None, "7"] and set(got[350][3]) == {None}


def test_sheets_left_out_by_the_filter_are_never_read(spark):
    # The made-up address sheet is broken, so that reading it would fail.
    content = make_workbook([("2020", SHEET), ("Addresses", "<row"), (" 2019", SHEET)], shared=("Name", "Zed"))
    assert decoded_rows(spark, content) == []
    assert {(i, name) for i, name, *_ in decoded_rows(spark, content, G.year_sheet())} == {(0, "2020"), (2, " 2019")}


def test_workbook_jobs_report_broken_files_and_list_sheets(spark):
    good = make_workbook([("2020", SHEET), ("Empty", "")], shared=("Name", "Zed"))
    # Made-up broken file: bytes that are not a zip archive.
    files = spark.createDataFrame(
        [("/in/a.xlsx", None, len(good), bytearray(good)), ("/in/broken.xlsx", None, 4, bytearray(b"oops"))],
        "path string, modification_time timestamp, length long, content binary")
    sheets = [tuple(r) for r in W.list_sheets(files).orderBy("sheet_index").collect()]
    assert sheets == [("/in/a.xlsx", 0, "2020"), ("/in/a.xlsx", 1, "Empty")]
    assert [r["path"] for r in W.undecodable(W.decode_workbooks(files)).collect()] == ["/in/broken.xlsx"]
    assert W.read_workbooks(files).count() == 5


def test_workbook_chain_equals_grid_chain(spark, sf_dir):
    grid = W.read_workbooks(spark.read.parquet(os.path.join(sf_dir, "workbook_files.parquet")))
    assert spark_bag(workbooks.workbook_register_end_to_end(spark, sf_dir)) == \
        spark_bag(registers.curate_grid(grid))
    assert grid.count() > 0


def test_numbers_and_rich_text_of_cells(spark):
    texts = {1e-05: "0.00001", 1e16: "10000000000000000", 2.5: "2.5", -3.0: "-3", 0.1: "0.1", 1.5e300: "15" + "0" * 299}
    assert {x: W._number_text(x) for x in texts} == texts
    hinted = '<row r="1"><c r="A1" t="inlineStr"><is><r><t>Na</t></r><r><t>me</t></r><rPh sb="0" eb="2"><t>hint</t></rPh></is></c></row>'
    assert [r[3] for r in decoded_rows(spark, make_workbook([("2020", hinted)]))] == [["Name"]]


def test_a_workbook_broken_after_many_rows_gives_only_its_error(spark):
    good = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 5001))
    rows = [("/bad.xlsx", None, make_workbook([("2020", good), ("2021", "<row")])), ("/good.xlsx", None, make_workbook([("2020", good)]))]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")
    decoded = W.decode_workbooks(files)
    assert [r.path for r in W.undecodable(decoded).collect()] == ["/bad.xlsx"]
    assert {r.source: r["count"] for r in W.grid(decoded).groupBy("source").count().collect()} == {"/good.xlsx": 5000}


def _made_up_grid(spark):
    """Two narrow year sheets whose names differ only in an edge space."""
    cells = [["Date", "Name"], [None, None], ["d1", "Ann"], [None, "Bo"], ["d2", None]]
    rows = [("/w.xlsx", None, k, sheet, i, c) for k, (sheet, n) in enumerate(((" 2019", 5), ("2019", 4))) for i, c in enumerate(cells[:n])]
    return spark.createDataFrame(rows, "source string, modified_at timestamp, sheet_index int, sheet string, row_index long, cells array<string>")

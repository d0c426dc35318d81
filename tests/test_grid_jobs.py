"""The workbook-grid jobs against independently written DuckDB statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from support import as_bag, data_root, duck, spark_bag
from ledgerfold.operators import grid as G
from ledgerfold.plans import registers
from ledgerfold.plans.curate import curate
from ledgerfold.plans.registers_sql import ALIGNED_REGISTER, GRID_SQL

GRIDS = ("sheet_rows", "address_sheet_rows")


def roots():
    return [os.path.join(data_root(), "sf0.01"), os.path.join(data_root(), "odd")]


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(GRID_SQL))
def test_grid_job_matches_reference_sql(spark, name, root):
    df = getattr(registers, name)(spark, root)
    rel = duck(root, GRIDS).sql(GRID_SQL[name])
    assert df.columns == rel.columns
    expected = as_bag(rel.fetchall())
    got = spark_bag(df)
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("root", roots(), ids=["sf0.01", "odd"])
def test_register_chain_classifies_the_extracted_rows(spark, root):
    aligned = spark.createDataFrame(duck(root, GRIDS).sql(f"SELECT DISTINCT * FROM ({ALIGNED_REGISTER})").to_arrow_table())
    assert spark_bag(registers.register_end_to_end(spark, root)) == spark_bag(curate(aligned))


def _diff_by_hand(rows):
    """Snapshot row changes computed directly: a plain-Python statement of what the job returns."""
    snaps = {}
    for source, modified_at, _, sheet, row_index, cells in rows:
        practice = source.split("/registers/")[1].split("/")[0]
        snaps.setdefault((practice, source.rsplit("/", 1)[1]), {}).setdefault((modified_at, source), {})[
            (sheet, row_index)] = cells

    def trimmed(cells):
        cells = list(cells)
        while cells and cells[-1] is None:
            cells.pop()
        return cells

    out = []
    for (practice, file_name), by_snap in snaps.items():
        order = sorted(by_snap)
        for (_t0, prev), (_t1, cur) in zip(order, order[1:]):
            old = next(v for k, v in by_snap.items() if k[1] == prev)
            new = next(v for k, v in by_snap.items() if k[1] == cur)
            for key in set(old) | set(new):
                if key not in old:
                    change = "added"
                elif key not in new:
                    change = "dropped"
                elif trimmed(old[key]) != trimmed(new[key]):
                    change = "edited"
                else:
                    continue
                out.append((practice, file_name, key[0], key[1], prev, cur, change,
                            old.get(key), new.get(key)))
    return out


@pytest.mark.parametrize("catalogue_rows", [100_000, 0], ids=["broadcast", "sort-merge"])
def test_snapshot_changes_match_a_direct_diff(spark, catalogue_rows):
    import datetime
    t = [datetime.datetime(2024, m, 1) for m in (1, 2, 3)]
    a1, a2, a3 = (f"/registers/north/2024-0{m}-01/surgical_register.xlsx" for m in (1, 2, 3))
    b1, b2 = "/registers/south/x/surgical_register.xlsx", "/registers/south/y/surgical_register.xlsx"
    # Made-up grid rows: edits, drops, additions, a sheet that appears late and one that
    # disappears, trailing blank cells, exact copies, and two snapshots with equal times.
    rows = [
        (a1, t[0], 0, "2023", 0, ["Name", "Age"]),
        (a1, t[0], 0, "2023", 2, ["ann", "40"]),
        (a1, t[0], 0, "2023", 2, ["ann", "40"]),
        (a1, t[0], 0, "2023", 3, ["bob", None]),
        (a1, t[0], 1, "Old", 0, ["x"]),
        (a2, t[1], 0, "2023", 0, ["Name", "Age", None]),
        (a2, t[1], 0, "2023", 2, ["ann", "41"]),
        (a2, t[1], 0, "2023", 4, ["cat", "7"]),
        (a2, t[1], 1, "2024", 0, ["Name"]),
        (a3, t[2], 0, "2023", 0, ["Name", "Age"]),
        (a3, t[2], 0, "2023", 2, ["ann", "41"]),
        (a3, t[2], 0, "2023", 4, [None, "7"]),
        (a3, t[2], 1, "2024", 0, ["Name"]),
        (b1, t[0], 0, "2023", 1, ["same"]),
        (b2, t[0], 0, "2023", 1, ["same", None]),
        (b2, t[0], 0, "2023", 5, [None]),
    ]
    grid = spark.createDataFrame(rows, "source string, modified_at timestamp, sheet_index int, sheet string, "
                                       "row_index bigint, cells array<string>")
    got = as_bag(registers.snapshot_changes(grid, catalogue_rows).collect())
    expected = as_bag(_diff_by_hand(rows))
    assert got == expected
    changes = sorted(r[6] for r in got)
    assert changes.count("edited") == 2 and changes.count("dropped") == 2 and "added" in changes


@pytest.mark.parametrize("job", [registers.forward_fill, registers.extract_register_sheets, registers.header_promote])
def test_tasks_hold_no_more_rows_as_a_grid_grows(spark, scratch, monkeypatch, job):
    cells = "if(row_index < 2, array('a', 'b'), array(if(row_index % 3 = 0, null, string(row_index)), 'x'))"
    spark.range(4000).selectExpr("concat('w', id div 10) source", "'2019' sheet", "id % 10 row_index") \
        .selectExpr("*", f"{cells} cells").write.parquet(f"{scratch}/sheet_rows.parquet")
    usual = job(spark, scratch)
    monkeypatch.setattr(G, "TASK_ROWS", 100, raising=False)
    dealt = job(spark, scratch)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < sum(sizes) / 8
    assert spark_bag(dealt) == spark_bag(usual)


def test_header_names_are_cleaned_by_several_tasks(spark):
    rows = [(f"/{n}.xlsx", "2020", i, ["Date", "Name"]) for n in range(50) for i in range(2)]
    names = G.sheet_header_names(spark.createDataFrame(rows, "source string, sheet string, row_index long, cells array<string>"), 2)
    tasks = names.select("names", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 50 and len({row.task for row in tasks}) > 1

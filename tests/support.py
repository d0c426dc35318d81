"""Helpers shared by the tests: the test-table folder, DuckDB views, row bags and made-up lines."""

from __future__ import annotations

import datetime
import os
import random

import duckdb
from pyspark.sql import Window, functions as F

from ledgerfold.functions import rules as R


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(root: str, tables) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named Parquet tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def with_curated(con: duckdb.DuckDBPyConnection, curated) -> duckdb.DuckDBPyConnection:
    """``con`` with the classified table as the view curated_treatments."""
    con.register("curated_treatments", curated.toArrow())
    return con


def normalize(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def as_bag(rows) -> list:
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_bag(df) -> list:
    return as_bag(df.collect())


def write_treatments(spark, root: str, rows: list[dict]) -> None:
    """The three yearly tables under ``root``: made-up recent rows with the given cells, and two empty ones."""
    defaults = {"source_file": "/extract/x/2020.csv", "date": "2020-01-02"}
    for layout, columns in R.LAYOUT_COLUMNS.items():
        names = ("source_file", *columns)
        values = [tuple((defaults | r).get(c) for c in names) for r in rows] if layout == "recent" else []
        spark.createDataFrame(values, ", ".join(f"`{c}` string" for c in names)).write.parquet(os.path.join(root, f"treatments_{layout}.parquet"))


def in_one_crowd(candidates):
    """``candidates`` for lines that all share one bucket, but none of the parts into which it is split."""
    def of(nodes):
        place = F.row_number().over(Window.orderBy("node"))
        apart = {f"b{i}": place for i in range(1, 12)}
        return candidates(nodes.withColumns({**apart, "b0": F.lit(0), "parts": place.cast("long") * 32}))
    return of


def lines_with_a_slip(n: int) -> list[tuple[int, str]]:
    """Made-up lines for the tests: ``n`` different ones, then each again with one other letter."""
    rng = random.Random(4)
    lines = [" ".join("".join(rng.choices("abcdefghiklmnorstu", k=6)) for _ in range(20)) for _ in range(n)]
    return list(enumerate([*lines, *[line[:60] + "x" + line[61:] for line in lines]]))

"""Jobs over raw workbook files: sheet catalogue, decoded grids and the whole chain to the table.

The decoded grid has the same shape as a stored grid table, so every grid
job (extraction, fill, curation) runs on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.grid import year_sheet
from ..sources import workbooks as W
from ..sources.delimited import write_delimited
from ..sources.parquet import table
from .files import work_dir
from .registers import curate_grid

WORKBOOK_FILES = "workbook_files"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, WORKBOOK_FILES)


def workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every declared sheet of every workbook file, in workbook order."""
    return W.list_sheets(_files(spark, root))


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of every workbook file as an ordered, headerless grid of cell texts."""
    return W.read_workbooks(_files(spark, root)).select("source", "sheet", "row_index", "cells")


def workbook_decode_report(spark: SparkSession, root: str) -> DataFrame:
    """Paths of workbook files that could not be decoded, with the reason."""
    return W.undecodable(W.decode_workbooks(_files(spark, root)))


def publish_workbooks(files: DataFrame, csv_dir: str, mode: str = "as_written") -> tuple[DataFrame, DataFrame]:
    """Turn workbook files into the classified treatment table and replace the comma-separated files in ``csv_dir`` with it.

    Returns the table, and the paths of workbooks that could not be decoded, with the reason. Only year sheets are decoded.
    """
    decoded = W.decode_workbooks(files, year_sheet())
    curated = curate_grid(W.grid(decoded), mode).checkpoint(eager=True)
    write_delimited(curated, csv_dir, ",")
    return curated, W.undecodable(decoded)


def workbook_register_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The classified treatment table straight from raw workbook files, also written as comma-separated files."""
    return publish_workbooks(_files(spark, root), work_dir(spark, "workbook_register", root))[0]

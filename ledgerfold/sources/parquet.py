"""Named input tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def treatments(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three yearly extract tables keyed by layout name."""
    return {layout: table(spark, root, f"treatments_{layout}") for layout in ("recent", "middle", "first")}

"""The register pipeline end to end, with every intermediate output, and SQL views of its stages.

``run_register_pipeline`` extracts the year sheets of a grid once, checkpoints
the extracted rows (cutting the lineage, so each of the several outputs reads
stored rows instead of re-running the extraction), then writes:

- one headed TSV file per year sheet, in a folder named by its cleaned sheet name;
- one combined, de-duplicated TSV table per yearly layout, tagged with the year;
- the classified treatment table as headed CSV files;
- optionally, the classified table into a database table (truncate and load).

Every output replaces what its target held, so a rerun after a stop leaves
only the new run's output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..operators import tables as T
from ..sources import delimited as D
from ..sources.parquet import treatments
from .curate import aligned_distinct, curate, keep_condition
from .files import jdbc_load, write_sheet_files
from .registers import align_wide, layout_tables, register_rows


def run_register_pipeline(grid: DataFrame, out: str, url: str | None = None, target: str | None = None,
                          user: str | None = None, password: str | None = None,
                          mode: str = "as_written") -> DataFrame:
    """Run grid -> per-sheet files -> combined layout files -> classified CSV (-> database).

    Needs the session's checkpoint folder (``spark.checkpoint.dir``). Returns
    the classified table, read from its checkpoint.
    """
    wide = register_rows(grid).checkpoint(eager=True)
    write_sheet_files(wide, posixpath.join(out, "sheets"))
    for layout, table in layout_tables(wide).items():
        D.write_delimited(T.deduplicate(table), posixpath.join(out, "combined", layout), "\t")
    curated = curate(align_wide(wide).distinct(), mode).checkpoint(eager=True)
    D.write_delimited(curated, posixpath.join(out, "curated"), ",")
    if url and target:
        jdbc_load(curated, url, target, user, password)
    return curated


def register_views(spark: SparkSession, root: str, mode: str = "as_written") -> dict[str, DataFrame]:
    """Expose the three yearly inputs, the aligned set, the kept rows and the classified table to SQL.

    Views: treatments_recent, treatments_middle, treatments_first,
    aligned_treatments, kept_treatments, curated_treatments.
    """
    tables = treatments(spark, root)
    stages = {f"treatments_{k}": v for k, v in tables.items()}
    aligned = aligned_distinct(tables)
    stages["aligned_treatments"] = aligned
    stages["kept_treatments"] = aligned.filter(keep_condition())
    stages["curated_treatments"] = curate(aligned, mode)
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return stages

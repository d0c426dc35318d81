"""ledgerfold: Spark jobs that turn hand-kept spreadsheet registers into clean, classified tables.

Subpackages:

- ``functions``: column expressions and the register vocabulary (rules as data).
- ``operators``: DataFrame operators over tables and decoded sheet grids.
- ``sources``: workbook, delimited-text, Parquet and JDBC readers and writers.
- ``plans``: the register jobs composed from the operators, and reports over them.
- ``streaming``: incremental versions of the register jobs.
"""

__version__ = "0.1.0"

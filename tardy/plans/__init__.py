"""Named jobs bound to a folder of tables.

Every job here has the signature ``job(spark, root) -> DataFrame``: it
scans the tables it needs from ``root`` (``<root>/<table>.parquet``),
applies the operators with their default parameters and returns the lazy
result.  Where a job's result can be stated in SQL, the module keeps that
statement next to the job as a constant (``*_SQL``), written for DuckDB
over the same tables registered as views; the tests compare both.
"""

import tempfile

from tardy.__main__ import main

from .conftest import data_root


def test_cli_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/weekday"
    main(["report.delay_by_weekday", data_root("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 1 <= len(rows) <= 7
    assert {"weekday", "q1", "outliers"} <= set(rows[0].asDict())

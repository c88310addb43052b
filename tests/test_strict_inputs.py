"""Decoding of odd payloads and bodies (all made up for these tests), and keyed tables without repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tardy.functions.times import parse_compact_time
from tardy.functions.values import whole_number
from tardy.plans import report
from tardy.streaming.documents import message_documents

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
#: Payload, reason for quarantine, whether it becomes a staging row.
PAYLOADS = [
    ('{"@id": "a", "dp": {"@pt": "2401010000"}}', None, True),
    (' {"@id": "a"}\n', None, True),
    ("", "not_json", False),
    ("  ", "not_json", False),
    ('{"@id": "a"} x', "not_json", False),
    ('{"@id": "a"},{"@id": "b"}', "not_json", False),
    ("{'@id': 'a'}", "not_json", False),
    ('{"@id": "a"}] x', "not_json", False),
    ('{"@id": "a"}]', "not_json", False),
    ('{"@id": NaN}', "not_json", False),
    ('{"@id": "b", "dp": {"@pt": -Infinity}}', "not_json", False),
    ('{"@id": "a"', "not_json", False),
    ('{"@id": "x", "@id": "a"}', None, True),
    ('{"@id": "a", "tl": "x", "dp": 5}', None, True),
    ('"a"', "not_object", False),
    ("[1]", "not_object", False),
    ('{"@id": 7}', "no_id", True),
    ("{}", "no_id", True),
]


def test_a_line_feed_is_no_part_of_a_time_or_number(spark):
    row = spark.range(1).select(parse_compact_time(F.lit("2403010800\n")), whole_number(F.lit("12\n")), whole_number(F.lit("12"))).first()
    assert tuple(row) == (None, None, 12)


def test_summaries_keep_departures_after_today(spark, tmp_path, root):
    tomorrow = dt.datetime.now() + dt.timedelta(days=2)
    stored = spark.read.parquet(f"{root}/delays.parquet").limit(1)
    stored.withColumn("pt", F.lit(tomorrow).cast("timestamp_ntz")).write.parquet(str(tmp_path / "delays.parquet"))
    for job in (report.detail_table, report.delay_histogram, report.delay_by_hour, report.delay_density, report.delay_heatmap,
                report.delay_by_train_type, report.delay_by_journey_class):
        assert job(spark, str(tmp_path)).count() > 0, job.__name__
    assert report.delay_report(spark, str(tmp_path)).count() == 0

"""Line validation: accepted and rejected lines, both error modes, and the rejects law."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.operators.ingest import (
    access_log_events,
    access_log_rejects,
    behavior_events,
    behavior_rejects,
)
from tests.rows import lines_df

# Behaviour and access-log lines below are made up for the test.
ACCEPTED_BEHAVIOR = [
    "1,101,1,pv,1704067200,extra",
    "+1,-101,1,pv,1704067200",
    "1,101,1,,1704067200",
    "1,101,1,pv,1704067200,,",
    "1,101,-2147483648,PV ,1867276901000",
]
REJECTED_BEHAVIOR = [
    "1,101,1,pv",
    "1,101,1,pv,",
    "1, 101,1,pv,1704067200",
    "1,101,2147483648,pv,1704067200",
    "1,101,1,pv,1704067200.5",
    '"1",101,1,pv,1704067200',
    "user_id,item_id,category_id,behavior,timestamp",
    "",
    "1;101;1;pv;1704067200",
    "1,101,1,pv,NULL",
    "1,101,1,pv,99999999999999999999",
    "1,101,1,pv,9223372036855",
    "9223372036854775808,1,1,pv,1704067200",
    "1,101,1,pv,1704067200\n",
    "１,101,1,pv,1704067200",
]


def test_behavior_lines_accepted_and_rejected(spark):
    lines = lines_df(spark, ACCEPTED_BEHAVIOR + REJECTED_BEHAVIOR)
    events = (
        behavior_events(lines, on_error="drop")
        .withColumn("ts", F.unix_seconds("ts"))
        .orderBy("line_no")
        .collect()
    )
    assert [r.line_no for r in events] == list(range(1, len(ACCEPTED_BEHAVIOR) + 1))
    assert events[4].ts == 1867276901000
    assert events[1].user_id == 1 and events[1].item_id == -101
    assert events[2].behavior == ""
    assert events[4].behavior == "PV " and events[4].category_id == -2147483648
    rejects = behavior_rejects(lines).orderBy("line_no").collect()
    assert [r.value for r in rejects] == REJECTED_BEHAVIOR
    assert all(r.reason for r in rejects)


def test_behavior_event_time_is_utc_epoch_seconds(spark):
    row = behavior_events(lines_df(spark, ["1,2,3,pv,1704067200"]), "drop").select(
        F.unix_seconds("ts").alias("s")
    ).first()
    assert row.s == 1704067200


def test_behavior_fail_mode_stops_on_first_invalid_line(spark):
    lines = lines_df(spark, ["1,101,1,pv,1704067200", "1,101,1,pv"])
    with pytest.raises(PySparkException):
        behavior_events(lines).collect()


def test_fail_mode_checks_fields_no_later_step_reads(spark):
    # The bad category is never selected and the row is filtered away, yet the job fails.
    lines = lines_df(spark, ["1,101,2147483648,buy,1704067200"])
    events = behavior_events(lines).where(F.col("behavior") == "pv").select("item_id")
    with pytest.raises(PySparkException):
        events.collect()


def test_every_line_is_either_an_event_or_a_reject(spark, odd):
    from clickrank.sources.tables import behavior_lines

    lines = behavior_lines(spark, odd)
    total = lines.count()
    assert behavior_events(lines, "drop").count() + behavior_rejects(lines).count() == total
    keys = ["source_file", "line_no"]
    overlap = behavior_events(lines, "drop").select(keys).intersect(behavior_rejects(lines).select(keys))
    assert overlap.count() == 0


ACCEPTED_LOG = [
    "192.0.2.5 - - 1/1/2024:0:4:50 +0000 GET /docs",
    "10.0.0.1 u7 - 29/02/2024:23:59:59 -0500 POST /a?b=c#d HTTP/1.1 200 10",
    "10.0.0.1 - - 01/01/2024:00:00:03 +0000 GET  HTTP/1.1  ",
    "10.0.0.1  - 01/01/2024:00:00:03 +0000 GET /x",
]
REJECTED_LOG = [
    "10.0.0.1 - - [01/Jan/2024:00:00:03 +0000 GET /x",
    "10.0.0.1 - - 32/01/2024:00:00:03 +0000 GET /x",
    "10.0.0.1 - - 01/13/2024:00:00:03 +0000 GET /x",
    "10.0.0.1 - - 01/01/2024:00:00:03x +0000 GET /x",
    "10.0.0.1 - - 29/02/2023:00:00:03 +0000 GET /x",
    "10.0.0.1 - - 01/01/2024:24:00:00 +0000 GET /x",
    "10.0.0.1 - - 01/01/2024:00:00:60 +0000 GET /x",
    "10.0.0.1 - - 01/01/2024:00:00:03 +0000 GET",
    "10.0.0.1 - - 01/01/2024:00:00:03 +0000 GET  ",
    "   ",
    "10.0.0.1 - - 01/01/24:00:00:03 +0000 GET /x",
    "",
]


def test_access_log_lines_accepted_and_rejected(spark):
    lines = lines_df(spark, ACCEPTED_LOG + REJECTED_LOG)
    requests = access_log_events(lines, "drop").orderBy("line_no").collect()
    assert [r.line_no for r in requests] == [1, 2, 3, 4]
    assert requests[1].url == "/a?b=c#d" and requests[1].user_id == "u7"
    assert requests[2].url == ""
    assert (requests[3].user_id, requests[3].method, requests[3].url) == ("", "GET", "/x")
    rejects = access_log_rejects(lines).orderBy("line_no").collect()
    assert [r.value for r in rejects] == REJECTED_LOG


def test_access_log_time_ignores_the_zone(spark):
    lines = lines_df(spark, ["10.0.0.1 - - 01/01/2024:00:05:30 +0800 GET /docs"])
    row = access_log_events(lines).select(F.unix_seconds("ts").alias("s")).first()
    assert row.s == 1704067200 + 330


def test_access_log_fail_mode_stops_on_an_impossible_date(spark):
    lines = lines_df(spark, [ACCEPTED_LOG[0], "10.0.0.1 - - 31/04/2024:00:00:03 +0000 GET /x"])
    with pytest.raises(PySparkException):
        access_log_events(lines).collect()
    assert access_log_events(lines, "drop").count() == 1


def test_topic_fail_mode_stops_on_a_missing_value(spark):
    from clickrank.operators.ingest import behavior_topic_events
    from clickrank.sources.tables import TOPIC_RECORD_SCHEMA

    records = spark.createDataFrame(
        [(None, b"1,101,1,pv,1704067200", "t", 0, 0, None, 0), (None, None, "t", 0, 1, None, 0)],
        TOPIC_RECORD_SCHEMA,
    )
    with pytest.raises(PySparkException):
        behavior_topic_events(records).collect()
    assert behavior_topic_events(records, "drop").count() == 1

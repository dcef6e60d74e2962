"""Topic records: decoding, validation and message shape."""

from __future__ import annotations


from clickrank.operators.ingest import behavior_topic_events, behavior_topic_rejects
from clickrank.sources.tables import LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from clickrank.sources.topics import line_messages, topic_source_options


def records(spark, values):
    rows = [(None, v, "behavior-events", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_missing_non_utf8_and_invalid_values_are_rejected(spark):
    # Message values made up for the test: a line, a missing value, bytes that are not
    # UTF-8, a line in UTF-16, a JSON object instead of a line, and a line again.
    values = [
        b"1,101,1,pv,1704067200",
        None,
        b"\xff\xfe1,101,1,pv,1704067200",
        "1,101,1,pv,1704067200".encode("utf-16-le"),
        b'{"user_id":1,"item_id":101,"behavior":"pv"}',
        b"1,101,1,pv,1704067200",
    ]
    df = records(spark, values)
    events = behavior_topic_events(df, "drop").collect()
    assert [r.offset for r in events] == [0, 5]
    rejects = {r.offset: r for r in behavior_topic_rejects(df).collect()}
    assert sorted(rejects) == [1, 2, 3, 4]
    assert rejects[1].value is None and rejects[1].reason == "value is missing"
    assert rejects[2].reason == "value is not UTF-8"
    assert bytes(rejects[3].value) == values[3]


def test_line_messages_are_keyless_utf8_bytes(spark):
    lines = spark.createDataFrame([("1,2,3,pv,4", "f", 1), ("ｐｖ junk", "f", 2)], LINE_SCHEMA)
    rows = line_messages(lines).collect()
    assert all(r.key is None for r in rows)
    assert sorted(bytes(r.value) for r in rows) == sorted([b"1,2,3,pv,4", "ｐｖ junk".encode()])


def test_topic_source_options():
    opts = topic_source_options("broker:9092", "behavior-events", "earliest", maxOffsetsPerTrigger="1000")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "behavior-events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }

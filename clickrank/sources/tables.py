"""Line tables: one row per line of a file, with where it came from.

Raw inputs are kept as ``value`` (the line, without its line end),
``source_file`` and ``line_no`` (1-based within the file).  Topic records
carry the columns a topic source delivers.  Both are read with an explicit
schema; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

# The columns a topic source delivers for every record.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BEHAVIOR_LINES = "behavior_lines"
BEHAVIOR_MESSAGES = "behavior_messages"
ACCESS_LOG_LINES = "access_log_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table (value, source_file, line_no)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Topic records kept as a table, with the columns a topic source delivers."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, BEHAVIOR_LINES))


def access_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, ACCESS_LOG_LINES))


def behavior_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_records(spark, table_path(data_dir, BEHAVIOR_MESSAGES))

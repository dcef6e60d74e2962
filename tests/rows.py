"""Small line tables built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.sources.tables import LINE_SCHEMA

# 2024-01-01 00:00:00 UTC in epoch seconds.
DAY0 = 1704067200

# Behaviour lines covering a filtered row, a wrong-case row, a duplicate, a window
# boundary, a tie at the cut-off and a window with fewer than five items (made up for the test).
F1_LINES = [
    "1,101,1,pv,1704067200",
    "2,101,1,pv,1704067260",
    "3,102,1,pv,1704067320",
    "3,102,1,buy,1704067330",
    "4,103,2,pv,1704067380",
    "5,104,2,pv,1704067440",
    "6,105,3,pv,1704067450",
    "7,106,3,pv,1704067499",
    "1,106,3,pv,1704067500",
    "1,106,3,pv,1704067500",
    "8,107,3,PV,1704067560",
]

# Access-log lines: a POST, a wrong-case method, an unpadded time, a zone that
# does not match the time and trailing fields (made up for the test).
F2_LINES = [
    "192.0.2.1 - - 01/01/2024:00:00:10 +0000 GET /home",
    "192.0.2.2 u2 - 01/01/2024:00:01:00 +0000 GET /home",
    "192.0.2.3 - - 01/01/2024:00:00:30 +0000 GET /docs?page=2",
    "192.0.2.1 - - 01/01/2024:00:02:00 +0000 POST /home",
    "192.0.2.4 - - 01/01/2024:00:05:30 +0800 GET /docs",
    "192.0.2.5 - - 1/1/2024:0:4:50 +0000 GET /docs HTTP/1.1 200",
    "192.0.2.6 - - 01/01/2024:00:03:00 +0000 get /home",
]


def lines_df(spark: SparkSession, values: list[str], source_file: str = "test/file-000.csv") -> DataFrame:
    """A line table with one row per value, numbered from 1."""
    rows = [(v, source_file, i + 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def minute(m: float) -> int:
    """Epoch milliseconds of 2024-01-01 00:00 plus ``m`` minutes."""
    return int((DAY0 + m * 60) * 1000)

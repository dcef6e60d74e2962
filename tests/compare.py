"""Run a plain-SQL statement in DuckDB over the same tables and compare it with a DataFrame."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    described = con.execute(f"DESCRIBE ({sql})").fetchall()
    select = ", ".join(
        f'epoch_us("{name}") AS "{name}"' if kind.startswith("TIMESTAMP") else f'"{name}"'
        for name, kind, *_ in described
    )
    cur = con.execute(f"SELECT {select} FROM ({sql})")
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of ``df`` with timestamps as epoch microseconds (years past 9999 included)."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.columns, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows, columns in order."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_names == d_names, (s_names, d_names)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)}, sql {len(d_rows)}; "
            f"only in spark {only_s}; only in sql {only_d}"
        )
    return len(s_rows)

"""Reading corpus tables and their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.sinks import store
from clickrank.sources.tables import table_path

__all__ = ["free_name", "read_table", "store", "text_of"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_of(df: DataFrame, column: str):
    """The text column by exact name, null as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))

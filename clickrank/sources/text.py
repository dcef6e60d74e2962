"""Raw text files as line tables (value, source_file, line_no), line numbers included.

Spark splits large text files into blocks read by different tasks, and the
text source has no row index.  Line numbers are rebuilt exactly, without
reading any file in one task:

1. Each line gets ``monotonically_increasing_id()``.  A block is read by one
   task, in order, so the ids of one block's lines are consecutive.
2. Per (file, block start): the number of lines and the first id.  This table
   has one row per block, far smaller than the data.
3. A running sum over each file's blocks, ordered by block start, gives the
   lines before every block; a line's number is those plus its place in its
   block.

The per-block table is joined back on (file, block).  Its size is known only at
run time, so the join is left to adaptive execution, which broadcasts it when
it is small and shuffles otherwise.  The input is scanned twice; cache or
persist the result if it is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines of the text files at ``path`` with their file and 1-based line number."""
    raw = (
        spark.read.options(**options)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    blocks = raw.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "source_file", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    return raw.join(offsets, ["source_file", "_block"]).select(
        "value", "source_file", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no")
    )

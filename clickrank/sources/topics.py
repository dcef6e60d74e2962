"""Topic source and sink options, and the shape of published messages.

Reading and writing go through Spark's Kafka connector
(``spark-sql-kafka``), which must be on the classpath of the cluster.  Offsets
are tracked in the streaming checkpoint, not in a consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_source_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options of a topic subscription; extra options pass through unchanged."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options.update(extra)
    return options


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """The records of ``topic`` as a stream, with the columns a topic source delivers."""
    reader = spark.readStream.format("kafka")
    for k, v in topic_source_options(bootstrap_servers, topic, starting_offsets, **extra).items():
        reader = reader.option(k, v)
    return reader.load()


def read_retained_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
    ending_offsets: str = "latest", **extra: str,
) -> DataFrame:
    """The records that ``topic`` holds now, as a table with the same columns, for batch jobs."""
    options = topic_source_options(bootstrap_servers, topic, starting_offsets, endingOffsets=ending_offsets, **extra)
    return spark.read.format("kafka").options(**options).load()


def line_messages(lines: DataFrame) -> DataFrame:
    """One keyless message per line: (key null, value = the line's UTF-8 bytes)."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write every message to ``topic`` from all tasks in parallel.

    Order across tasks is not kept, so consumers should tolerate the disorder
    through their watermark delay.
    """
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

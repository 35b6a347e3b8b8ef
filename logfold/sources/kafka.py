"""Reading and writing logs as Kafka topics.

Spark's Kafka source yields the same envelope columns as the file logs
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
and ``headers`` when asked), so every operator and job accepts its
DataFrames unchanged. These helpers only set the options; the Kafka
connector package must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a streaming log, from its beginning by default.

    A new job reads all history; a restarted job continues from the
    offsets saved in its checkpoint, whatever ``starting_offsets`` says.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A topic's whole retained content as a batch log."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .option("includeHeaders", "true")
        .load()
    )


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes a batch of ``key``/``value`` (and optional ``headers``) records.

    Kafka's sink is at-least-once; the published values are absolute
    (counts, balances), so a reader keeping the newest value per key still
    converges after a retry.
    """
    cols = [c for c in ("key", "value", "headers") if c in records.columns]
    (
        records.select(*cols).write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

"""The log envelope, and reading and writing logs as Parquet folders.

A log is a table of records with the columns a log consumer sees: ``key``
and ``value`` as bytes, ``topic``, ``partition``, ``offset`` and
``timestamp``, and optionally ``headers``. ``(topic, partition, offset)``
identifies a record and ``offset`` orders the records of one partition.
These are also the columns of Spark's Kafka source, so a file log and a
topic are interchangeable inputs to every operator here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logfold.functions import decode_utf8
from logfold.functions.txn import txn_fields, txn_json

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

HEADERS = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

ENVELOPE_WITH_HEADERS = StructType(ENVELOPE.fields + [StructField("headers", HEADERS)])

PENDING_TXNS = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("account", StringType()),
        StructField("amount", IntegerType()),
        StructField("created_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("memo", StringType()),
    ]
)

TOPIC_CONFIGS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partitions", IntegerType()),
        StructField("replication_factor", IntegerType()),
        StructField("cleanup_policy", StringType()),
        StructField("key_format", StringType()),
        StructField("value_format", StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a Parquet table with a given schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def stream_log_table(spark: SparkSession, path: str, headers: bool = False, files_per_batch: int = 1000) -> DataFrame:
    """A log folder that producers append to, as a stream of bounded micro-batches."""
    reader = spark.readStream.schema(ENVELOPE_WITH_HEADERS if headers else ENVELOPE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_log_table(spark: SparkSession, path: str, headers: bool = False) -> DataFrame:
    """Reads a log folder or file with the envelope schema."""
    return read_table(spark, path, ENVELOPE_WITH_HEADERS if headers else ENVELOPE)


def read_log(log: DataFrame) -> DataFrame:
    """A log as a table of string keys and values.

    Keys and values are decoded as UTF-8 with invalid sequences replaced by
    U+FFFD; nothing is trimmed; null stays null.
    """
    return log.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
    )


def read_json_log(log: DataFrame) -> DataFrame:
    """A log of JSON transactions as a typed table.

    Adds ``account`` (the key as text), ``name``, ``amount``, ``time``,
    ``time_ms``, ``valid`` (key and value present and the value usable)
    and ``reason`` (why a present value is unusable).

    The payload is parsed once per record. The parse is produced by a
    one-element generator, which later filters on the parsed fields cannot
    be pushed below; otherwise the optimizer would inline the parse into
    every filter and projection that uses a field, parsing each payload
    several times.
    """
    staged = log.select("*", F.explode(F.array(txn_json(F.col("value")))).alias("_json"))
    p = txn_fields(F.col("_json"), F.col("value"))
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    return staged.select(
        *[F.col(c) for c in log.columns],
        decode_utf8(F.col("key")).alias("account"),
        p["name"].alias("name"),
        p["name_is_text"].alias("name_is_text"),
        p["amount"].alias("amount"),
        p["time"].alias("time"),
        p["time_ms"].alias("time_ms"),
        (present & p["reason"].isNull()).alias("valid"),
        F.when(F.col("value").isNotNull(), p["reason"]).alias("reason"),
    )


def assign_log_positions(df: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Gives rows of a derived table the envelope's position columns.

    ``partition`` is a hash of the key modulo ``partitions`` (so a key
    stays in one partition) and ``offset`` a 64-bit id that rises within
    each writing task, unique across the write. ``timestamp`` is the time
    of publishing. Rows must already carry ``key`` and ``value`` as bytes.
    """
    part: Column = F.when(
        F.col("key").isNull(), F.lit(0)
    ).otherwise(F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))).cast("int")
    return df.withColumns(
        {
            "topic": F.lit(topic),
            "partition": part,
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
        }
    )


def write_log(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes records to a log folder in Parquet."""
    df.write.mode(mode).parquet(path)

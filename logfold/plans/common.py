"""Shared plumbing for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.session import prepare_session, run_folder
from logfold.sources import PENDING_TXNS, TOPIC_CONFIGS, read_log_table, read_table, stream_log_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def start(spark: SparkSession, job: str) -> str:
    """Prepares the session and returns a new output folder for ``job``."""
    prepare_session(spark)
    return run_folder(spark, job)


def text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "text_lines"))


def choice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "colour_choices"))


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, "bank_transactions"), headers=True)


def stream_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern of one name, since Spark follows a single file only through a pattern."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_table(spark, stream_path(data_dir, "text_lines"))


def choice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_table(spark, stream_path(data_dir, "colour_choices"))


def txn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_table(spark, stream_path(data_dir, "bank_transactions"), headers=True)


def pending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "pending_txns"), PENDING_TXNS)


def topic_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "topic_configs"), TOPIC_CONFIGS)


def topic_setting(configs: DataFrame, topic: str, column: str):
    """One setting of one topic from the (small, bounded) topic config table."""
    rows = configs.filter(F.col("topic") == topic).select(column).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"topic {topic!r} must appear once in the topic configuration")
    return rows[0][0]

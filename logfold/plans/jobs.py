"""Starting the three jobs together, each with its own checkpoint and outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.operators.records import BadRecordError, before_bad, first_bad
from logfold.plans import bank_balance, favourite_colour, word_count
from logfold.plans.common import (
    choice_log,
    choice_stream,
    start,
    text_log,
    text_stream,
    topic_configs,
    topic_setting,
    txn_log,
    txn_stream,
)
from logfold.sources import read_log_table

logger = logging.getLogger(__name__)

Job = Callable[[DataFrame, str], dict[str, str]]


def run_or_stop(job: Job, rejects: Callable[[DataFrame], DataFrame], log: DataFrame, out: str) -> dict[str, str]:
    """Runs ``job`` over ``log`` in stop mode: a bad record stops it instead of being set aside.

    ``rejects`` gives the records of the log, which has one topic, that the
    job cannot process. The tables hold what comes before the first of them
    in each partition. Then ``BadRecordError`` tells where and why the job
    stopped; ``out/stops`` lists this for every partition held up.
    """
    first_bad(rejects(log)).write.parquet(f"{out}/stops")
    stops = log.sparkSession.read.parquet(f"{out}/stops")
    paths = job(before_bad(log, stops), out)
    stop = stops.orderBy("partition").first()
    if stop:
        raise BadRecordError(f"partition {stop.partition}, offset {stop.stop_offset}: {stop.reason}")
    return paths


def held_up(log: DataFrame, stops: DataFrame) -> DataFrame:
    """Per partition of ``log``: where it stopped and why, the records that passed and those that wait."""
    waits = F.coalesce(F.col("offset") >= F.col("stop_offset"), F.lit(False))
    records = log.select("topic", "partition", "offset").join(stops, "partition", "left")
    return records.groupBy("topic", "partition", "stop_offset", "reason").agg(
        F.count_if(~waits).alias("passed"), F.count_if(waits).alias("waiting")
    )


def stop_on_bad_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the three jobs in stop mode and reports where each log partition is held up."""
    out = start(spark, "stop_on_bad_record")
    jobs = {
        "word_count": (word_count.word_count_job, word_count.line_rejects, text_log),
        "favourite_colour": (favourite_colour.favourite_colour_job, favourite_colour.choice_rejects, choice_log),
        "bank_balance": (
            bank_balance.bank_balance_job, lambda log: bank_balance.txn_rejects(bank_balance.typed_txns(log)), txn_log,
        ),
    }
    reports = []
    for name, (job, rejects, read) in jobs.items():
        log = read(spark, data_dir)
        try:
            run_or_stop(job, rejects, log, f"{out}/{name}")
        except BadRecordError as stopped:
            logger.warning("%s stopped at %s", name, stopped)
        reports.append(held_up(log, spark.read.parquet(f"{out}/{name}/stops")))
    return reduce(DataFrame.unionByName, reports)


def run_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs word count, favourite colour and bank balance as streams.

    Each job has its own checkpoint and outputs under one run folder.
    Returns one row per output table: job, table, path and the number of
    rows it holds.
    """
    out = start(spark, "run_jobs")
    wc = word_count.stream_word_counts(text_stream(spark, data_dir), f"{out}/word_count")
    fc = favourite_colour.stream_colour_counts(choice_stream(spark, data_dir), f"{out}/favourite_colour")
    bb = bank_balance.stream_balances(txn_stream(spark, data_dir), f"{out}/bank_balance")
    tables = [
        ("word_count", "counts", word_count.final_counts(spark, wc["counts"]), wc["counts"]),
        ("word_count", "rejects", spark.read.parquet(wc["rejects"]), wc["rejects"]),
        ("favourite_colour", "counts", favourite_colour.final_counts(spark, fc["counts"]), fc["counts"]),
        ("favourite_colour", "rejects", spark.read.parquet(fc["rejects"]), fc["rejects"]),
        ("bank_balance", "balances", bank_balance.final_balances(spark, bb["balances"]), bb["balances"]),
        ("bank_balance", "rejects", spark.read.parquet(bb["rejects"]), bb["rejects"]),
    ]
    summaries = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(job).alias("job"), F.lit(table).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for job, table, df, path in tables
    ]
    return reduce(DataFrame.unionByName, summaries)


def publish_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the three jobs as streams that publish every table update to a log of its own.

    Readers of these logs follow the tables while the jobs run. Returns the
    newest record per log and key: (topic, key, value).
    """
    out = start(spark, "publish_live_results")
    configs = topic_configs(spark, data_dir)

    def to_log(encode: Callable[[DataFrame, str, int], DataFrame], topic: str) -> Callable[[DataFrame], DataFrame]:
        partitions = int(topic_setting(configs, topic, "partitions"))
        return lambda rows: encode(rows, topic, partitions)

    wc = word_count.stream_word_counts(
        text_stream(spark, data_dir), f"{out}/word_count", as_log=to_log(word_count.counts_as_log, "word-tally")
    )
    fc = favourite_colour.stream_colour_counts(
        choice_stream(spark, data_dir),
        f"{out}/favourite_colour",
        users_as_log=to_log(favourite_colour.users_as_log, "user-colour"),
        counts_as_log=to_log(favourite_colour.counts_as_log, "colour-tally"),
    )
    bb = bank_balance.stream_balances(
        txn_stream(spark, data_dir), f"{out}/bank_balance", as_log=to_log(bank_balance.balances_as_log, "balances")
    )
    logs = [read_log_table(spark, path) for path in (wc["log"], fc["users-log"], fc["counts-log"], bb["log"])]
    return reduce(DataFrame.unionByName, logs).groupBy("topic", "key").agg(F.max_by("value", "offset").alias("value"))


# Per log partition, its first bad record and the records before and from it.
STOP_ON_BAD_RECORD_SQL = " UNION ALL ".join(
    f"""
SELECT l.topic, l."partition", s.stop_offset, s.reason,
       count(*) FILTER (WHERE s.stop_offset IS NULL OR l."offset" < s.stop_offset) AS passed,
       count(*) FILTER (WHERE l."offset" >= s.stop_offset) AS waiting
FROM {table} l LEFT JOIN (
  SELECT "partition", min("offset") AS stop_offset, arg_min(reason, "offset") AS reason
  FROM ({bad}) WHERE reason IS NOT NULL GROUP BY "partition") s USING ("partition")
GROUP BY ALL
"""
    for table, bad in (
        ("text_lines", word_count.TEXT_LINE_REJECTS_SQL),
        ("colour_choices", favourite_colour.CHOICES_SQL),
        ("bank_transactions", bank_balance.TRANSACTION_REJECTS_SQL),
    )
)

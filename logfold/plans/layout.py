"""Checks that logs match their topic configuration.

Per-key order relies on every key staying in one partition, and a
partition number must lie below the topic's partition count. The check
counts the records of each partition before it joins the topic table, and
reduces keys with a partial aggregate to their lowest and highest partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.plans.common import choice_log, start, text_log, topic_configs, txn_log


def layout_findings(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Rows (topic, problem, key, records) for one log; none when sound."""
    counts = log.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    bad = (
        counts.join(configs.select("topic", "partitions"), "topic")
        .filter((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")))
        .groupBy("topic")
        .agg(F.sum("n").alias("records"))
        .select("topic", F.lit("bad_partition").alias("problem"), F.lit(None).cast("binary").alias("key"), "records")
    )
    split = (
        log.filter(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.min("partition").alias("lo"), F.max("partition").alias("hi"), F.count(F.lit(1)).alias("records"))
        .filter(F.col("lo") != F.col("hi"))
        .select("topic", F.lit("key_split").alias("problem"), "key", "records")
    )
    return bad.unionByName(split)


def partition_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout findings for the text, choice and transaction logs."""
    start(spark, "partition_layout_check")
    configs = topic_configs(spark, data_dir)
    logs = [text_log(spark, data_dir), choice_log(spark, data_dir), txn_log(spark, data_dir).drop("headers")]
    return reduce(DataFrame.unionByName, [layout_findings(log, configs) for log in logs])


# Keys found in more than one partition, and out-of-range partitions.
PARTITION_LAYOUT_SQL = """
WITH logs AS (
  SELECT topic, "partition", key FROM text_lines
  UNION ALL SELECT topic, "partition", key FROM colour_choices
  UNION ALL SELECT topic, "partition", key FROM bank_transactions)
SELECT topic, 'bad_partition' AS problem, CAST(NULL AS BLOB) AS key, count(*) AS records
FROM logs JOIN topic_configs USING (topic)
WHERE "partition" < 0 OR "partition" >= partitions
GROUP BY topic
UNION ALL
SELECT topic, 'key_split', key, count(*)
FROM logs WHERE key IS NOT NULL
GROUP BY topic, key HAVING min("partition") <> max("partition")
"""

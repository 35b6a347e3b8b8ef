"""Record-at-a-time operators: filter, map, flat-map, re-key, reject.

Each is a plain ``DataFrame -> DataFrame`` function that works the same on
a batch and on a streaming DataFrame, and composes with ``df.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(df: DataFrame, condition: Column) -> DataFrame:
    """Keeps the records for which ``condition`` is true (null counts as false)."""
    return df.filter(F.coalesce(condition, F.lit(False)))


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Replaces the value column by ``value``; key and position are kept."""
    return df.withColumn(name, value)


def flat_map_values(
    df: DataFrame, values: Column, name: str = "value", pos: str = "pos"
) -> DataFrame:
    """One record becomes one row per element of the array ``values``.

    Elements keep their array order in ``pos`` (0-based), which extends the
    record's own order columns. A null or empty array gives no rows.
    """
    others = [F.col(c) for c in df.columns if c not in (name, pos)]
    return df.select(*others, F.posexplode(values).alias(pos, name))


def select_key(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replaces the record key by ``key``."""
    return df.withColumn(name, key)


def split_rejects(df: DataFrame, reason: Column, on_bad: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Splits records into ``(good, rejects)`` by a ``reason`` column.

    ``reason`` is null for good records. With ``on_bad="fail"`` a bad
    record stops the job with its reason instead, like an uncaught error
    in a stream thread; the rejects frame is then empty.
    """
    tagged = df.withColumn("reason", reason)
    if on_bad == "fail":
        checked = tagged.withColumn(
            "reason",
            F.when(F.col("reason").isNull(), F.col("reason")).otherwise(
                F.raise_error(F.concat(F.lit("bad record: "), F.col("reason")))
            ),
        )
        return checked.filter(F.col("reason").isNull()).drop("reason"), tagged.limit(0)
    if on_bad != "quarantine":
        raise ValueError("on_bad must be 'quarantine' or 'fail'")
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


class BadRecordError(RuntimeError):
    """A job in stop mode has reached a record that it cannot process."""


def first_bad(bad: DataFrame) -> DataFrame:
    """Per partition of one log's ``bad`` records: ``stop_offset`` and ``reason`` of the one with the lowest offset."""
    first = bad.groupBy("partition").agg(F.min(F.struct("offset", "reason")).alias("first"))
    return first.select("partition", F.col("first.offset").alias("stop_offset"), "first.reason")


def before_bad(log: DataFrame, stops: DataFrame) -> DataFrame:
    """The records of ``log`` that no record of ``stops`` (see ``first_bad``) holds up."""
    marked = log.join(stops.select("partition", "stop_offset"), "partition", "left")
    return marked.filter("stop_offset IS NULL OR offset < stop_offset").select(*log.columns)

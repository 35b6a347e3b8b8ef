"""Keyed table operators: grouping, counting, folding, upserts, compaction.

All aggregates here are decomposable, so Spark computes a partial result
per task before the shuffle: a key that holds a large share of the log
costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_key(df: DataFrame, key: str = "key", value: str = "value") -> GroupedData:
    """Groups records by key, skipping null keys and null values."""
    return df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key)


def count_by_key(df: DataFrame, key: str = "key", value: str = "value", name: str = "n") -> DataFrame:
    """All-time number of records per key; null keys and values skipped."""
    return group_by_key(df, key, value).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(
    df: DataFrame,
    key: str,
    amount: Column,
    time_ms: Column,
    names: tuple[str, str, str] = ("n", "balance", "time_ms"),
) -> DataFrame:
    """Seeded fold of count, sum and latest time per key.

    The fold starts at count 0, sum 0 and time 0 (1970-01-01), adds one
    and the amount per record (64-bit) and keeps the greatest time. Null
    amounts add 0 and null times are ignored. Record order does not
    matter, so late records count and never move the time back.
    """
    n, balance, latest = names
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(n),
        F.coalesce(F.sum(F.coalesce(amount.cast("bigint"), F.lit(0))), F.lit(0)).cast("bigint").alias(balance),
        F.greatest(F.max(time_ms), F.lit(0)).cast("bigint").alias(latest),
    )


def latest_by_key(
    log: DataFrame,
    key: str = "key",
    order: tuple[str, ...] = ("partition", "offset"),
    keep_deletes: bool = False,
) -> DataFrame:
    """Reads a keyed log as an upsert table: the newest record per key.

    Null keys are left out. A null value is a delete marker: the key has no
    row unless ``keep_deletes`` (then the marker itself is the newest
    record, as a compacted log keeps it). Deletes are applied after the
    newest record is chosen, so an older value never reappears.
    """
    cols = log.columns
    newest = (
        log.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select("_r.*")
    )
    return newest if keep_deletes else newest.filter(F.col("value").isNotNull())


def compact_log(log: DataFrame, key: str = "key", order: tuple[str, ...] = ("partition", "offset"), drop_deletes: bool = False) -> DataFrame:
    """Compacts a log to each key's newest record, every column unchanged.

    The result is still a log: offsets and, unless ``drop_deletes``, delete
    markers are kept, so compacting twice changes nothing.
    """
    return latest_by_key(log, key, order, keep_deletes=not drop_deletes)


def dedupe_deliveries(
    log: DataFrame,
    delivery_id: str = "delivery_id",
    order: tuple[str, ...] = ("offset", "partition"),
) -> DataFrame:
    """Drops resent copies of a record, identified by a delivery id.

    Records sharing a delivery id are one send and only the first by
    ``order`` is kept; records without an id are all kept, even with equal
    payloads. The choice is an aggregate with a partial step, so a send
    retried very many times is reduced inside each task before the shuffle.
    """
    cols = log.columns
    with_id = log.filter(F.col(delivery_id).isNotNull())
    without_id = log.filter(F.col(delivery_id).isNull())
    first = (
        with_id.groupBy(delivery_id)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select("_r.*")
    )
    return first.unionByName(without_id)

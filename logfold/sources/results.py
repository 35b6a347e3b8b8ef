"""Scanning published logs back into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions import be8_to_long, decode_utf8


def latest_records(log: DataFrame, key: str = "key", order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The newest record per key of a log, by ``order``; null keys left out.

    An aggregate with a map-side partial step, so a hot key costs one
    small partial row per task rather than a sort of all its records.
    """
    cols = [c for c in log.columns]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return (
        log.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest.alias("_r"))
        .select("_r.*")
    )


def read_count_log(log: DataFrame, value_format: str = "long") -> DataFrame:
    """A published count log back to ``(word, n)``: newest record per key.

    ``value_format`` is the topic's declared value encoding: ``long`` for
    8-byte big-endian integers, ``string`` for decimal text.
    """
    newest = latest_records(log)
    if value_format == "long":
        n = be8_to_long(F.col("value"))
    elif value_format == "string":
        n = decode_utf8(F.col("value")).cast("bigint")
    else:
        raise ValueError(f"unsupported value format for counts: {value_format}")
    return newest.select(decode_utf8(F.col("key")).alias("word"), n.alias("n"))


BALANCE_JSON = "count BIGINT, balance BIGINT, time STRING"


def read_json_balance_log(log: DataFrame) -> DataFrame:
    """A published balance log back to ``(account, n, balance, time_ms)``."""
    newest = latest_records(log)
    parsed = F.from_json(decode_utf8(F.col("value")), BALANCE_JSON)
    return newest.select(
        decode_utf8(F.col("key")).alias("account"),
        parsed["count"].alias("n"),
        parsed["balance"].alias("balance"),
        F.unix_millis(parsed["time"].try_cast("timestamp")).alias("time_ms"),
    )

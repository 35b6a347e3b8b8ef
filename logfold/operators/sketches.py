"""Bounded-memory summaries of token streams."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """One row: an HyperLogLog++ estimate of the distinct values of ``column``.

    ``rsd`` is the relative standard deviation; partial sketches are merged
    across tasks, so memory stays fixed however large the input.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """Per group, an HyperLogLog++ estimate of the distinct values of ``column``."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def _summaries(counters: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for pdf in batches:
            vc = pdf[column].value_counts(dropna=True)
            total += int(vc.sum())
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _prune(counts, counters)
        if counts is None:
            return
        counts = _prune(counts, counters)
        out = pd.DataFrame({"item": counts.index.astype(object), "c": counts.values.astype("int64"), "t": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "c": [0], "t": [total]})], ignore_index=True)

    return summarise


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    # Misra-Gries reduction: subtract the (k+1)-th largest counter from all
    # and keep the positive ones. Every count drops by at most that amount.
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(
    df: DataFrame,
    column: str,
    support: float = 0.001,
    error: float = 0.0001,
    name: str = "n_est",
) -> DataFrame:
    """Items occurring in at least ``support`` of all rows, with estimated counts.

    Each task keeps a Misra-Gries summary of ``ceil(1/error)`` counters, so
    an estimate is at most ``error * T`` below the true count (``T`` rows).
    The summaries are merged by adding counters per item (a shuffle of
    bounded size), and items whose estimate reaches ``support - error`` of
    ``T`` are reported: every item at or above ``support`` is, none below
    ``support - error`` is.
    """
    counters = int(-(-1 // error))
    summary = df.select(column).mapInPandas(
        _summaries(counters, column), f"item {df.schema[column].dataType.simpleString()}, c bigint, t bigint"
    )
    merged = summary.groupBy("item").agg(F.sum("c").alias("c"), F.sum("t").alias("t"))
    total = merged.filter(F.col("item").isNull()).select(F.sum("t")).scalar()
    return merged.filter(
        F.col("item").isNotNull() & (F.col("c") >= F.lit(support - error) * total)
    ).select(F.col("item").alias(column), F.col("c").alias(name))

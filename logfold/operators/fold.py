"""User folds over each key's records in record order.

Some per-key results depend on record order in a way that built-in
aggregates cannot express (for example the lowest running balance an
account reached). A fold without a merge function would have to see all
records of a key in one task; a key may hold a large share of the log, so
folds here come in two parts:

- ``fold_runs`` folds consecutive runs of records (one bucket of the
  order, holding many keys) into a partial state per key, vectorised over
  the run with pandas;
- ``combine`` combines the partial states of one key, in order, into one
  partial state, and ``finish`` turns a partial state into the result.

The same parts run a fold over a stream: each key's combined state is kept
between micro-batches and stands before the runs of the next one.

Runs are grouped by bucket (an offset range of one partition), so each
pandas call sees a bounded slice of the log; states are few per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Offsets per run: at most so many records in one pandas call.
RUN_WIDTH = 1 << 16


@dataclass(frozen=True)
class KeyedFold:
    """A fold split into a per-run part, an ordered combine and a finish.

    ``fold_runs(pdf, key)`` gets records of many keys sorted by key and
    order and returns one row per key: the key and ``partial_schema``
    columns. ``combine(pdf, key)`` gets partial states sorted by key and
    run order and returns one combined partial state per key.
    ``finish(pdf, key)`` turns partial states into one row per key: the key
    and ``result_schema`` columns.
    """

    partial_schema: str
    result_schema: str
    fold_runs: Callable[[pd.DataFrame, str], pd.DataFrame]
    combine: Callable[[pd.DataFrame, str], pd.DataFrame]
    finish: Callable[[pd.DataFrame, str], pd.DataFrame]


RUN = ("_run_part", "_run_block")
"""Columns that give the order of a key's partial states."""


def partial_states(
    df: DataFrame, key: str, order: list[str], fold: KeyedFold, bucket_width: int = RUN_WIDTH
) -> DataFrame:
    """Folds every bucket of the log on its own: per key and bucket a partial state, with the ``RUN`` columns."""
    part_type = df.schema[order[0]].dataType.simpleString()
    runs = df.withColumns({RUN[0]: F.col(order[0]), RUN[1]: F.expr(f"`{order[1]}` div {int(bucket_width)}")})
    ddl = f"`{key}` {df.schema[key].dataType.simpleString()}, {RUN[0]} {part_type}, {RUN[1]} bigint, {fold.partial_schema}"
    names = [f.name for f in StructType.fromDDL(ddl).fields]

    def fold_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([key, *order], kind="stable")
        out = fold.fold_runs(pdf, key)
        for name in RUN:
            out[name] = pdf[name].iloc[0]
        return out[names]

    return runs.groupBy(*RUN).applyInPandas(fold_run, ddl)


def combine_states(partial: DataFrame, key: str, fold: KeyedFold) -> DataFrame:
    """Combines the partial states of each key, in the order of ``RUN``, into one."""
    ddl = f"`{key}` {partial.schema[key].dataType.simpleString()}, {fold.partial_schema}"
    names = [f.name for f in StructType.fromDDL(ddl).fields]

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # one combined state: that of the last key seen
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf[names]
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            states = fold.combine(pdf, key)
            last = states[key] == pdf[key].iloc[-1]
            carry = states.loc[last, names]
            if not last.all():
                yield states.loc[~last, names]
        if carry is not None:
            yield carry

    return partial.repartition(key).sortWithinPartitions(key, *RUN).mapInPandas(merge_sorted, ddl)


def finish_states(states: DataFrame, key: str, fold: KeyedFold) -> DataFrame:
    """The results of combined states."""
    ddl = f"`{key}` {states.schema[key].dataType.simpleString()}, {fold.result_schema}"
    names = [f.name for f in StructType.fromDDL(ddl).fields]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                yield fold.finish(pdf, key)[names]

    return states.mapInPandas(finish, ddl)


def fold_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    fold: KeyedFold,
    bucket_width: int = RUN_WIDTH,
) -> DataFrame:
    """Applies ``fold`` to each key's records in ``order``.

    The first two ``order`` columns are taken as ``(partition, offset)``
    for bucketing, as in ``running_aggregate``.
    """
    return finish_states(combine_states(partial_states(df, key, order, fold, bucket_width), key, fold), key, fold)


def _lowest_runs(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    amounts = pdf["amount"].astype("int64")
    running = amounts.groupby(pdf[key], sort=False).cumsum()
    g = pd.DataFrame({key: pdf[key], "amount": amounts, "running": running}).groupby(key, sort=False)
    return pd.DataFrame({"total": g["amount"].sum(), "low": g["running"].min()}).reset_index()


def _lowest_combine(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    # The running balance entering a run is the sum of the runs before it.
    totals = pdf["total"].astype("int64")
    before = totals.groupby(pdf[key], sort=False).cumsum() - totals
    cand = before + pdf["low"].astype("int64")
    g = pd.DataFrame({key: pdf[key], "cand": cand, "total": totals}).groupby(key, sort=False)
    return pd.DataFrame({"total": g["total"].sum(), "low": g["cand"].min()}).reset_index()


def _lowest_finish(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    return pd.DataFrame({
        key: pdf[key].values,
        "lowest_balance": pdf["low"].astype("int64").clip(upper=0).values,
        "final_balance": pdf["total"].astype("int64").values,
    })


LOWEST_BALANCE = KeyedFold(
    partial_schema="total bigint, low bigint",
    result_schema="lowest_balance bigint, final_balance bigint",
    fold_runs=_lowest_runs,
    combine=_lowest_combine,
    finish=_lowest_finish,
)
"""Lowest running balance (never above 0) and final balance per key,
from an ``amount`` column, the balance starting at 0."""

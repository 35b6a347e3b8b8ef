"""Running (prefix) aggregates per key in record order, without hot tasks.

A changelog needs, for every record, the aggregate of its key up to that
record. A window partitioned by key would put all records of a key on one
task, and a key may hold a large share of the log. Instead the order is cut
into buckets (a range of offsets within a partition):

1. records get their running aggregate within their ``(key, bucket)``,
   and the bucket's total, with one shuffle by ``(key, bucket)``;
2. the bucket totals (one row per ``(key, bucket)``) are prefix-summed
   per key. A common key of a very long log has many of them, so they are
   cut into wider buckets and go through the same steps;
3. records are joined to their bucket's prefix on ``(key, bucket)`` and
   the two are combined.

The records are shuffled once. Steps 2 and 3 only move the small bucket
table, since the records are already partitioned by ``(key, bucket)``.
No task holds more of one key than one bucket's records or ``FAN_OUT``
bucket totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per bucket: at most so many records of one key in a task. Logs have gaps, and narrow buckets
#: would hold so few records of most keys that their totals were as many as the records.
DEFAULT_BUCKET_WIDTH = 1 << 20
#: Buckets of one level in a bucket of the next, and levels of buckets: enough for 2**44 offsets a partition.
FAN_OUT = 1 << 12
LEVELS = 2


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` over ``column``.

    kinds: ``count`` (column ignored), ``sum``, ``max``, ``min``, and
    ``previous`` (the column's value on the key's previous record).
    ``inclusive`` says whether the current record is part of it
    (``previous`` is always exclusive).
    """

    kind: str
    column: str | None = None
    inclusive: bool = True


def _within(r: Running) -> Column:
    if r.kind == "count":
        return F.count(F.lit(1))
    if r.kind == "sum":
        return F.sum(r.column)
    if r.kind == "max":
        return F.max(r.column)
    if r.kind == "min":
        return F.min(r.column)
    raise ValueError(f"unknown running aggregate {r.kind}")


def _combine(r: Running, before: Column, within: Column) -> Column:
    if r.kind in ("count", "sum"):
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if r.kind == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, Running],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    levels: int = LEVELS,
) -> DataFrame:
    """Adds, per record, running aggregates of its key in ``order``.

    ``order`` must be unique within a key. Records are cut into buckets by
    ``(order[0], order[1] div bucket_width)``, i.e. ``(partition, offset
    range)`` for logs, and these into buckets of ``FAN_OUT`` in further
    ``levels``. Keys must be non-null.
    """
    bucket = [*map(F.col, order[:2][:-1]), F.expr(f"`{order[:2][-1]}` div {int(bucket_width)}")]
    bcols = [f"_bucket{levels}_{i}" for i in range(len(bucket))]
    # Non-null bucket columns keep the optimizer from adding null checks to
    # one side of the join below only, which would stop the two sides from
    # sharing the shuffle of the records.
    data = df.withColumns({name: F.coalesce(expr, F.lit(-1)) for name, expr in zip(bcols, bucket)})
    part = keys + bcols

    ordered = Window.partitionBy(*part).orderBy(*order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto_before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    detail_cols = []
    for n, r in aggs.items():
        if r.kind == "previous":
            detail_cols.append(F.lag(r.column).over(ordered).alias(f"_w_{n}"))
            detail_cols.append((F.row_number().over(ordered) == F.lit(1)).alias(f"_first_{n}"))
            detail_cols.append(F.last(r.column).over(whole).alias(f"_t_{n}"))
        else:
            detail_cols.append(_within(r).over(upto if r.inclusive else upto_before).alias(f"_w_{n}"))
            detail_cols.append(_within(r).over(whole).alias(f"_t_{n}"))
    detail = data.select("*", *detail_cols)

    # Bucket totals come from the windowed records themselves: they are
    # already partitioned by (key, bucket), so this needs no shuffle and the
    # log is read once.
    totals = detail.groupBy(*part).agg(*[F.first(f"_t_{n}").alias(f"_t_{n}") for n in aggs])
    prefixes = {f"_p_{n}": Running("sum" if r.kind == "count" else r.kind, f"_t_{n}", inclusive=False) for n, r in aggs.items()}
    if levels > 1:
        prefix = running_aggregate(totals, keys, bcols, prefixes, FAN_OUT, levels - 1).select(*part, *prefixes)
    else:
        earlier = Window.partitionBy(*keys).orderBy(*bcols)
        before = earlier.rowsBetween(Window.unboundedPreceding, -1)
        sums = {n: F.lag(r.column).over(earlier) if r.kind == "previous" else _within(r).over(before) for n, r in prefixes.items()}
        prefix = totals.select(*part, *[c.alias(n) for n, c in sums.items()])

    # Merged, since there can be nearly as many buckets as records, more than
    # the driver could hold for a broadcast. The records are in place for it.
    joined = detail.join(prefix.hint("merge"), on=part, how="inner")
    out = {}
    for n, r in aggs.items():
        if r.kind == "previous":
            out[n] = F.when(F.col(f"_first_{n}"), F.col(f"_p_{n}")).otherwise(F.col(f"_w_{n}"))
        else:
            out[n] = _combine(r, F.col(f"_p_{n}"), F.col(f"_w_{n}"))
    result = joined.withColumns(out)
    return result.select(*df.columns, *[n for n in aggs if n not in df.columns])

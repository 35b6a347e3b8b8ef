"""Running aggregates over several levels of buckets against a plain loop."""

import random

import pytest

from logfold.operators import scan
from logfold.operators.scan import Running, running_aggregate


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_levels_of_narrow_buckets_change_nothing(spark, monkeypatch, levels):
    monkeypatch.setattr(scan, "FAN_OUT", 3)
    rng = random.Random(levels)
    rows = [(i % 2, i * 5, "busy" if i % 7 else f"k{i % 3}", rng.choice([None, -4, 2, 9]), rng.choice("abc")) for i in range(300)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key string, x bigint, group string")
    aggs = {
        "n": Running("count"), "sum": Running("sum", "x"), "max": Running("max", "x"),
        "before": Running("min", "x", inclusive=False), "previous": Running("previous", "group"),
    }
    got = running_aggregate(df, ["key"], ["partition", "offset"], aggs, bucket_width=10, levels=levels)
    expected, seen = [], {}
    for part, offset, key, x, group in sorted(rows, key=lambda r: r[:2]):
        earlier = seen.setdefault(key, [])
        numbers = [e[0] for e in earlier if e[0] is not None]
        now = numbers + [x] * (x is not None)
        expected.append((part, offset, len(earlier) + 1, sum(now), max(now, default=None), min(numbers, default=None), earlier[-1][1] if earlier else None))
        earlier.append((x, group))
    assert [tuple(r) for r in got.orderBy("partition", "offset").select("partition", "offset", *aggs).collect()] == expected


def test_bucket_totals_are_merged_with_the_records(spark, capsys):
    """Even those of few records: their size on disk says little about how many there are."""
    log = spark.range(100).selectExpr("0 AS partition", "id AS offset", "id % 3 AS key")
    running_aggregate(log, ["key"], ["partition", "offset"], {"n": Running("count")}).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Keyed tables kept by streams: buckets, merging, crashes and open readers."""

import os
import random

import pytest
from pyspark.sql import functions as F

from logfold.session import run_folder
from logfold.streaming.tables import SEED, KeyedTable

SCHEMA = "word string, n bigint"


def rows_of(df):
    return dict(tuple(r) for r in df.collect())


def files_under(path):
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")]


def test_many_batches_leave_few_files_and_an_open_reader_sees_one_version(spark):
    path, rng, expected, after = run_folder(spark, "test_table_merges"), random.Random(5), {}, {}
    table = KeyedTable(path, "word", buckets=2, fan_in=4, kept=3)
    schema = spark.createDataFrame([], SCHEMA).schema
    most, reader = 0, None
    for batch in range(60):
        rows = {f"w{rng.randrange(30)}": batch for _ in range(2)}
        table(spark.createDataFrame(list(rows.items()), SCHEMA).coalesce(1), batch)
        expected |= rows
        after[batch] = dict(expected)
        most = max(most, len(files_under(path)))
        if batch % 20 == 14:  # the next batch merges runs of two levels
            reader = table.read(spark, schema)
        if batch % 20 == 16:
            assert rows_of(reader) == after[batch - 2]
    assert rows_of(KeyedTable(path, "word").read(spark, schema)) == expected
    assert rows_of(table.read(spark, schema, upto=58)) == after[58]
    # At most 3 runs on each of 4 levels and what the last 3 versions still hold, in 2 buckets each.
    assert most <= 50


def test_one_key_reads_and_writes_one_bucket(spark):
    path = run_folder(spark, "test_table_buckets")
    table = KeyedTable(path, "word", buckets=16)
    schema = spark.createDataFrame([], SCHEMA).schema
    table(spark.range(500).select(F.concat(F.lit("w"), "id").alias("word"), F.col("id").alias("n")), 0)
    before = set(files_under(path))
    one = spark.createDataFrame([("w7", 70)], SCHEMA)
    stored = table.read(spark, schema, keys=one)
    assert rows_of(stored) == {"w7": 7}
    (read,) = {os.path.dirname(f) for f in stored.inputFiles() if "_run=" in f}
    table(one, 1)
    (written,) = set(files_under(path)) - before
    assert os.path.basename(read) == os.path.basename(os.path.dirname(written))
    assert table.read(spark, schema).filter("word = 'w7'").first().n == 70
    assert table.read(spark, schema).count() == 500
    assert table.read(spark, schema, keys=spark.createDataFrame([("none", 1)], SCHEMA)).count() == 0


def test_a_crash_during_a_merge_loses_nothing(spark, monkeypatch):
    path = run_folder(spark, "test_table_crash")
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedTable(path, "word", fan_in=3)
    assert table.read(spark, schema).count() == 0
    table(spark.createDataFrame([("old", 1), ("a", 0)], SCHEMA), SEED)
    for batch in range(1):
        table(spark.createDataFrame([("a", batch + 1)], SCHEMA), batch)
    write = KeyedTable._write

    def dies_after_merging(self, rows, level, taken):
        run = write(self, rows, level, taken)
        if level:
            raise OSError("made up for the test")
        return run

    monkeypatch.setattr(KeyedTable, "_write", dies_after_merging)
    update = spark.createDataFrame([("a", 2), ("b", 1)], SCHEMA)
    with pytest.raises(OSError):
        table(update, 1)
    assert rows_of(table.read(spark, schema)) == {"old": 1, "a": 1}
    monkeypatch.undo()
    for _ in range(2):  # the batch runs again, and once more as if it had not been committed
        KeyedTable(path, "word", fan_in=3)(update, 1)
        assert rows_of(table.read(spark, schema)) == {"old": 1, "a": 2, "b": 1}
    assert rows_of(table.read(spark, schema, upto=0)) == {"old": 1, "a": 1}

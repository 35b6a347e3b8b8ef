"""Word count: golden sequences, laws, and agreement with a record-by-record count."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.logs import T0, make_log
from logfold.plans import word_count as wc
from logfold.session import run_folder
from logfold.streaming import LogReplay, run_to_end
from logfold.streaming.changelog import RunningChangelog


def changelog_rows(spark, lines):
    log = make_log(spark, [(i, None, v) for i, v in enumerate(lines)])
    rows = wc.word_changelog(wc.word_tokens(log)).orderBy("partition", "offset", "pos").collect()
    return [(r.word, r.n) for r in rows]


def test_each_token_gets_its_count_so_far(spark):
    assert changelog_rows(spark, ["tea, milk; TEA", "", "no milk"]) == [
        ("tea", 1), ("milk", 1), ("tea", 2), ("", 1), ("no", 1), ("milk", 2),
    ]


def test_changelog_spans_buckets(spark):
    # A narrow bucket forces every record into its own offset range.
    log = make_log(spark, [(i * 7, None, "a b a") for i in range(40)])
    toks = wc.word_tokens(log)
    from logfold.operators.scan import Running, running_aggregate

    rows = running_aggregate(toks, ["word"], wc.ORDER, {"n": Running("count")}, bucket_width=3).collect()
    per_word = {}
    for r in sorted(rows, key=lambda r: (r.offset, r.pos)):
        per_word.setdefault(r.word, []).append(r.n)
    assert per_word == {"a": list(range(1, 81)), "b": list(range(1, 41))}


def test_null_values_are_rejected(spark):
    log = make_log(spark, [(0, None, None), (1, b"k", None), (2, None, "x")])
    rej = wc.line_rejects(log).collect()
    assert sorted((r.offset, r.reason) for r in rej) == [(0, "null_value"), (1, "null_value")]
    assert {r.word: r.n for r in wc.count_words(wc.word_tokens(log)).collect()} == {"x": 1}


def test_counts_after_a_restart_or_a_restore_equal_one_run(spark, odd_dir, odd_lines):
    expected = brute.word_counts(odd_lines)
    for query in (wc.word_count_resume, wc.word_count_restore, wc.word_count_state):
        assert {r.word: r.n for r in query(spark, odd_dir).collect()} == expected


@pytest.fixture(scope="module")
def odd_lines(odd_dir):
    return pq.read_table(f"{odd_dir}/text_lines.parquet").to_pylist()


def test_word_count_matches_brute_force(spark, odd_dir, odd_lines):
    got = {r.word: r.n for r in wc.word_count(spark, odd_dir).collect()}
    assert got == brute.word_counts(odd_lines)


def test_changelog_laws(spark, odd_dir, odd_lines):
    rows = wc.word_count_changelog(spark, odd_dir).collect()
    final = brute.word_counts(odd_lines)
    seen = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset, r.pos)):
        seen.setdefault(r.word, []).append(r.n)
    assert {w: sorted(ns) for w, ns in seen.items()} == {w: list(range(1, n + 1)) for w, n in final.items()}
    by_part = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset, r.pos)):
        by_part.setdefault((r.word, r.partition), []).append(r.n)
    assert all(ns == sorted(ns) for ns in by_part.values())


def test_flat_map_counts_equal_word_count(spark, odd_dir, odd_lines):
    toks = wc.flat_map_text_values(spark, odd_dir)
    got = {r.word: r["count"] for r in toks.groupBy("word").count().collect()}
    assert got == brute.word_counts(odd_lines)


def test_map_values_is_idempotent_lower_case(spark, odd_dir, odd_lines):
    rows = wc.map_text_values(spark, odd_dir).collect()
    assert len(rows) == len(odd_lines)
    assert all(r.value is None or r.value == r.value.lower() for r in rows)


def test_stream_equals_batch_for_any_cuts(spark, odd_dir, odd_lines):
    expected = brute.word_counts(odd_lines)
    for table in (wc.word_count_stream(spark, odd_dir), wc.word_count_resume(spark, odd_dir, chunks=4)):
        assert {r.word: r.n for r in table.collect()} == expected


def test_streaming_changelog_gives_one_to_n(spark):
    log = make_log(spark, [(0, None, "one Two"), (1, None, "two two"), (2, None, "one")])
    out = run_folder(spark, "test_stream_changelog")
    changelog = RunningChangelog(f"{out}/cl", f"{out}/totals", "word", wc.ORDER, {"n": "sum"})
    with_n = lambda records: wc.word_tokens(records).withColumn("n", F.lit(1))
    for arrived in LogReplay(log, f"{out}/landing", 3).arrivals():
        assert run_to_end(with_n(arrived).writeStream.foreachBatch(changelog), f"{out}/ck").exception() is None
    changelog(with_n(log.filter("offset = 2")), 2)  # the last batch again, as after a crash
    rows = spark.read.parquet(changelog.changes.path).orderBy("offset", "pos").collect()
    assert [(r.word, r.n) for r in rows] == [("one", 1), ("two", 1), ("two", 2), ("two", 3), ("one", 2)]


def test_heavy_hitters_bounds(spark, odd_dir, odd_lines):
    exact = brute.word_counts(odd_lines)
    total = sum(exact.values())
    got = {r.word: r.n_est for r in wc.heavy_hitter_words(spark, odd_dir).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * total


def test_approx_distinct_within_five_percent(spark, odd_dir, odd_lines):
    (row,) = wc.approx_distinct_words(spark, odd_dir).collect()
    exact = len(brute.word_counts(odd_lines))
    assert abs(row.distinct_words - exact) <= 0.05 * exact


def test_published_counts_round_trip(spark, data_root):
    sf = f"{data_root}/sf0.001"
    counts = {r.word: r.n for r in wc.word_count(spark, sf).collect()}
    log = {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big", signed=True)
           for r in wc.write_word_counts(spark, sf).collect()}
    assert log == counts
    assert {r.word: r.n for r in wc.read_word_count_results(spark, sf).collect()} == counts


def test_hourly_counts_split_at_the_hour(spark):
    # Timestamps are T0 plus the offset in seconds; T0 is on the hour.
    log = make_log(spark, [(0, None, "a b"), (1, None, "A"), (3599, None, "b"), (3600, None, "b c"), (7300, None, None)])
    rows = wc.windowed_word_counts(log).collect()
    hour = dt.timedelta(hours=1)
    assert sorted((r.window_start, r.window_end, r.word, r.n) for r in rows) == [
        (T0, T0 + hour, "a", 2), (T0, T0 + hour, "b", 2), (T0 + hour, T0 + 2 * hour, "b", 1),
        (T0 + hour, T0 + 2 * hour, "c", 1),
    ]


def test_hourly_counts_match_brute_force(spark, odd_dir, odd_lines):
    expected = {}
    for r in odd_lines:
        if r["value"] is None:
            continue
        hour = int(r["timestamp"].timestamp()) // 3600 * 3600
        for w in brute.tokens(brute.decode(r["value"])):
            expected[(hour, w)] = expected.get((hour, w), 0) + 1
    df = wc.word_count_by_window(spark, odd_dir)
    rows = df.select(F.col("window_start").cast("long").alias("s"), F.col("window_end").cast("long").alias("e"), "word", "n")
    got = {}
    for r in rows.collect():
        assert r.e - r.s == 3600
        got[(r.s, r.word)] = r.n
    assert got == expected
    assert sum(got.values()) == sum(brute.word_counts(odd_lines).values())

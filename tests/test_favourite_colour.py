"""Favourite colour: retractions, zero rows, rejects, and agreement with a replay of the log."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.logs import make_log
from logfold.operators.regroup import count_table_groups, regroup_table
from logfold.plans import favourite_colour as fc
from logfold.session import run_folder
from logfold.streaming import LogReplay

# Choice records with the update each one causes (offset, value).
C1 = [
    (0, "Ann,Blue"), (1, "bob,green"), (2, "ANN,red"), (3, "no comma"), (4, "cy,red,extra"),
    (5, "bob,green"), (6, "dee, Red"), (7, ",red"), (8, "eve,,x"), (9, "fay,"), (10, ","),
]


@pytest.fixture(scope="module")
def c1_log(spark):
    return make_log(spark, [(o, None, v) for o, v in C1])


def test_changelog_with_retractions(spark, c1_log):
    rows = fc.colour_changelog(fc.colour_deltas(fc.valid_choices(c1_log))).orderBy("offset", "step").collect()
    assert [(r.offset, r.colour, r.n) for r in rows] == [
        (0, "blue", 1), (1, "green", 1), (2, "blue", 0), (2, "red", 1), (4, "red", 2),
        (5, "green", 0), (5, "green", 1), (6, " red", 1), (7, "red", 3), (8, "", 1),
    ]


def test_final_table_keeps_zero_rows(spark, c1_log):
    pairs = fc.user_colour_pairs(fc.valid_choices(c1_log))
    got = {r.colour: r.n for r in fc.colour_counts(pairs, fc.user_table(pairs)).collect()}
    assert got == {"blue": 0, "green": 1, "red": 3, " red": 1, "": 1}


def test_rejects(spark, c1_log):
    rows = fc.choice_rejects(c1_log).collect()
    assert sorted((r.offset, r.reason) for r in rows) == [(9, "missing_field"), (10, "missing_field")]
    nulls = make_log(spark, [(0, None, None)])
    assert [r.reason for r in fc.choice_rejects(nulls).collect()] == ["null_value"]


def test_regroup_with_deletes_and_null_keys(spark):
    # The user table fed directly: a null colour deletes, a null user is skipped.
    updates = spark.createDataFrame(
        [("a", "red", 0, 0), ("b", "red", 0, 1), ("a", None, 0, 2), (None, "blue", 0, 3)],
        "user string, colour string, partition int, offset bigint",
    )
    deltas = regroup_table(updates, "user", "colour")
    rows = fc.colour_changelog(deltas).orderBy("offset", "step").collect()
    assert [(r.colour, r.n) for r in rows] == [("red", 1), ("red", 2), ("red", 1)]
    assert {r.colour: r.n for r in count_table_groups(deltas, "colour").collect()} == {"red": 1}


def test_regroup_spans_buckets(spark):
    # One user changing colour on every record, across many offset buckets.
    colours = ["red", "blue", "green"]
    updates = spark.createDataFrame(
        [("u", colours[i % 3], 0, i * 5) for i in range(60)], "user string, colour string, partition int, offset bigint"
    )
    rows = regroup_table(updates, "user", "colour", bucket_width=7).orderBy("offset", "step").collect()
    expected = []
    for i in range(60):
        if i:
            expected.append((i * 5, 0, colours[(i - 1) % 3], -1))
        expected.append((i * 5, 1, colours[i % 3], 1))
    assert [(r.offset, r.step, r.colour, r.delta) for r in rows] == expected


@pytest.fixture(scope="module")
def odd_job(odd_dir):
    return brute.colour_job(pq.read_table(f"{odd_dir}/colour_choices.parquet").to_pylist())


def test_final_table_matches_replay(spark, odd_dir, odd_job):
    counts, users, _, _ = odd_job
    assert {r.colour: r.n for r in fc.favourite_colour(spark, odd_dir).collect()} == counts
    assert {r.user: r.colour for r in fc.favourite_colour_user_table(spark, odd_dir).collect()} == users


def test_changelog_matches_replay(spark, odd_dir, odd_job):
    _, _, changelog, deltas = odd_job
    rows = fc.favourite_colour_changelog(spark, odd_dir).collect()
    assert sorted((r.offset, r.step, r.colour, r.n) for r in rows) == sorted(changelog)
    rows = fc.regroup_colour_table(spark, odd_dir).collect()
    assert sorted((r.offset, r.step, r.colour, r.delta) for r in rows) == sorted(deltas)


def test_laws(spark, odd_dir, odd_job):
    counts, users, _, _ = odd_job
    got = {r.colour: r.n for r in fc.favourite_colour(spark, odd_dir).collect()}
    assert min(got.values()) >= 0
    assert sum(got.values()) == len(users)


def test_stream_and_resume_equal_batch(spark, odd_dir, odd_job):
    counts = odd_job[0]
    assert {r.colour: r.n for r in fc.favourite_colour_stream(spark, odd_dir).collect()} == counts
    assert {r.colour: r.n for r in fc.favourite_colour_resume(spark, odd_dir, chunks=3).collect()} == counts


def test_streaming_changelog_equals_batch(spark, odd_dir, odd_job):
    _, _, changelog, deltas = odd_job
    rows = fc.favourite_colour_changelog_stream(spark, odd_dir, chunks=3).collect()
    assert sorted((r.offset, r.step, r.colour, r.n) for r in rows) == sorted(changelog)
    rows = fc.regroup_table_stream(spark, odd_dir, chunks=2).collect()
    assert sorted((r.offset, r.step, r.colour, r.delta) for r in rows) == sorted(deltas)


def test_compacted_user_log_equals_user_table(spark, odd_dir, odd_job):
    users = odd_job[1]
    rows = fc.compact_user_colour_log(spark, odd_dir).collect()
    assert {bytes(r.key).decode(): bytes(r.value).decode() for r in rows} == users


def test_published_counts(spark, odd_dir, odd_job):
    rows = fc.favourite_colour_published(spark, odd_dir).collect()
    got = {bytes(r.key).decode(): int.from_bytes(bytes(r.value), "big", signed=True) for r in rows}
    assert got == odd_job[0]


def test_approx_users_per_colour(spark, odd_dir):
    recs = pq.read_table(f"{odd_dir}/colour_choices.parquet").to_pylist()
    exact = {}
    for r in recs:
        p = brute.parse_choice(r["value"])
        if p[0] == "valid":
            exact.setdefault(p[2], set()).add(p[1])
    got = {r.colour: r.users for r in fc.approx_users_per_colour(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(u)) <= 0.05 * len(u) for c, u in exact.items())


def test_filter_keeps_values_with_a_comma(spark, c1_log):
    kept = c1_log.filter(F.col("value").isNotNull())
    from logfold.operators.records import filter_records
    from logfold.functions import decode_utf8

    rows = filter_records(kept, decode_utf8(F.col("value")).contains(",")).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]


def test_churn_counts_moves_not_repeats(spark, c1_log):
    rows = fc.colour_churn(fc.valid_choices(c1_log)).collect()
    assert {r.colour: (r.joined, r.left, r.kept, r.n) for r in rows} == {
        "blue": (1, 1, 0, 0), "green": (1, 0, 1, 1), "red": (3, 0, 0, 3), " red": (1, 0, 0, 1), "": (1, 0, 0, 1),
    }


def test_churn_matches_replay(spark, odd_dir, odd_job):
    records = pq.read_table(f"{odd_dir}/colour_choices.parquet").to_pylist()
    current, expected = {}, {}
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        parsed = brute.parse_choice(r["value"])
        if parsed[0] != "valid":
            continue
        _, user, colour = parsed
        prev = current.get(user)
        current[user] = colour
        joined, left, kept = expected.get(colour, (0, 0, 0))
        if prev == colour:
            expected[colour] = (joined, left, kept + 1)
            continue
        expected[colour] = (joined + 1, left, kept)
        if prev is not None:
            j, lft, k = expected[prev]
            expected[prev] = (j, lft + 1, k)
    got = {r.colour: (r.joined, r.left, r.kept) for r in fc.colour_churn_table(spark, odd_dir).collect()}
    assert got == expected
    counts = {r.colour: r.n for r in fc.colour_churn_table(spark, odd_dir).collect()}
    assert counts == odd_job[0]


def test_stream_keeps_a_colour_left_within_one_batch(spark):
    # One arrival: ann picks red and moves to blue, bob picks red, bob moves to green later.
    log = make_log(spark, [(0, None, "ann,red"), (1, None, "ann,blue"), (2, None, "bob,red"), (3, None, "bob,green")])
    out = run_folder(spark, "test_colour_stream_net")
    for arrived in LogReplay(log, f"{out}/landing", 1).arrivals():
        paths = fc.stream_colour_counts(arrived, out)
    got = {r.colour: r.n for r in fc.final_counts(spark, paths["counts"]).collect()}
    assert got == {"red": 0, "blue": 1, "green": 1}

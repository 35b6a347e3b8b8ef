"""Streams that publish their tables' updates, and take records in any arrival order."""

from functools import partial

from pyspark.sql import functions as F

from logfold.plans import bank_balance as bb
from logfold.plans import favourite_colour as fc
from logfold.plans import word_count as wc
from logfold.plans.jobs import publish_live_results
from logfold.session import run_folder
from logfold.sources import read_log_table, stream_log_table
from logfold.streaming import LogReplay
from tests.logs import make_log


def test_newest_published_records_are_the_final_tables(spark, odd_dir):
    tables = [
        wc.counts_as_log(wc.word_count(spark, odd_dir), "word-tally", 1),
        fc.users_as_log(fc.favourite_colour_user_table(spark, odd_dir), "user-colour", 1),
        fc.counts_as_log(fc.favourite_colour(spark, odd_dir), "colour-tally", 1),
        bb.balances_as_log(bb.bank_balance(spark, odd_dir), "balances", 1),
    ]
    expected = [tuple(map(str, r)) for t in tables for r in t.select("topic", "key", "value").collect()]
    assert sorted(tuple(map(str, r)) for r in publish_live_results(spark, odd_dir).collect()) == sorted(expected)


def test_each_batch_publishes_and_a_repeated_batch_adds_no_record(spark):
    # Amounts made up for the test; the second batch runs twice.
    log = make_log(spark, [(i, "acct", f'{{"amount":{a},"time":"2021-03-08T08:00:00Z"}}') for i, a in enumerate([4, 5, 6])], headers=True)
    out = run_folder(spark, "test_publish")
    for arrived in LogReplay(log, f"{out}/landing", 3).arrivals():
        paths = bb.stream_balances(arrived, out, crash_after_batch=1, as_log=partial(bb.balances_as_log, topic="balances", partitions=2))
    records = read_log_table(spark, paths["log"]).orderBy("offset").select(F.get_json_object(F.col("value").cast("string"), "$.balance"))
    assert [r[0] for r in records.collect()] == ["4", "9", "15"]


def test_an_older_choice_that_arrives_later_moves_nobody(spark):
    out = run_folder(spark, "test_late_choice")
    for rows in ([(5, None, "ann,red"), (6, None, "bob,red")], [(2, None, "ann,teal")], [(7, None, "bob,blue"), (8, None, "bob,red")], [(9, None, "ann,blue")]):
        make_log(spark, rows).write.mode("append").parquet(f"{out}/log")
        paths = fc.stream_colour_counts(stream_log_table(spark, f"{out}/log"), out)
    assert {r.colour: r.n for r in fc.final_counts(spark, paths["counts"]).collect()} == {"red": 1, "blue": 1, "teal": 0}

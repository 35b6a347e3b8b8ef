"""Log readers and writers, transaction publishing, layout checks and plan shape."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.logs import make_log
from logfold.plans import bank_balance as bb
from logfold.plans import favourite_colour as fc
from logfold.plans import layout
from logfold.plans import word_count as wc
from logfold.plans.common import topic_configs
from logfold.sources import read_log

TIME_TEXT = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z$")


def test_read_log_repairs_utf8(spark):
    # Made-up records; the 0xff bytes are deliberately invalid UTF-8.
    log = make_log(spark, [(0, b"k\xff", b"ab\xffcd"), (1, None, None), (2, "K", "  Mixed Case  ")])
    rows = read_log(log).orderBy("offset").collect()
    assert [(r.key, r.value) for r in rows] == [("k\ufffd", "ab\ufffdcd"), (None, None), ("K", "  Mixed Case  ")]


@pytest.fixture(scope="module")
def pending(odd_dir):
    return pq.read_table(f"{odd_dir}/pending_txns.parquet").to_pylist()


def test_layout_check_finds_split_keys(spark, data_root):
    configs = topic_configs(spark, f"{data_root}/sf0.001")
    log = make_log(spark, [(0, "a", "x", 0), (1, "a", "y", 1), (2, "b", "z", 0), (3, "c", "w", 9)], topic="text-lines")
    rows = {(r.problem, None if r.key is None else bytes(r.key), r.records) for r in
            layout.layout_findings(log, configs).collect()}
    assert rows == {("key_split", b"a", 2), ("bad_partition", None, 1)}


def test_user_log_reads_back_as_user_table(spark, odd_dir):
    from logfold.operators.keyed import latest_by_key

    written = fc.write_user_log(spark, odd_dir)
    users = {r.user: r.colour for r in fc.favourite_colour_user_table(spark, odd_dir).collect()}
    latest = latest_by_key(written.select("key", "value", "partition", "offset"))
    assert {bytes(r.key).decode(): bytes(r.value).decode() for r in latest.collect()} == users


def _python_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas") if n in plan]


def test_batch_jobs_stay_in_the_jvm(spark, data_root):
    sf = f"{data_root}/sf0.001"
    from logfold.plans.common import choice_log, text_log, txn_log

    plans = [
        wc.count_words(wc.word_tokens(text_log(spark, sf))),
        wc.word_changelog(wc.word_tokens(text_log(spark, sf))),
        fc.colour_changelog(fc.colour_deltas(fc.valid_choices(choice_log(spark, sf)))),
        fc.user_table(fc.user_colour_pairs(fc.valid_choices(choice_log(spark, sf)))),
        bb.balances(bb.valid_txns(bb.typed_txns(txn_log(spark, sf)))),
        bb.balance_changelog(bb.valid_txns(bb.typed_txns(txn_log(spark, sf)))),
    ]
    for df in plans:
        assert _python_nodes(df) == []


def test_scan_reads_only_needed_columns(spark, data_root):
    from logfold.plans.common import txn_log

    df = bb.balances(bb.valid_txns(bb.typed_txns(txn_log(spark, f"{data_root}/sf0.001"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema is not None
    assert "headers" not in schema.group(1) and "timestamp" not in schema.group(1)
    assert "IsNotNull(key)" in plan and "IsNotNull(value)" in plan


def test_text_rejects_cover_null_values(spark, odd_dir):
    recs = pq.read_table(f"{odd_dir}/text_lines.parquet").to_pylist()
    expected = sorted((r["partition"], r["offset"]) for r in recs if r["value"] is None)
    rows = wc.text_line_rejects(spark, odd_dir).collect()
    assert sorted((r.partition, r.offset) for r in rows) == expected
    assert {r.reason for r in rows} <= {"null_value"}


def test_read_json_log_marks_usable_records(spark, odd_dir):
    rows = bb.read_txn_log(spark, odd_dir).collect()
    usable = {(r.partition, r.offset) for r in rows if r.valid}
    cl = {(r.partition, r.offset) for r in bb.bank_balance_changelog(spark, odd_dir).collect()}
    assert usable == cl
    assert all(r.amount is not None and r.time is not None for r in rows if r.valid)


def test_filter_keeps_stored_bytes(spark, odd_dir):
    kept = fc.filter_choice_records(spark, odd_dir).filter(F.col("value").isNull())
    assert kept.count() == 0

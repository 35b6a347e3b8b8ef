"""Bank balance: the documented fold, exactly-once output, retries and late records."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.logs import make_log
from logfold.operators.fold import LOWEST_BALANCE, fold_by_key
from logfold.plans import bank_balance as bb
from logfold.session import run_folder
from logfold.streaming import KeyedTable, LogReplay

# Transactions made up for the tests (offset, key, value): a late one, a name that differs from the key,
# a null key, a null value, amounts of every kind, a sum beyond 32 bits and records that can't be used.
TXNS = [
    (0, "rent", '{"amount":120,"time":"2021-03-08T09:15:30.250Z"}'),
    (1, "rent", '{"amount":-45,"time":"2021-03-08T08:00:00Z"}'),
    (2, "rent", '{"name":"other","amount":-200,"time":"2021-03-09T00:00:00Z"}'),
    (3, None, '{"amount":8,"time":"2021-03-08T08:00:00Z"}'),
    (4, "rent", None),
    (5, "fuel", '{"amount":"31","time":"1968-07-01T12:00:00Z"}'),
    (6, "fuel", '{"amount":7.9,"time":"2021-03-08T10:00:00.123456Z"}'),
    (7, "fuel", '{"amount":true,"time":"2021-03-08T11:00:00Z"}'),
    (8, "fuel", '{"amount":null,"time":"2021-03-08T10:30:00Z"}'),
    (9, "fuel", '{"amount":"lots","time":"2021-03-08T10:30:00Z"}'),
    (10, "loan", '{"amount":2147483647,"time":"2021-03-08T11:00:00Z"}'),
    (11, "loan", '{"amount":2,"time":"2021-03-08T11:00:00Z"}'),
    (12, "gift", '{"time":"2021-03-08T11:00:00Z"}'),
    (13, "gift", '{"amount":4,"time":"8 March 2021"}'),
    (14, "gift", '{"amount":4,'),
]

UPDATES = [
    (0, "rent", '{"count":1,"balance":120,"time":"2021-03-08T09:15:30.250Z"}'),
    (1, "rent", '{"count":2,"balance":75,"time":"2021-03-08T09:15:30.250Z"}'),
    (2, "rent", '{"count":3,"balance":-125,"time":"2021-03-09T00:00:00Z"}'),
    (5, "fuel", '{"count":1,"balance":31,"time":"1970-01-01T00:00:00Z"}'),
    (6, "fuel", '{"count":2,"balance":38,"time":"2021-03-08T10:00:00.123Z"}'),
    (7, "fuel", '{"count":3,"balance":39,"time":"2021-03-08T11:00:00Z"}'),
    (8, "fuel", '{"count":4,"balance":39,"time":"2021-03-08T11:00:00Z"}'),
    (9, "fuel", '{"count":5,"balance":39,"time":"2021-03-08T11:00:00Z"}'),
    (10, "loan", '{"count":1,"balance":2147483647,"time":"2021-03-08T11:00:00Z"}'),
    (11, "loan", '{"count":2,"balance":2147483649,"time":"2021-03-08T11:00:00Z"}'),
]


@pytest.fixture(scope="module")
def txn_records(spark):
    return make_log(spark, [(o, k, v) for o, k, v in TXNS], headers=True)


def test_changelog_as_published_json(spark, txn_records):
    cl = bb.balance_changelog(bb.valid_txns(bb.typed_txns(txn_records))).orderBy("offset").collect()
    as_table = spark.createDataFrame([(r.account, r.n, r.balance, r.time_ms) for r in cl], bb.BALANCES)
    published = [(bytes(r.key).decode(), bytes(r.value).decode())
                 for r in bb.balances_as_log(as_table, "balances", 1).collect()]
    assert [r.offset for r in cl] == [o for o, _, _ in UPDATES]
    assert sorted(published) == sorted((k, v) for _, k, v in UPDATES)


def test_rejects_with_reasons(spark, txn_records):
    rows = bb.txn_rejects(bb.typed_txns(txn_records)).collect()
    assert sorted((r.offset, r.reason) for r in rows) == [(12, "no_amount"), (13, "bad_time"), (14, "not_json")]


def test_final_balances(spark, txn_records):
    got = {r.account: (r.n, r.balance, r.time_ms) for r in bb.balances(bb.valid_txns(bb.typed_txns(txn_records))).collect()}
    assert got == {
        "rent": (3, -125, 1615248000000),
        "fuel": (5, 39, 1615201200000),
        "loan": (2, 2147483649, 1615201200000),
    }


def test_exactly_once_after_a_crash(spark):
    # Three batches with amounts 10, 20, 30; the job fails once after
    # writing the second batch and before committing it.
    log = make_log(spark, [(i, "acct", f'{{"amount":{a},"time":"2021-03-08T08:00:0{i}Z"}}') for i, a in
                           enumerate([10, 20, 30])], headers=True)
    out = run_folder(spark, "test_exactly_once")
    for arrived in LogReplay(log, f"{out}/landing", 3).arrivals():
        paths = bb.stream_balances(arrived, out, crash_after_batch=1)
    table = KeyedTable(paths["balances"], "account")
    updates = [r for batch in range(3) for r in table.read(spark, bb.BALANCES, upto=batch).collect()]
    assert [r.balance for r in updates] == [10, 30, 60]
    assert [r.n for r in updates] == [1, 2, 3]


def test_retried_send_counts_once(spark):
    # Three equal payloads; the first two share a delivery id.
    def hdr(d):
        return [("delivery-id", d.encode())]

    payload = '{"amount":5,"time":"2021-03-08T08:00:00Z"}'
    log = make_log(spark, [(0, "a", payload, 0, hdr("1")), (1, "a", payload, 0, hdr("1")),
                           (2, "a", payload, 0, hdr("2")), (3, "a", payload, 0, None)], headers=True)
    deduped = bb.dedupe_deliveries(bb.with_delivery_ids(log))
    assert sorted(r.offset for r in deduped.collect()) == [0, 2, 3]
    (row,) = bb.balances(bb.valid_txns(bb.typed_txns(deduped))).collect()
    assert (row.n, row.balance) == (3, 15)


@pytest.fixture(scope="module")
def odd_records(odd_dir):
    return pq.read_table(f"{odd_dir}/bank_transactions.parquet").to_pylist()


def test_balances_match_replay(spark, odd_dir, odd_records):
    bal, changelog, rejects = brute.bank_job(odd_records)
    assert {r.account: (r.n, r.balance, r.time_ms) for r in bb.bank_balance(spark, odd_dir).collect()} == bal
    rows = bb.bank_balance_changelog(spark, odd_dir).collect()
    assert sorted((r.partition, r.offset, r.account, r.n, r.balance, r.time_ms) for r in rows) == sorted(changelog)
    rows = bb.transaction_rejects(spark, odd_dir).collect()
    assert sorted((r.partition, r.offset, r.reason) for r in rows) == sorted(rejects)


def test_lowest_balance_fold(spark, odd_dir, odd_records):
    _, changelog, _ = brute.bank_job(odd_records)
    expected = {}
    for _, _, acct, _, balance, _ in changelog:
        low, _ = expected.get(acct, (0, 0))
        expected[acct] = (min(low, balance), balance)
    got = {r.account: (r.lowest_balance, r.final_balance) for r in bb.lowest_balances(spark, odd_dir).collect()}
    assert got == expected


def test_lowest_balance_stream_equals_batch(spark, odd_dir):
    batch = {r.account: (r.lowest_balance, r.final_balance) for r in bb.lowest_balances(spark, odd_dir).collect()}
    stream = {r.account: (r.lowest_balance, r.final_balance)
              for r in bb.lowest_balances_stream(spark, odd_dir, chunks=3).collect()}
    assert stream == batch


def test_lowest_balance_across_runs(spark):
    rows = [("x", 0, i * 3, a) for i, a in enumerate([5, -10, 20, -30, 1, 2, -4])] + [("y", 1, 1, 7)]
    df = spark.createDataFrame(rows, "account string, partition int, offset bigint, amount bigint")
    got = {r.account: (r.lowest_balance, r.final_balance)
           for r in fold_by_key(df, "account", ["partition", "offset"], LOWEST_BALANCE, bucket_width=4).collect()}
    assert got == {"x": (-16, -16), "y": (0, 7)}


def test_fold_keeps_one_state_of_a_key_over_many_batches(spark):
    # One record per run and ten runs per Arrow batch: the key's state passes through 30 batches.
    df = spark.range(300).selectExpr("'busy' account", "0 partition", "id offset", "if(id % 3 = 0, -5, 2) amount")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        (row,) = fold_by_key(df, "account", ["partition", "offset"], LOWEST_BALANCE, bucket_width=1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (row.lowest_balance, row.final_balance) == (-104, -100)


def test_late_records(spark, odd_dir, odd_records):
    expected, latest = [], {}
    for r in sorted(odd_records, key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None or r["value"] is None:
            continue
        reason, _, ms, _ = brute.parse_txn(r["value"])
        if reason:
            continue
        acct = brute.decode(r["key"])
        if acct in latest and ms < latest[acct]:
            expected.append((r["partition"], r["offset"], acct, ms, latest[acct]))
        latest[acct] = max(latest.get(acct, ms), ms)
    rows = bb.late_records(spark, odd_dir).collect()
    assert sorted(tuple(r) for r in rows) == sorted(expected)


def test_late_records_need_no_broadcast(spark, capsys):
    bb.late_txns(spark.range(9).selectExpr("0 AS partition", "id AS offset", "'a' AS account", "-id AS time_ms")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stream_variants_equal_batch(spark, odd_dir, odd_records):
    bal, changelog, _ = brute.bank_job(odd_records)
    for f in (bb.bank_balance_stream, bb.bank_balance_exactly_once):
        assert {r.account: (r.n, r.balance, r.time_ms) for r in f(spark, odd_dir).collect()} == bal
    assert {r.account: (r.n, r.balance, r.time_ms) for r in bb.bank_balance_state(spark, odd_dir).collect()} == bal
    rows = bb.bank_balance_changelog_stream(spark, odd_dir, chunks=2).collect()
    assert sorted((r.partition, r.offset, r.account, r.n, r.balance, r.time_ms) for r in rows) == sorted(changelog)


def test_dedupe_stream_equals_batch(spark, odd_dir):
    batch = sorted((tuple(r) for r in bb.dedupe_txn_deliveries(spark, odd_dir).collect()), key=repr)
    stream = sorted((tuple(r) for r in bb.dedupe_deliveries_stream(spark, odd_dir, chunks=3).collect()), key=repr)
    assert stream == batch


def test_compaction_laws(spark, odd_dir):
    latest = sorted((bytes(r.key), r.offset) for r in bb.latest_txn_by_key(spark, odd_dir).collect())
    compacted = bb.compact_txn_log(spark, odd_dir)
    from logfold.operators.keyed import compact_log

    once = sorted((tuple(r) for r in compacted.collect()), key=repr)
    twice = sorted((tuple(r) for r in compact_log(compacted).collect()), key=repr)
    assert once == twice
    live = sorted((bytes(r.key), r.offset) for r in compacted.collect() if r.value is not None)
    assert live == latest
    dropped = sorted((bytes(r.key), r.offset) for r in bb.compact_txn_log_drop_deletes(spark, odd_dir).collect())
    assert dropped == latest
    stream = sorted((bytes(r.key), r.offset) for r in bb.latest_by_key_stream(spark, odd_dir, chunks=2).collect())
    assert stream == latest


def test_counts_by_key(spark, odd_dir, odd_records):
    expected = {}
    for r in odd_records:
        if r["key"] is not None and r["value"] is not None:
            k = brute.decode(r["key"])
            expected[k] = expected.get(k, 0) + 1
    assert {r.key: r.n for r in bb.count_txns_by_key(spark, odd_dir).collect()} == expected
    assert {r.key: r.n for r in bb.count_by_key_stream(spark, odd_dir, chunks=2).collect()} == expected


def test_published_balances_round_trip(spark, data_root):
    sf = f"{data_root}/sf0.001"
    bal = {r.account: (r.n, r.balance, r.time_ms) for r in bb.bank_balance(spark, sf).collect()}
    back = {r.account: (r.n, r.balance, r.time_ms) for r in bb.read_balance_results(spark, sf).collect()}
    assert back == bal


def test_key_name_mismatch(spark, txn_records):
    rows = bb.typed_txns(txn_records).filter(F.col("valid") & F.col("name_is_text") & (F.col("name") != F.col("account")))
    assert [(r.offset, r.name) for r in rows.collect()] == [(2, "other")]


def test_overdraft_names_the_first_overdrawing_record(spark, txn_records):
    rows = bb.overdrafts(bb.valid_txns(bb.typed_txns(txn_records))).collect()
    assert [(r.account, r.partition, r.offset, r.amount, r.balance, r.records_below_zero) for r in rows] == [
        ("rent", 0, 2, -200, -125, 1)
    ]


def test_overdrafts_match_replay(spark, odd_dir, odd_records):
    _, changelog, _ = brute.bank_job(odd_records)
    expected, before = {}, {}
    for part, offset, acct, _, balance, _ in changelog:
        amount = balance - before.get(acct, 0)
        before[acct] = balance
        if balance < 0:
            first, below = expected.get(acct, ((part, offset, amount, balance), 0))
            expected[acct] = (first, below + 1)
    got = {
        r.account: ((r.partition, r.offset, r.amount, r.balance), r.records_below_zero)
        for r in bb.balance_overdrafts(spark, odd_dir).collect()
    }
    assert got == expected
    lowest = {r.account for r in bb.lowest_balances(spark, odd_dir).collect() if r.lowest_balance < 0}
    assert set(got) == lowest


def test_a_batch_that_runs_again_counts_once(spark):
    log = make_log(spark, [(i, "acct", f'{{"amount":{a},"time":"2021-03-08T08:00:0{i}Z"}}') for i, a in
                           enumerate([10, 20, 30])], headers=True)
    out = run_folder(spark, "test_exactly_once_again")
    for arrived in LogReplay(log, f"{out}/landing", 3).arrivals():
        paths = bb.stream_balances(arrived, out, crash_after_batch=1)
    (row,) = bb.final_balances(spark, paths["balances"]).collect()
    assert (row.account, row.n, row.balance) == ("acct", 3, 60)

"""What streams remember between batches: folds, seen deliveries, restored counts, and stops at bad records."""

import os
from datetime import UTC, datetime, timedelta
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logfold.operators.fold import LOWEST_BALANCE, KeyedFold, finish_states, fold_by_key
from logfold.operators.records import BadRecordError
from logfold.plans import word_count as wc
from logfold.session import run_folder
from logfold.sources import stream_log_table
from logfold.streaming import KeyedTable, LogReplay, raise_failures, run_together
from logfold.streaming.state import FirstCopies, RunningFold, first_copies_within
from logfold.streaming.stopping import stream_or_stop
from tests.logs import make_log

AMOUNTS = "partition int, offset bigint, account string, amount bigint"
COPIES = "delivery_id string, partition int, offset bigint, value string, timestamp timestamp"


def test_a_busy_key_is_folded_over_many_tasks(spark):
    """One account has nine tenths of each batch; no pandas frame may hold more than a bucket of the log."""

    def fold_runs(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
        return LOWEST_BALANCE.fold_runs(pdf, key).assign(largest=len(pdf))

    def combine(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
        return LOWEST_BALANCE.combine(pdf, key).merge(pdf.groupby(key, sort=False)["largest"].max().reset_index(), on=key)

    def finish(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
        return LOWEST_BALANCE.finish(pdf, key).assign(largest=pdf["largest"].to_numpy())

    parts = f"{LOWEST_BALANCE.partial_schema}, largest bigint", f"{LOWEST_BALANCE.result_schema}, largest bigint"
    fold = KeyedFold(*parts, fold_runs, combine, finish)
    rows = [(i % 2, i, "busy" if i % 10 else f"a{i % 3}", (i * 7919) % 41 - 20) for i in range(900)]
    log, out = spark.createDataFrame(rows, AMOUNTS), run_folder(spark, "test_fold_stream")
    running = RunningFold(KeyedTable(f"{out}/states", "account"), ["partition", "offset"], fold, bucket_width=50)
    for arrived in LogReplay(log, f"{out}/landing", 3).arrivals():
        raise_failures(run_together([(arrived.writeStream.foreachBatch(running), f"{out}/checkpoint")]))
    states = running.table.read(spark, spark.createDataFrame([], f"account string, {fold.partial_schema}").schema)
    got = finish_states(states, "account", fold).collect()
    expected = fold_by_key(log, "account", ["partition", "offset"], LOWEST_BALANCE).collect()
    # The partitions' records arrive in turns, so only final balances equal those of the stored log's order.
    assert sorted((r.account, r.final_balance) for r in got) == sorted((r.account, r.final_balance) for r in expected)
    assert max(r.largest for r in got) <= 50
    low, balance = 0, 0
    for cut in range(3):
        for part, offset, account, amount in sorted(rows):
            if account == "busy" and cut * 300 <= offset < (cut + 1) * 300:
                balance += amount
                low = min(low, balance)
    assert {r.account: r.lowest_balance for r in got}["busy"] == low


def copies(spark, rows):
    made = [(d, p, o, v, datetime(2024, 5, 1, tzinfo=UTC) + timedelta(minutes=t)) for d, p, o, v, t in rows]
    return spark.createDataFrame(made, COPIES)


def test_only_ids_and_positions_of_deliveries_are_remembered(spark):
    out = run_folder(spark, "test_first_copies")
    keep = FirstCopies(KeyedTable(f"{out}/seen", "delivery_id"), KeyedTable(f"{out}/first", "delivery_id"))
    batches = [
        [("x", 0, 5, "x5", 0), ("x", 0, 7, "x7", 1), ("y", 1, 6, "y6", 0)],
        [("x", 1, 9, "x9", 9000), ("y", 0, 4, "y4", 2), ("z", 0, 10, "z10", 3)],
        [("z", 0, 11, "z11", 90000)],
    ]
    for i, rows in enumerate(batches):
        keep(copies(spark, rows), i)
        keep(copies(spark, rows), i)  # as if the batch had not been committed
    found = keep.first.read(spark, copies(spark, batches[0]).schema).collect()
    assert sorted(r.value for r in found) == ["x5", "y4", "z10"]
    state = spark.read.parquet(f"{out}/seen")
    assert {c for c in state.columns if not c.startswith("_")} == {"delivery_id", "position"}
    assert state.select("position.*").columns == ["offset", "partition"]


def test_bounded_memory_forgets_deliveries_after_the_delay(spark):
    out = run_folder(spark, "test_bounded_copies")
    arrivals = [[("x", 0, 1, "first", 0)], [("x", 0, 2, "soon", 20), ("y", 0, 3, "other", 300)], [("x", 0, 4, "much later", 310)]]
    for rows in arrivals:
        copies(spark, rows).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        log = spark.readStream.schema(copies(spark, rows).schema).parquet(f"{out}/landing")
        kept = first_copies_within(log, "delivery_id", "timestamp", "1 hour")
        raise_failures(run_together([(kept.writeStream.format("parquet").option("path", f"{out}/kept"), f"{out}/checkpoint")]))
    assert sorted(r.value for r in spark.read.parquet(f"{out}/kept").collect()) == ["first", "much later", "other"]


def test_restored_counts_are_resumed_twice(spark):
    out = run_folder(spark, "test_restore")
    changelog = spark.createDataFrame([("oak", 1, 1), ("elm", 1, 2), ("oak", 2, 3)], "word string, n bigint, offset bigint")
    wc.restore_counts(changelog, f"{out}/counts")
    for lines in (["oak ash"], ["ash", "oak oak"]):
        make_log(spark, [(i, None, line) for i, line in enumerate(lines)]).write.mode("append").parquet(f"{out}/log")
        wc.follow_restored(stream_log_table(spark, f"{out}/log"), f"{out}/counts", f"{out}/checkpoint")
    assert {r.word: r.n for r in wc.final_counts(spark, f"{out}/counts").collect()} == {"oak": 5, "elm": 1, "ash": 2}


@pytest.mark.parametrize("repaired", [True, False])
def test_a_stream_stops_at_a_bad_record_and_goes_on_after_its_repair(spark, repaired):
    out = run_folder(spark, "test_stream_stop")
    counts = wc.running_counts(f"{out}/counts")
    table = lambda: {r.word: r.n for r in wc.final_counts(spark, f"{out}/counts").collect()}
    update = lambda batch, batch_id: counts(wc.counted_once(batch), batch_id)
    make_log(spark, [(0, None, "oak")]).write.parquet(f"{out}/log")
    run = partial(stream_or_stop, stream_log_table(spark, f"{out}/log"), update, wc.line_rejects, f"{out}/checkpoint")
    run()
    broken = [(1, None, "oak elm"), (3, None, None), (4, None, "ash"), (1, None, "fir", 1)]
    make_log(spark, broken).coalesce(1).write.mode("append").parquet(f"{out}/log")
    for _ in range(2):  # nothing is repaired yet the second time
        with pytest.raises(BadRecordError, match="partition 0, offset 3: null_value"):
            run()
        assert table() == {"oak": 2, "elm": 1, "fir": 1}
    if repaired:
        (name,) = {r[0] for r in spark.read.parquet(f"{out}/log").filter("offset = 3").select(F.input_file_name()).collect()}
        new = run_folder(spark, "test_stream_repair")
        make_log(spark, [(3, None, "yew") if r[0] == 3 else r for r in broken]).coalesce(1).write.parquet(new)
        (part,) = [f for f in os.listdir(new) if f.startswith("part-")]
        folder, file = os.path.split(name.removeprefix("file://"))
        with open(os.path.join(new, part), "rb") as source, open(os.path.join(folder, file), "wb") as target:
            target.write(source.read())
        os.replace(os.path.join(new, f".{part}.crc"), os.path.join(folder, f".{file}.crc"))
        run()
        assert table() == {"oak": 2, "elm": 1, "fir": 1, "yew": 1, "ash": 1}
    else:
        run(skip=spark.createDataFrame([(0, 3)], "partition int, offset bigint"))
        assert table() == {"oak": 2, "elm": 1, "fir": 1, "ash": 1}
    run()
    assert table()["oak"] == 2

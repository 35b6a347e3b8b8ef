"""Queries against the DuckDB SQL that states their result."""

import datetime as dt

import duckdb
import pytest

from logfold.plans import bank_balance, daily, favourite_colour, jobs, layout, word_count
from logfold.plans.oracles import ORACLES

QUERIES = {
    "stop_on_bad_record": jobs.stop_on_bad_record,
    "trending_words": daily.trending_words,
    "colour_counts_daily": daily.colour_counts_daily,
    "account_statements": daily.account_statements,
    "word_count": word_count.word_count,
    "word_count_changelog": word_count.word_count_changelog,
    "flat_map_values": word_count.flat_map_text_values,
    "word_count_by_window": word_count.word_count_by_window,
    "text_line_rejects": word_count.text_line_rejects,
    "read_results_counts": word_count.read_word_count_results,
    "filter_records": favourite_colour.filter_choice_records,
    "favourite_colour": favourite_colour.favourite_colour,
    "favourite_colour_user_table": favourite_colour.favourite_colour_user_table,
    "favourite_colour_changelog": favourite_colour.favourite_colour_changelog,
    "regroup_table": favourite_colour.regroup_colour_table,
    "colour_rejects": favourite_colour.colour_rejects,
    "colour_churn": favourite_colour.colour_churn_table,
    "select_key": favourite_colour.select_choice_key,
    "favourite_colour_published": favourite_colour.favourite_colour_published,
    "write_log": favourite_colour.write_user_log,
    "compact_user_colour_log": favourite_colour.compact_user_colour_log,
    "write_counts": word_count.write_word_counts,
    "write_json_log": bank_balance.write_balance_log,
    "compact_log": bank_balance.compact_txn_log,
    "compact_log_drop_deletes": bank_balance.compact_txn_log_drop_deletes,
    "group_by_key": bank_balance.group_txns_by_key,
    "bank_balance": bank_balance.bank_balance,
    "bank_balance_changelog": bank_balance.bank_balance_changelog,
    "transaction_rejects": bank_balance.transaction_rejects,
    "late_records": bank_balance.late_records,
    "fold_by_key": bank_balance.lowest_balances,
    "balance_overdrafts": bank_balance.balance_overdrafts,
    "key_name_mismatch": bank_balance.key_name_mismatch,
    "count_by_key": bank_balance.count_txns_by_key,
    "dedupe_deliveries": bank_balance.dedupe_txn_deliveries,
    "bank_balance_dedup": bank_balance.bank_balance_dedup,
    "read_results_balances": bank_balance.read_balance_results,
    "latest_by_key": bank_balance.latest_txn_by_key,
    "partition_layout_check": layout.partition_layout_check,
}
TABLES = ["text_lines", "colour_choices", "bank_transactions", "pending_txns", "topic_configs"]


def _value(v):
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = con.execute(ORACLES[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, path).collect()]
    assert _rows(got) == _rows(expected)

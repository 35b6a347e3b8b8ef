"""DuckDB SQL stating what queries return, used to check them.

Each statement reads the tables as views named after them. The SQL lives
beside each query's code; this module only collects it. Queries whose
rules need UTF-8 repair of names or lenient JSON reading are checked
against record-by-record Python versions in the tests instead.
"""

from logfold.plans.bank_balance import (
    BALANCE_OVERDRAFTS_SQL,
    BANK_BALANCE_CHANGELOG_SQL,
    COMPACT_LOG_DROP_DELETES_SQL,
    COMPACT_LOG_SQL,
    GROUP_BY_KEY_SQL,
    WRITE_JSON_LOG_SQL,
    BANK_BALANCE_DEDUP_SQL,
    BANK_BALANCE_SQL,
    COUNT_BY_KEY_SQL,
    DEDUPE_DELIVERIES_SQL,
    KEY_NAME_MISMATCH_SQL,
    LATE_RECORDS_SQL,
    LATEST_BY_KEY_SQL,
    LOWEST_BALANCE_SQL,
    TRANSACTION_REJECTS_SQL,
)
from logfold.plans.daily import ACCOUNT_STATEMENTS_SQL, COLOUR_COUNTS_DAILY_SQL, TRENDING_WORDS_SQL
from logfold.plans.favourite_colour import (
    COLOUR_CHURN_SQL,
    COLOUR_REJECTS_SQL,
    COMPACT_USER_COLOUR_LOG_SQL,
    FAVOURITE_COLOUR_PUBLISHED_SQL,
    WRITE_LOG_SQL,
    FAVOURITE_COLOUR_CHANGELOG_SQL,
    FAVOURITE_COLOUR_SQL,
    FILTER_RECORDS_SQL,
    REGROUP_TABLE_SQL,
    SELECT_KEY_SQL,
    USER_TABLE_SQL,
)
from logfold.plans.jobs import STOP_ON_BAD_RECORD_SQL
from logfold.plans.layout import PARTITION_LAYOUT_SQL
from logfold.plans.word_count import (
    HOURLY_WORD_COUNT_SQL,
    TEXT_LINE_REJECTS_SQL,
    WORD_COUNT_CHANGELOG_SQL,
    WORD_COUNT_SQL,
    WORD_TOKENS_SQL,
    WRITE_COUNTS_SQL,
)

ORACLES = {
    "stop_on_bad_record": STOP_ON_BAD_RECORD_SQL,
    "trending_words": TRENDING_WORDS_SQL,
    "colour_counts_daily": COLOUR_COUNTS_DAILY_SQL,
    "account_statements": ACCOUNT_STATEMENTS_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_stream": WORD_COUNT_SQL,
    "word_count_resume": WORD_COUNT_SQL,
    "word_count_restore": WORD_COUNT_SQL,
    "word_count_stop_resume": WORD_COUNT_SQL,
    "word_count_state": WORD_COUNT_SQL,
    "read_results_counts": WORD_COUNT_SQL,
    "word_count_changelog": WORD_COUNT_CHANGELOG_SQL,
    "flat_map_values": WORD_TOKENS_SQL,
    "word_count_by_window": HOURLY_WORD_COUNT_SQL,
    "text_line_rejects": TEXT_LINE_REJECTS_SQL,
    "filter_records": FILTER_RECORDS_SQL,
    "favourite_colour": FAVOURITE_COLOUR_SQL,
    "favourite_colour_stream": FAVOURITE_COLOUR_SQL,
    "favourite_colour_resume": FAVOURITE_COLOUR_SQL,
    "favourite_colour_user_table": USER_TABLE_SQL,
    "favourite_colour_changelog": FAVOURITE_COLOUR_CHANGELOG_SQL,
    "favourite_colour_changelog_stream": FAVOURITE_COLOUR_CHANGELOG_SQL,
    "regroup_table": REGROUP_TABLE_SQL,
    "regroup_table_stream": REGROUP_TABLE_SQL,
    "colour_rejects": COLOUR_REJECTS_SQL,
    "colour_churn": COLOUR_CHURN_SQL,
    "select_key": SELECT_KEY_SQL,
    "favourite_colour_published": FAVOURITE_COLOUR_PUBLISHED_SQL,
    "write_log": WRITE_LOG_SQL,
    "compact_user_colour_log": COMPACT_USER_COLOUR_LOG_SQL,
    "write_counts": WRITE_COUNTS_SQL,
    "write_json_log": WRITE_JSON_LOG_SQL,
    "compact_log": COMPACT_LOG_SQL,
    "compact_log_in_runs": COMPACT_LOG_SQL,
    "compact_log_drop_deletes": COMPACT_LOG_DROP_DELETES_SQL,
    "group_by_key": GROUP_BY_KEY_SQL,
    "latest_by_key": LATEST_BY_KEY_SQL,
    "latest_by_key_stream": LATEST_BY_KEY_SQL,
    "bank_balance": BANK_BALANCE_SQL,
    "bank_balance_stream": BANK_BALANCE_SQL,
    "bank_balance_exactly_once": BANK_BALANCE_SQL,
    "bank_balance_resume": BANK_BALANCE_SQL,
    "bank_balance_state": BANK_BALANCE_SQL,
    "read_results_balances": BANK_BALANCE_SQL,
    "bank_balance_changelog": BANK_BALANCE_CHANGELOG_SQL,
    "bank_balance_changelog_stream": BANK_BALANCE_CHANGELOG_SQL,
    "transaction_rejects": TRANSACTION_REJECTS_SQL,
    "late_records": LATE_RECORDS_SQL,
    "fold_by_key": LOWEST_BALANCE_SQL,
    "balance_overdrafts": BALANCE_OVERDRAFTS_SQL,
    "fold_by_key_stream": LOWEST_BALANCE_SQL,
    "key_name_mismatch": KEY_NAME_MISMATCH_SQL,
    "count_by_key": COUNT_BY_KEY_SQL,
    "count_by_key_stream": COUNT_BY_KEY_SQL,
    "dedupe_deliveries": DEDUPE_DELIVERIES_SQL,
    "dedupe_deliveries_stream": DEDUPE_DELIVERIES_SQL,
    "bank_balance_dedup": BANK_BALANCE_DEDUP_SQL,
    "partition_layout_check": PARTITION_LAYOUT_SQL,
}

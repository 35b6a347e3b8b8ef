"""Reading and writing keyed logs stored as folders of Parquet records."""

from logfold.sources.logs import (
    ENVELOPE,
    ENVELOPE_WITH_HEADERS,
    PENDING_TXNS,
    TOPIC_CONFIGS,
    assign_log_positions,
    read_json_log,
    read_log,
    read_log_table,
    read_table,
    stream_log_table,
    write_log,
)
from logfold.sources.results import read_count_log, read_json_balance_log, latest_records

__all__ = [
    "ENVELOPE",
    "ENVELOPE_WITH_HEADERS",
    "PENDING_TXNS",
    "TOPIC_CONFIGS",
    "assign_log_positions",
    "latest_records",
    "read_count_log",
    "read_json_balance_log",
    "read_json_log",
    "read_log",
    "read_log_table",
    "read_table",
    "stream_log_table",
    "write_log",
]

"""Structured Streaming runs of the operators.

- ``replay``: lands a log table into a folder chunk by chunk, as records
  arrive on a topic, and runs a query to the end of what has arrived.
- ``sinks``: exactly-once output that grows with the input.
- ``tables``: exactly-once tables of one row per key, in buckets that a batch
  can read and update without the rest.
- ``changelog`` and ``state``: what jobs keep in such tables between batches
  (running totals, each key's group, ordered folds, seen deliveries).
- ``compaction``: a log's newest record per key, brought up to date run by run.
- ``stopping``: streams that stop at a bad record and go on after its repair.
"""

from logfold.streaming.replay import LogReplay, raise_failures, run_to_end, run_together
from logfold.streaming.sinks import BatchSink, discard
from logfold.streaming.tables import SEED, KeyedTable

__all__ = [
    "SEED",
    "BatchSink",
    "KeyedTable",
    "LogReplay",
    "discard",
    "raise_failures",
    "run_to_end",
    "run_together",
]

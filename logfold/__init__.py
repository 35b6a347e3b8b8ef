"""logfold: keyed event logs turned into continuously updated tables on Spark.

The package holds DataFrame operators that work on logs of keyed records
(key, value, topic, partition, offset, timestamp), in batch and in
Structured Streaming, and three jobs built from them: running word counts,
how many users currently choose each colour, and account balances.

Subpackages:

- ``functions``: column expressions (decoding, tokenizing, parsing, codecs).
- ``sources``: reading and writing logs, landing logs for stream replay.
- ``operators``: record-level and keyed table operators.
- ``streaming``: stateful streaming operators, exactly-once sinks, restarts.
- ``plans``: the jobs and the named queries over a folder of tables.
"""

__version__ = "0.1.0"

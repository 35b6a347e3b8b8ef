"""Compaction in runs against a full compaction."""

import os

from logfold.operators.keyed import compact_log
from logfold.session import run_folder
from logfold.streaming.compaction import CompactedLog
from logfold.streaming.tables import KeyedTable
from tests.logs import make_log


def segments(path):
    """The files of every segment."""
    found = {}
    for folder, _, names in os.walk(path):
        if "_bucket=" in folder:
            files = {os.path.join(folder, n) for n in names if n.startswith("part-")}
            found.setdefault(os.path.basename(folder), set()).update(files)
    return found


def test_later_runs_leave_other_segments_in_place(spark, monkeypatch):
    out = run_folder(spark, "test_compaction")
    old = [(i, f"k{i % 40}", None if i % 9 == 0 else f"v{i}", i % 2) for i in range(400)]
    new = [(500, "k7", "newest", 1), (501, "fresh", "x", 1), (502, None, "no key", 1)]
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    compacted = CompactedLog(out, segments=16)
    compacted.compact(make_log(spark, old))
    before = segments(f"{out}/records")
    log = make_log(spark, old + new)

    save, dies = KeyedTable.__call__, [True]

    def fails_once(self, batch, batch_id):
        if self is compacted.clean and dies:
            dies.pop()
            raise OSError("made up for the test")
        save(self, batch, batch_id)

    monkeypatch.setattr(KeyedTable, "__call__", fails_once)
    try:
        compacted.compact(log)
    except OSError:
        pass
    compacted.compact(log)
    after = segments(f"{out}/records")
    assert not dies and len(before) > 10
    assert all(files <= after[name] for name, files in before.items())
    assert 1 <= sum(files != after[name] for name, files in before.items()) <= 2
    assert rows(compacted.read(log)) == rows(compact_log(log))
    assert rows(compacted.read(log, drop_deletes=True)) == rows(compact_log(log, drop_deletes=True))
    compacted.compact(log)
    assert segments(f"{out}/records") == after

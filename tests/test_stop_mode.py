"""Jobs that stop at a bad record instead of setting it aside."""

import pytest

from logfold.operators.records import BadRecordError
from logfold.plans.jobs import held_up, run_or_stop
from logfold.plans.word_count import line_rejects, word_count_job
from logfold.session import run_folder
from tests.logs import make_log


def test_nothing_behind_a_bad_record_is_published(spark):
    out = run_folder(spark, "test_stop")
    log = make_log(spark, [(0, None, "oak elm"), (3, None, None), (4, None, "ash"), (7, None, None), (1, None, "fir", 1), (2, None, "elm", 1)])
    with pytest.raises(BadRecordError, match="partition 0, offset 3: null_value"):
        run_or_stop(word_count_job, line_rejects, log, out)
    assert {r.word: r.n for r in spark.read.parquet(f"{out}/counts").collect()} == {"oak": 1, "elm": 2, "fir": 1}
    found = held_up(log, spark.read.parquet(f"{out}/stops")).orderBy("partition").collect()
    assert [tuple(r) for r in found] == [("t", 0, 3, "null_value", 1, 3), ("t", 1, None, None, 2, 0)]


def test_a_log_without_bad_records_runs_through(spark):
    out = run_folder(spark, "test_stop")
    paths = run_or_stop(word_count_job, line_rejects, make_log(spark, [(0, None, "oak"), (1, None, "oak")]), out)
    assert [tuple(r) for r in spark.read.parquet(paths["counts"]).collect()] == [("oak", 2)]

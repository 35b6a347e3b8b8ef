"""Cuts of a stored log into arrivals."""

import pytest

from logfold.session import run_folder
from logfold.streaming import LogReplay
from tests.logs import make_log


@pytest.mark.parametrize("offsets, first", [([3, 9, 14, 20], [3, 9]), ([3, 9, 14, 20, 31], [3, 9]), ([8], [])])
def test_the_first_of_two_arrivals_lies_below_the_median(spark, offsets, first):
    log = make_log(spark, [(o, None, "x") for o in offsets])
    replay = LogReplay(log, run_folder(spark, "test_replay"), 2)
    assert [r.offset for r in log.filter(replay.chunk_column() == 0).orderBy("offset").collect()] == first

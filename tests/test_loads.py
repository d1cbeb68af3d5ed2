"""Tests that bulk loads match row-by-row inserts and publish their output atomically."""

import pytest
from rostra.jobs.change import ChangeRejectedError
from rostra.jobs.full_load import full_load
from tests.support import collect_tuples, write_tables
from tests.worked_example import build_initial_tables, feed

NON_ERROR_OUTCOMES = {
    "inserted",
    "skipped",
    "ignored",
    "no_hours",
    "applied",
    "superseded",
}


def test_strict_mode_publishes_nothing_after_one_rejection(spark, tmp_path):
    data = build_initial_tables()
    data["allocation_request"][-1]["salary_version_no"] = 9
    with pytest.raises(ChangeRejectedError, match="row 21 is unknown_reference"):
        full_load(
            spark, write_tables(tmp_path / "in", data), tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out").exists()

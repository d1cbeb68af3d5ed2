"""Tests that applying moves in bulk matches applying them sequentially."""

import pytest

from rostra import open_snapshot, open_tables
from rostra.jobs.reassignments import apply_reassignments
from rostra.operators import moves
from rostra.sources.tables import get_feed_rows
from tests.row_by_row import ReferenceDatabase
from tests.support import to_multiset, read_tables, write_tables
from tests.worked_example import feed

RESULT_COLUMNS = ["seq", "outcome", "employee_id", "course_instance_id"]


def run_reference_moves(folder):
    reference_db = ReferenceDatabase(read_tables(folder))
    results = []
    for row in reference_db.changes("move"):
        outcome = reference_db.move(row)
        allocation = (
            reference_db.one("allocation", allocation_id=row["allocation_id"]) or {}
        )
        results.append((row["seq"], outcome, *map(allocation.get, RESULT_COLUMNS[2:])))
    return reference_db, results


def run_spark_moves(spark, folder, limit):
    tables = open_tables(spark, folder)
    return moves.apply_moves_in_order(
        tables, get_feed_rows(tables, "move"), limit
    ).select(RESULT_COLUMNS)


def make_one_instance_per_employee(num_allocations, move_requests):
    """Build tables in which employee n holds allocation n on instance n.

    The last employee has no allocation, and the limit is one instance per period.
    """
    return {
        "employee": [{"employee_id": n} for n in range(num_allocations + 1)],
        "course_instance": [
            {"instance_id": str(n), "study_year": 2025, "study_period": "P1"}
            for n in range(num_allocations)
        ],
        "allocation": [
            {
                "allocation_id": n,
                "employee_id": n,
                "course_instance_id": str(n),
                "activity_id": 1,
            }
            for n in range(num_allocations)
        ],
        "allocation_rule": [{"max_instances_per_period": 1}],
        "allocation_request": feed(
            {"kind": "move", "allocation_id": allocation_id, "employee_id": target_id}
            for allocation_id, target_id in move_requests
        ),
    }


def test_job_matches_sequential_reference(spark, data_dir, tmp_path):
    reference_db, expected_results = run_reference_moves(data_dir)
    assert to_multiset(apply_reassignments(spark, data_dir, tmp_path)) == to_multiset(
        expected_results
    )
    snapshot = open_snapshot(spark, tmp_path)
    assert to_multiset(snapshot["allocation"]) == to_multiset(
        reference_db.tables["allocation"]
    )
    expected_rejected = [
        result[:2] for result in expected_results if result[1] != "applied"
    ]
    assert to_multiset(snapshot["rejected"].select("seq", "outcome")) == to_multiset(
        expected_rejected
    )


def test_chained_moves_use_capacity_freed_by_previous_move(spark, tmp_path):
    chain = [(n, n + 1) for n in reversed(range(300))]
    folder = write_tables(tmp_path, make_one_instance_per_employee(300, chain))
    assert to_multiset(run_spark_moves(spark, folder, 1).select("outcome")) == {
        ("applied",): 300
    }

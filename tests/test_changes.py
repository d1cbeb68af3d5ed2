"""Tests for the tables published by the update, delete and key change jobs."""

import pytest

from rostra import open_snapshot, sql
from rostra.catalog import all_queries
from rostra.model.tables import EXPORT_TABLES
from tests.row_by_row import ReferenceDatabase
from tests.support import (
    to_multiset,
    expected,
    read_tables,
    records,
    run_sql,
    submit_concurrently,
    write_tables,
)

UPDATES = {"reschedule_instances": "reschedule", "transfer_employees": "transfer"}
DELETES = {
    "cancel_instances": "cancel",
    "remove_employees": "leave",
    "retire_layout_versions": "retire",
}
KEY_CHANGES = ["recode_courses", "renumber_employees"]
IDEMPOTENT_JOBS = [
    "merge_plan_revisions",
    "apply_enrolment_updates",
    "cancel_instances",
    "rescale_derived_allocations",
]


class JobRun:
    """Run a job and capture its result and published tables, also exporting them to ``folder``."""

    def __init__(self, spark, name, source, output_dir):
        self.result = records(
            all_queries()[name](spark, source, output_dir / "published")
        )
        self.snapshot = open_snapshot(spark, output_dir / "published")
        self.tables = {table: records(self.snapshot[table]) for table in self.snapshot}
        self.folder = write_tables(output_dir / "exported", self.tables)


@pytest.fixture(scope="module")
def runs(spark, crowded, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("changes")
    job_names = {*UPDATES, *DELETES, *KEY_CHANGES, *IDEMPOTENT_JOBS}
    return submit_concurrently(
        lambda name: JobRun(spark, name, crowded, output_dir / name), job_names
    )


def assert_same_tables(left, right):
    for name in EXPORT_TABLES:
        assert to_multiset(left[name]) == to_multiset(right[name]), name


@pytest.mark.parametrize("name", [*UPDATES, *DELETES])
def test_published_tables_match_reference_model(runs, crowded, name):
    model = ReferenceDatabase(read_tables(crowded))
    model.apply((UPDATES | DELETES)[name])
    assert_same_tables(runs[name].result().tables, model.tables)


@pytest.mark.parametrize("name", UPDATES)
def test_unapplied_rows_are_quarantined(runs, crowded, name):
    outcomes = ReferenceDatabase(read_tables(crowded)).apply(UPDATES[name])
    rejected = runs[name].result().tables["rejected"]
    assert sorted(row["seq"] for row in rejected) == [
        seq for seq, outcome in outcomes.items() if outcome != "applied"
    ]


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, runs, crowded, tmp_path, name):
    first_run = runs[name].result()
    assert any(
        to_multiset(first_run.tables[table]) != to_multiset(read_tables(crowded)[table])
        for table in EXPORT_TABLES
    )
    assert_same_tables(
        JobRun(spark, name, first_run.folder, tmp_path).tables, first_run.tables
    )


@pytest.mark.parametrize(
    ("name", "table", "reported", "stored"),
    [
        ("merge_plan_revisions", "planned_activity", "planned_hours", "planned_hours"),
        ("apply_enrolment_updates", "course_instance", "num_students", "num_students"),
        ("rescale_derived_allocations", "allocation", "new_hours", "allocated_hours"),
    ],
)
def test_reported_values_match_stored_values(
    runs, crowded, name, table, reported, stored
):
    run = runs[name].result()
    key = EXPORT_TABLES[table].key
    expected_values = {row[key]: row[stored] for row in read_tables(crowded)[table]}
    expected_values |= {row[key]: row[reported] for row in run.result}
    assert {row[key]: row[stored] for row in run.tables[table]} == expected_values


@pytest.mark.parametrize("name", KEY_CHANGES)
def test_key_change_updates_exactly_the_reported_cells(runs, crowded, name):
    run = runs[name].result()
    expected_tables = read_tables(crowded)
    rows_by_key = {
        (t, str(row[spec.key])): row
        for t, spec in EXPORT_TABLES.items()
        for row in expected_tables[t]
    }
    for change in run.result:
        table, *_, key, old_value, new_value = change.values()
        row, column = rows_by_key[table, str(key)], change.get(
            "column_name", "course_code"
        )
        assert row[column] == old_value
        row[column] = new_value
    assert_same_tables(run.tables, expected_tables)
    assert run.tables["rejected"]


@pytest.mark.parametrize("name", [*DELETES, *KEY_CHANGES])
def test_job_adds_no_dangling_references(runs, crowded, name):
    statement = f"SELECT table_name, column_name FROM ({sql.load_statement('check_references')})"
    assert to_multiset(run_sql(runs[name].result().folder, statement)) <= to_multiset(
        run_sql(crowded, statement)
    )


def test_retiring_layouts_preserves_activity_hours(runs, crowded):
    export_dir = runs["retire_layout_versions"].result().folder
    report = "report_activity_hours"
    assert to_multiset(expected(export_dir, report)) == to_multiset(
        expected(crowded, report)
    )


def test_blocked_employee_deletes_list_their_blockers(runs):
    run = runs["remove_employees"].result()
    blocked_ids = {row["employee_id"] for row in run.result if row["blocking_rows"]}
    assert {row["employee_id"] for row in run.tables["blockers"]} == blocked_ids

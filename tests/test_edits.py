"""Tests for atomic inserts, updates and deletes on the worked example dataset."""

import pytest
from pyspark.sql.functions import expr, lit

from rostra import open_tables
from rostra.jobs.change import ChangeRejectedError
from rostra.jobs.edits import delete_rows, insert_rows, update_rows
from rostra.plans import views
from tests.support import to_multiset, collect_tuples
from tests.worked_example import A, B, C

PLAN_COLUMNS = "course_instance_id, activity_id, planned_hours"


@pytest.fixture
def t(spark, loaded):
    return open_tables(spark, loaded)


def insert(tables, table, columns, *rows, **options):
    values = ", ".join(str((seq, *row)) for seq, row in enumerate(rows))
    return insert_rows(
        tables,
        table,
        tables.spark.sql(f"VALUES {values} AS t(seq, {columns})"),
        **options,
    )


def update(tables, table, condition, **values):
    return update_rows(
        tables, table, expr(condition), {c: lit(v) for c, v in values.items()}
    )


def delete(tables, table, condition):
    return delete_rows(tables, table, expr(condition))


def test_insert_fills_defaults_and_ids_and_skips_conflicts(t):
    rows = [("Lab", 9), ("Excursion", 1.5), ("Excursion", 2)]
    after = insert(
        t, "teaching_activity", "activity_name, factor", *rows, skip_conflicts=True
    )
    inserted_df = after["teaching_activity"].filter("activity_id > 7")
    assert collect_tuples(inserted_df) == [
        (8, "Excursion", 1.5, False, None, None, None)
    ]


@pytest.mark.parametrize(
    ("table", "columns", "row", "complaint"),
    [
        (
            "teaching_activity",
            "activity_name, factor",
            ("Lab", 1),
            "activity_name Lab twice",
        ),
        (
            "teaching_activity",
            "activity_name, factor",
            ("New", 10000),
            "factor 10000: overflow",
        ),
        ("teaching_activity", "factor", (1,), "activity_name null: missing"),
        ("allocation_rule", "max_instances_per_period", (0,), "out_of_range"),
        (
            "department",
            "department_name, manager_employee_id",
            ("Art", 5),
            "in department 2",
        ),
        ("planned_activity", PLAN_COLUMNS, (A, 7, 1), "derived"),
        ("planned_activity", PLAN_COLUMNS, (A, 9, 1), "dangling"),
    ],
)
def test_insert_rejects_constraint_violations(t, table, columns, row, complaint):
    with pytest.raises(ChangeRejectedError, match=complaint):
        insert(t, table, columns, row)


def test_lowered_limit_is_enforced_on_later_inserts_and_moves(t):
    columns = "employee_id, course_instance_id, activity_id, salary_version_id, allocated_hours"
    assert (
        insert(t, "allocation", columns, (3, A, 2, 1, 10))["allocation"].count() == 22
    )
    t = update(t, "allocation_rule", "true", max_instances_per_period=1)
    with pytest.raises(ChangeRejectedError, match="employee 3 may hold at most 1"):
        insert(t, "allocation", columns, (3, A, 2, 1, 10))
    with pytest.raises(ChangeRejectedError, match="breaks the limit of 1"):
        update(t, "allocation", "allocation_id = 15", course_instance_id=C)
    allocations_df = update(
        t, "allocation", "allocation_id = 17", course_instance_id=C
    )["allocation"]
    assert allocations_df.filter("allocation_id = 17").first().course_instance_id == C


def test_key_updates_cascade_to_foreign_keys(t):
    after = update(t, "course_layout_version", "version_no = 2", version_no=20)
    after = update(after, "department", "department_id = 2", department_id=30)
    assert to_multiset(views.activity_hours(after)) == to_multiset(
        views.activity_hours(t)
    )
    assert to_multiset(after["employee"].select("department_id")) == {(1,): 4, (30,): 2}
    with pytest.raises(ChangeRejectedError, match="layout_version_no 2: dangling"):
        update(t, "course_instance", f"instance_id = '{C}'", layout_version_no=2)


def test_deletes_cascade_or_are_blocked(t):
    after = delete(t, "course_instance", f"instance_id = '{B}'")
    assert (after["planned_activity"].count(), after["allocation"].count()) == (10, 12)
    assert delete(t, "allocation_rule", "true")["allocation_rule"].isEmpty()
    with pytest.raises(ChangeRejectedError, match="needs department 1"):
        delete(t, "department", "department_id = 1")


def test_manager_can_be_deleted_unless_managers_are_required(t):
    deallocated = delete(t, "allocation", "employee_id = 1")
    departments_df = delete(deallocated, "employee", "employee_id = 1")["department"]
    assert sorted(collect_tuples(departments_df)) == [
        (1, "Computer Science", None),
        (2, "Mathematics", 4),
    ]
    with pytest.raises(ChangeRejectedError, match="department 1 needs employee 1"):
        delete(
            deallocated.with_facts(manager_required=True), "employee", "employee_id = 1"
        )

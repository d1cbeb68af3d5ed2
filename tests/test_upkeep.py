"""Tests for admin requests, repairs and archiving, using tables small enough to verify by hand."""

from decimal import Decimal

import pytest

from rostra import Tables, open_snapshot
from rostra.jobs.activities import maintain_activities, revise_activities
from rostra.jobs.archive import archive_past_years
from rostra.jobs.deletes import delete_courses, delete_departments
from rostra.jobs.key_changes import change_ids
from rostra.jobs.limits import change_workload_limit
from rostra.jobs.repair import make_store_consistent
from rostra.jobs.updates import reschedule_instances
from rostra.jobs.value_lists import maintain_titles_and_periods
from rostra.plans import reports
from rostra.plans.quality import check_references
from tests.support import (
    to_multiset,
    expected,
    make_records,
    collect_tuples,
    write_tables,
)
from tests.worked_example import feed

STORED_TABLES = {
    "department": make_records(
        "department", (1, "Art", 1), (2, "Law", None), (3, "Void", 1)
    ),
    "employee": [
        {"employee_id": 1, "department_id": 1, "job_title": "Dean", "supervisor_id": 3},
        {"employee_id": 2, "department_id": 2, "job_title": "Tutor"},
        {"employee_id": 3, "department_id": 9, "job_title": "Tutor"},
    ],
    "employee_salary_history": make_records(
        "employee_salary_history", (1, 1, 1, 100), (3, 3, 1, 300)
    ),
    "course_layout_version": make_records(
        "course_layout_version",
        (1, "A", "", 1, 10),
        (2, "B", "", 1, 5),
        (3, "B", "", 2, 5),
    ),
    "course_instance": make_records(
        "course_instance",
        ("x", "A", 1, 2025, "P1", 20),
        ("y", "A", 1, 2025, "P1", 0),
        ("z", "gone", 1, 2025, "S", 5),
    ),
    "teaching_activity": make_records(
        "teaching_activity",
        (1, "Talk", 2, False, None, 7),
        (5, "Marking", 1, True, 1, 0, 1),
    ),
    "planned_activity": make_records(
        "planned_activity", (1, "x", 1, 10), (2, "z", 1, 0)
    ),
    "allocation": make_records(
        "allocation", (1, 1, "x", 1, 1, 4), (2, 1, "y", 1, 3, 0)
    ),
    "allocation_rule": make_records("allocation_rule", (3,), (2,)),
}
FORMULA_COEFFICIENTS = dict.fromkeys(
    ["const_hours", "hp_coeff", "students_coeff"], Decimal(2)
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and returns its sorted result and output snapshot.

    Every request is delivered twice to exercise deduplication.
    """

    def run_job(job, **requests):
        feeds = {name: feed(rows) * 2 for name, rows in requests.items()}
        result = job(
            spark,
            write_tables(tmp_path / "in", STORED_TABLES | feeds),
            tmp_path / "out",
        )
        return sorted(collect_tuples(result)), open_snapshot(spark, tmp_path / "out")

    return run_job


def column(df, name):
    return sorted(row[name] for row in df.collect())


def make_activity_change(kind, name, **fields):
    return {"kind": kind, "activity_name": name, **fields}


def test_activity_and_formula_inserts_are_applied_before_deletes(run):
    cases = {
        1: (make_activity_change("drop_activity", "Trip"), "deleted", 6, 0, True),
        2: (
            make_activity_change("formula", "Trip", **FORMULA_COEFFICIENTS),
            "inserted",
            6,
            0,
            False,
        ),
        3: (
            make_activity_change("activity", "Trip", factor=Decimal(0)),
            "invalid",
            None,
            0,
            False,
        ),
        4: (
            make_activity_change("activity", "Trip", factor=Decimal(1)),
            "inserted",
            6,
            0,
            False,
        ),
        5: (
            make_activity_change("activity", "Trip", factor=Decimal(2)),
            "skipped",
            6,
            0,
            False,
        ),
        6: (
            make_activity_change("activity", "Viva", factor=Decimal(3)),
            "inserted",
            7,
            0,
            False,
        ),
        7: (
            make_activity_change("formula", "Trip", **FORMULA_COEFFICIENTS),
            "skipped",
            6,
            0,
            False,
        ),
        8: (make_activity_change("formula", "Marking"), "invalid", None, 0, False),
        9: (make_activity_change("formula", "talk"), "ignored", None, 0, False),
        10: (
            make_activity_change("formula", "Talk", **FORMULA_COEFFICIENTS),
            "inserted",
            1,
            0,
            False,
        ),
        11: (make_activity_change("drop_activity", "Trip"), "unknown", None, 0, False),
        12: (make_activity_change("drop_activity", "Talk"), "blocked", 1, 4, False),
        13: (make_activity_change("drop_activity", "Talk"), "blocked", 1, 4, False),
        14: (make_activity_change("drop_activity", None), "unknown", None, 0, False),
        15: (make_activity_change("drop_activity", "Marking"), "deleted", 5, 0, True),
    }
    result, store = run(
        maintain_activities, setup_change=[case[0] for case in cases.values()]
    )
    assert result == [(seq, *case[1:]) for seq, case in cases.items()]
    assert sorted(collect_tuples(store["teaching_activity"])) == [
        (1, "Talk", 2, False, 2, 2, 2),
        (7, "Viva", 3, False, None, None, None),
    ]
    assert column(store["rejected"], "seq") == [3, 8, 11, 12, 13, 14]


def test_activity_revision_recalculates_hours_once(spark, run, tmp_path):
    requests = [
        make_activity_change("revise", "Talk", is_derived=True, **FORMULA_COEFFICIENTS),
        make_activity_change(
            "revise", "Marking", students_coeff=Decimal(3), factor=Decimal(9)
        ),
        make_activity_change("revise", "Marking", students_coeff=Decimal(2)),
        make_activity_change(
            "revise", "Marking", students_coeff=Decimal(5), factor=Decimal(0)
        ),
    ]
    result, store = run(revise_activities, setup_change=requests)
    assert result == [("x", 1, 20, None), ("x", 5, 21, 41), ("z", 1, 0, None)]
    assert sorted(collect_tuples(store["teaching_activity"])) == [
        (1, "Talk", 2, True, None, 7, None),
        (5, "Marking", 9, True, 1, 0, 2),
    ]
    assert revise_activities(spark, tmp_path / "out").isEmpty()


def test_each_limit_change_is_compared_with_previous_limit(run):
    requests = [
        {"kind": "limit", "max_instances_per_period": n} for n in (1, 1, 0, None, 2, 9)
    ]
    result, store = run(change_workload_limit, setup_change=requests)
    assert result == [
        (1, 1, 2025, "P1", 2, 2, 1, True),
        (5, 1, 2025, "P1", 2, 1, 2, False),
    ]
    assert collect_tuples(store["allocation_rule"]) == [(9,)] and column(
        store["rejected"], "seq"
    ) == [3, 4]
    assert sorted(collect_tuples(run(change_workload_limit)[1]["allocation_rule"])) == [
        (2,),
        (3,),
    ]


def test_deletes_only_unreferenced_departments_and_courses(run):
    closures = [
        {"kind": "close", "department_name": name} for name in ("Law", "Void", "", None)
    ]
    result, store = run(delete_departments, registry_change=closures)
    assert result == [
        ("", None, "unknown", 0, None),
        ("Law", 2, "has_staff", 1, 2),
        ("Void", 3, "deleted", 0, None),
    ]
    assert column(store["department"], "department_id") == [1, 2]
    assert column(store["rejected"], "seq") == [1, 3, 4]

    withdrawals = [
        {"kind": "withdraw", "course_code": code} for code in ("A", "B", "B", "gone")
    ]
    result, store = run(delete_courses, registry_change=withdrawals)
    assert result == [
        ("A", "blocked", 2, 0),
        ("B", "deleted", 0, 2),
        ("gone", "unknown", 0, 0),
    ]
    assert column(store["course_layout_version"], "course_code") == ["A"]


def test_id_changes_cascade_unless_ids_conflict_or_department_has_manager(run):
    def make_rekey_requests(entity, key, *id_pairs):
        return [
            {"kind": f"rekey_{entity}", key: old, f"new_{key}": new}
            for old, new in id_pairs
        ]

    _, store = run(
        change_ids,
        registry_change=make_rekey_requests(
            "department", "department_id", (1, 8), (2, 9), (2, 8)
        )
        + make_rekey_requests(
            "instance", "instance_id", ("x", "n"), ("y", "n"), ("y", "m")
        ),
        setup_change=make_rekey_requests("activity", "activity_id", (1, 11)),
    )
    assert column(store["employee"], "department_id") == [1, 8, 9]
    assert sorted(collect_tuples(store["allocation"])) == [
        (1, 1, "n", 11, 1, 4),
        (2, 1, "y", 11, 3, 0),
    ]
    assert column(store["rejected"], "seq") == [1, 2, 5, 6]


def test_lookup_values_swap_via_temp_name_and_resolve_dangling_references(
    spark, run, tmp_path
):
    titles = [
        ("rename", "Dean", "_"),
        ("rename", "Tutor", "Dean"),
        ("rename", "_", "Tutor"),
    ]
    titles += [("drop", "Dean", None), ("add", "New", None), ("rename", "New", "Dean")]
    periods = [("rename", "P2", "S"), ("drop", "S", None), ("rename", "S", "Q")]
    periods += [("drop", "P3", None), ("add", "P10", None), ("add", "P2", None)]
    requests = [
        {
            "kind": f"{action}_value",
            "list_name": name,
            "value": value,
            "new_value": new_value,
        }
        | {"quarter_num": 3}
        for name, changes in (("job_title", titles), ("study_period", periods))
        for action, value, new_value in changes
    ]
    hires = [{"kind": "hire", "job_title": title} for title in ("Dean", "dean", None)]
    result, store = run(
        maintain_titles_and_periods, setup_change=requests, staff_change=hires
    )
    assert result == [
        ("job_title", "Dean", True, None, 2, 1),
        ("job_title", "New", True, None, 0, 0),
        ("job_title", "Tutor", True, None, 1, 0),
        ("job_title", "dean", False, None, 0, 1),
        ("study_period", "P1", True, 1, 2, 0),
        ("study_period", "P2", True, 3, 0, 0),
        ("study_period", "P4", True, 4, 0, 0),
        ("study_period", "Q", True, 2, 1, 0),
    ]
    assert column(store["employee"], "job_title") == ["Dean", "Dean", "Tutor"]
    assert column(store["course_instance"], "study_period") == ["P1", "P1", "Q"]
    assert column(store["rejected"], "seq") == [4, 6, 8, 11]
    assert "study_period" not in column(
        check_references(spark, tmp_path / "out"), "column_name"
    )


def test_orphan_removal_cascades_to_dependent_rows(spark, run, tmp_path):
    result, store = run(make_store_consistent)
    assert result == [
        ("allocation", "2", "removed", "salary_version_id", "removed_parent"),
        ("course_instance", "z", "removed", "course_code", "unknown_parent"),
        ("employee", "1", "cleared", "supervisor_id", "removed_parent"),
        ("employee", "3", "removed", "department_id", "unknown_parent"),
        ("employee_salary_history", "3", "removed", "employee_id", "removed_parent"),
        ("planned_activity", "2", "removed", "course_instance_id", "removed_parent"),
    ]
    assert collect_tuples(store["orphaned_allocation"])[0][:6] == (2, 1, "y", 1, 3, 0)
    assert check_references(spark, tmp_path / "out").isEmpty()
    assert make_store_consistent(spark, tmp_path / "out").isEmpty()


def test_archive_and_live_tables_reconcile_after_failure_and_reruns(
    spark, crowded, tmp_path
):
    original_publish = Tables.publish

    def publish_archive_only(tables, folder):
        if not folder.endswith("archive"):
            raise OSError("made-up outage")
        return original_publish(tables, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Tables, "publish", publish_archive_only)
        archive_past_years(spark, crowded, tmp_path, first_live_year=2024)
    archive_past_years(spark, crowded, tmp_path, first_live_year=2024)
    archive_past_years(spark, tmp_path, tmp_path, first_live_year=2026)

    assert set(
        column(open_snapshot(spark, tmp_path)["course_instance"], "study_year")
    ) == {2026}
    for name in (
        "activity_hours",
        "allocation_cost",
        "instance_cost",
        "department_cost",
    ):
        report = getattr(reports, f"report_{name}")
        combined = to_multiset(report(spark, tmp_path)) + to_multiset(
            report(spark, tmp_path / "archive")
        )
        assert combined == to_multiset(expected(crowded, f"report_{name}"))

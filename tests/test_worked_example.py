"""Tests for loading and reporting on a hand-computed example, including edge cases."""

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from rostra import Tables, open_tables
from rostra.jobs.change import ChangeRejectedError
from rostra.jobs.deletes import delete_employees
from rostra.jobs.reassignments import review_moves
from rostra.jobs.updates import rescale_hours
from rostra.model.tables import EXPORT_TABLES
from rostra.plans import reports
from rostra.plans.quality import check_store
from rostra.sources.tables import create_literal_table
from tests.support import TABLE_SPECS, records, collect_tuples
from tests.worked_example import A, B, C, feed, request


@pytest.fixture(scope="module")
def loaded_rows(spark, loaded):
    tables = open_tables(spark, loaded)
    return {
        name: records(tables[name].orderBy(spec.key))
        for name, spec in EXPORT_TABLES.items()
    }


@pytest.fixture
def data(loaded_rows):
    """Return a mutable copy of the loaded tables as lists of rows sorted by key."""
    return {name: [dict(row) for row in rows] for name, rows in loaded_rows.items()}


@pytest.fixture
def changed(spark, data):
    def make_df(spec, rows):
        return create_literal_table(
            spark, [map(row.get, spec.columns) for row in rows], spec
        )

    def build_tables(**overrides):
        tables = data | overrides
        return Tables(
            spark,
            {name: make_df(TABLE_SPECS[name], rows) for name, rows in tables.items()},
        )

    return build_tables


def parse_decimals(text):
    return [Decimal(value) for value in text.split()]


def collect_last_column(df):
    return [row[-1] for row in df.collect()]


def limit(value):
    return [{"max_instances_per_period": value}]


def test_loaded_data_has_no_constraint_violations(spark, loaded):
    assert check_store(spark, loaded).isEmpty()
    assert reports.report_over_limit(spark, loaded).isEmpty()


def test_each_course_instance_keeps_its_layout_version(spark, loaded):
    assert collect_tuples(reports.report_course_versions(spark, loaded, "DATA1")) == [
        (A, "DATA1", 1, "P1", 2025, Decimal("7.5")),
        (B, "DATA1", 2, "P2", 2025, Decimal("15.0")),
    ]


def test_hours_reports_match_expected_values_and_order(spark, loaded):
    assert collect_last_column(
        reports.report_activity_hours(spark, loaded)
    ) == parse_decimals(
        "79 162.5 57.6 57.6 120 72 96   98 177 96 72 650 144 192   73 140.75 0 158.4 200 115.2 0"
    )
    assert collect_last_column(
        reports.report_total_hours(spark, loaded)
    ) == parse_decimals("644.7 1429 687.35")


def test_cost_reports_match_expected_values_and_order(spark, loaded):
    costs = reports.report_allocation_cost(spark, loaded).collect()
    assert [row.allocation_id for row in costs] == [*range(15, 22), *range(1, 15)]
    assert sum(row.cost for row in costs) == 1741614
    assert collect_last_column(reports.report_instance_cost(spark, loaded)) == [
        445745,
        805060,
        490809,
    ]
    assert collect_tuples(reports.report_department_cost(spark, loaded)) == [
        (1, "Computer Science", 2025, "P1", 551255),
        (1, "Computer Science", 2025, "P2", 715780),
        (2, "Mathematics", 2025, "P1", 385299),
        (2, "Mathematics", 2025, "P2", 89280),
    ]


def test_new_salary_and_layout_versions_do_not_change_reports(
    spark, loaded, data, changed
):
    for table in ("employee_salary_history", "course_layout_version"):
        new_version = {
            TABLE_SPECS[table].key: 99,
            "version_no": 3,
            "salary_hour": Decimal(1),
            "hp": Decimal(1),
        }
        data[table].append(data[table][1] | new_version)
    for report in (reports.report_total_hours, reports.report_instance_cost):
        assert collect_tuples(report(spark, changed())) == collect_tuples(
            report(spark, loaded)
        )


def test_unplanned_instance_has_formula_hours_but_no_cost(spark, data, changed):
    instances = data["course_instance"]
    instances.append(instances[0] | {"instance_id": "Z", "num_students": 1})
    hours = collect_last_column(reports.report_activity_hours(spark, changed()))
    assert hours[-2:] == parse_decimals("43.2 32.73")
    assert collect_last_column(reports.report_total_hours(spark, changed()))[
        -1
    ] == Decimal("75.93")
    assert reports.report_instance_cost(spark, changed()).count() == 3


def test_costs_are_rounded_before_aggregation(spark, data, changed):
    data["employee_salary_history"][0]["salary_hour"] = Decimal("0.50")
    overrides = {"salary_version_id": 1, "allocated_hours": Decimal("0.25")}
    tables = changed(allocation=[row | overrides for row in data["allocation"][:2]])
    assert collect_last_column(reports.report_instance_cost(spark, tables)) == [
        Decimal("0.26")
    ]


def test_allocation_cost_overflow_fails_job(spark, data, changed):
    data["employee_salary_history"][0]["salary_hour"] = Decimal(100000)
    data["allocation"][0] |= {
        "salary_version_id": 1,
        "allocated_hours": Decimal(100000),
    }
    with pytest.raises(ArithmeticException):
        reports.report_allocation_cost(spark, changed()).collect()
    assert (
        max(collect_last_column(reports.report_department_cost(spark, changed())))
        > 10**10
    )


def test_formulas_ignore_factor_and_require_coefficients(spark, data, changed):
    data["teaching_activity"][6]["factor"] = Decimal(2)
    data["teaching_activity"][1]["is_derived"] = True
    assert collect_last_column(reports.report_activity_hours(spark, changed()))[
        :6
    ] == parse_decimals("79 162.5 57.6 120 72 96")


def test_rescale_hours_follows_enrolment_and_rejects_overflow(data, changed):
    data["course_instance"][0]["num_students"] = 100_000_000
    change = rescale_hours(changed())
    assert sorted(collect_tuples(change.result)) == [
        (20, 79, 20_000_043),
        (21, 162.5, 72_500_032),
    ]
    rescaled_df = (
        change.replaced["allocation"]
        .filter("allocation_id >= 20")
        .orderBy("allocation_id")
    )
    assert collect_last_column(rescaled_df) == [20_000_043, 72_500_032]

    data["course_instance"][0]["num_students"] = 200_000_000
    with pytest.raises(
        ChangeRejectedError, match="allocation 21 cannot hold 145000032.00 hours"
    ):
        rescale_hours(changed())


def test_over_limit_report_uses_lowered_limit_and_is_empty_without_limit(
    spark, changed
):
    over_limit_df = reports.report_over_limit(
        spark, changed(allocation_rule=limit(7) + limit(1))
    )
    assert sorted(collect_tuples(over_limit_df)) == [
        (3, 2025, "P1", 2),
        (5, 2025, "P1", 2),
    ]
    assert reports.report_over_limit(spark, changed(allocation_rule=[])).isEmpty()


def test_move_limit_check_excludes_moved_allocation(changed):
    moves = feed(
        {
            "kind": "move",
            "allocation_id": allocation_id,
            "course_instance_id": instance_id,
        }
        for allocation_id, instance_id in [(17, C), (15, C), (18, A)]
    )
    review = review_moves(changed(allocation_rule=limit(1), allocation_request=moves))
    assert sorted(collect_tuples(review.result)) == [
        (1, "accepted", 1),
        (2, "over_limit", 2),
        (3, "accepted", 1),
    ]


def test_moves_that_exceed_limit_only_in_combination_are_reported(data, changed):
    data["employee"].append(data["employee"][0] | {"employee_id": 7})
    moves = feed(
        {"kind": "move", "allocation_id": n, "employee_id": 7} for n in (10, 15)
    )
    review = review_moves(changed(allocation_rule=limit(1), allocation_request=moves))
    assert {row.outcome for row in review.result.collect()} == {"accepted"}
    assert collect_tuples(review.replaced["pushed_over_limit"]) == [
        (7, 2025, "P1", 0, 2)
    ]


def test_deletes_only_employees_without_blocking_references(data, changed):
    for subordinate_index in (2, 5):
        data["employee"][subordinate_index]["supervisor_id"] = 2
    data["allocation"] = [row for row in data["allocation"] if row["employee_id"] > 2]
    departures = feed(
        {"kind": "leave", "employee_id": employee_id} for employee_id in (1, 2, 4)
    )
    assert sorted(
        collect_tuples(delete_employees(changed(staff_change=departures)).result)
    ) == [
        (1, "manager", 1, 0, 0),
        (2, "deleted", 0, 2, 2),
        (4, "has_allocations", 2, 0, 0),
    ]

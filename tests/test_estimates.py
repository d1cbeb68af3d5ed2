"""Tests for the error bounds of sketches, on data large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from rostra.plans import estimates
from tests.support import records, write_tables

TERMS = [(2024, "P4"), (2025, "P1"), (2025, "P2")]
INSTANCES = 45_000


@pytest.fixture(scope="module")
def facts():
    rng = Random(6)
    return [
        {
            "allocation_id": n,
            "employee_id": rng.choice([1, *rng.choices(range(60_000), k=2)])
            + n % 3 * 20_000,
            "course_instance_id": str(n % INSTANCES),
            "activity_id": rng.choice([1, 1, 2]) if n > 2 else 3,
            "salary_version_id": 1,
            "allocated_hours": Decimal(int(rng.expovariate(1e-3))) / 100,
            "study_year": TERMS[n % 3][0],
            "study_period": TERMS[n % 3][1],
        }
        for n in range(150_000)
    ]


@pytest.fixture(scope="module")
def folder(facts, tmp_path_factory):
    data = {
        "allocation": facts,
        "course_instance": [
            facts[n] | {"instance_id": str(n)} for n in range(INSTANCES)
        ],
        "employee_salary_history": [
            {"salary_version_id": 1, "salary_hour": Decimal(3)}
        ],
    }
    return write_tables(tmp_path_factory.mktemp("many"), data)


def group_records(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def test_headcounts_are_within_five_percent(spark, facts, folder):
    result = group_records(
        records(estimates.approx_teaching_headcount(spark, folder)), "level"
    )
    for level, columns in estimates.HEADCOUNT_LEVELS.items():
        exact, estimated = group_records(facts, *columns), group_records(
            result[level,], *columns
        )
        assert estimated.keys() == exact.keys()
        for key, (row,) in estimated.items():
            assert row["allocations"] == len(exact[key])
            for name, column in (
                ("employees", "employee_id"),
                ("instances", "course_instance_id"),
            ):
                exact_count = len({fact[column] for fact in exact[key]})
                assert row[name] == pytest.approx(exact_count, rel=0.05)


def test_cost_quantiles_are_within_rank_error(spark, facts, folder):
    exact = group_records(facts, "activity_id", "study_year")
    result = records(estimates.approx_cost_quantiles(spark, folder))
    assert len(result) == len(exact)
    for row in result:
        group = exact[row["activity_id"], row["study_year"]]
        costs = sorted(3 * fact["allocated_hours"] for fact in group)
        assert row["n"] == len(costs)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(costs, row[name]) + 1, bisect_right(costs, row[name]) + 1
            )
            assert any(
                abs(rank - q * len(costs)) <= 0.005 * len(costs) + 1 for rank in ranks
            )


def test_retention_error_is_within_five_percent_of_union_size(spark, facts, folder):
    by_term = group_records(facts, "study_year", "study_period")
    teachers = {
        term: {fact["employee_id"] for fact in rows} for term, rows in by_term.items()
    }
    result = sorted(estimates.approx_staff_retention(spark, folder).collect())
    assert [(row[:2], row[2:4]) for row in result] == list(combinations(TERMS, 2))
    for row in result:
        earlier = teachers[row[:2]]
        later = teachers[row[2:4]]
        tolerance = 0.05 * len(earlier | later)
        assert row.in_either == pytest.approx(len(earlier | later), abs=tolerance)
        assert row.in_both == pytest.approx(len(earlier & later), abs=tolerance)

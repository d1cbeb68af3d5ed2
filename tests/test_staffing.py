"""Tests that staffing proposals respect the workload limit and fill every assignable activity."""

from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from rostra.operators.matching import (
    assign_tasks,
    find_first_eligible_offers,
    rank_offers,
    match_with_exclusions,
    match_by_position,
)
from rostra.plans import rebalancing
from rostra.plans.rebalancing import rebalance_overloads
from rostra.plans.staffing import staff_open_activities
from rostra.sources import scratch
from tests import made_up
from tests.support import (
    to_multiset,
    sum_plan_metric,
    read_tables,
    records,
    make_records,
    collect_tuples,
    write_tables,
)


class StaffingModel:
    def __init__(self, folder):
        self.data = read_tables(folder)
        self.limit = min(
            row["max_instances_per_period"] for row in self.data["allocation_rule"]
        )
        self.staff = {row["employee_id"] for row in self.data["employee"]}
        instances = self.data["course_instance"]
        self.term = {
            row["instance_id"]: (row["study_year"], row["study_period"])
            for row in instances
        }
        self.course = {row["instance_id"]: row["course_code"] for row in instances}

    def held(self, allocations):
        assignments = defaultdict(set)
        for row in allocations:
            if (instance_id := row["course_instance_id"]) in self.term and row[
                "employee_id"
            ] is not None:
                assignments[row["employee_id"], self.term[instance_id]].add(instance_id)
        return assignments


def assert_valid_and_complete(model, proposals):
    allocations = model.data["allocation"]
    staffed_keys = {
        (row["course_instance_id"], row["activity_id"]) for row in allocations
    }
    activities = model.data["teaching_activity"]
    plannable_ids = {row["activity_id"] for row in activities if not row["is_derived"]}
    assert sorted(row["planned_activity_id"] for row in proposals) == sorted(
        row["planned_activity_id"]
        for row in model.data["planned_activity"]
        if row["planned_hours"] > 0
        and row["course_instance_id"] in model.term
        and row["activity_id"] in plannable_ids
        and (row["course_instance_id"], row["activity_id"]) not in staffed_keys
    )
    candidates_by_course = defaultdict(set)
    for row in allocations:
        if row["employee_id"] in model.staff:
            candidates_by_course[model.course.get(row["course_instance_id"])].add(
                row["employee_id"]
            )
    assignments = model.held(allocations + proposals)
    for row in proposals:
        instance_id = row["course_instance_id"]
        eligible_ids = {
            employee_id
            for employee_id in candidates_by_course[model.course[instance_id]]
            if len(assignments[employee_id, model.term[instance_id]] | {instance_id})
            <= model.limit
        }
        assert row["employee_id"] in (eligible_ids or {None})


def test_proposals_are_valid_and_complete(spark, data_dir):
    assert_valid_and_complete(
        StaffingModel(data_dir), records(staff_open_activities(spark, data_dir))
    )


def test_limited_capacity_is_fully_used_regardless_of_row_order(
    spark, tmp_path, settings
):
    data = made_up.campus(seed=3, size=4, limits=[2])
    data["allocation"] = [
        row for row in data["allocation"] if row["employee_id"] in range(3, 20)
    ]
    folder = write_tables(tmp_path / "one", data)
    proposals = records(staff_open_activities(spark, folder))
    assert_valid_and_complete(StaffingModel(folder), proposals)
    assert {row["employee_id"] is None for row in proposals} == {True, False}

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reversed_dir = write_tables(
        tmp_path / "two", {name: rows[::-1] for name, rows in data.items()}
    )
    assert to_multiset(staff_open_activities(spark, reversed_dir)) == to_multiset(
        proposals
    )


def test_pool_spanning_many_partitions_is_fully_matched_in_order(spark, spread_out):
    ids_df = spark.range(150_000).withColumn("pool", lit("hot"))
    tasks_df = ids_df.selectExpr("pool", "id AS task", "-id AS priority")
    offers_df = ids_df.selectExpr(
        "pool", "id AS employee_id", "id AS preference", "1 AS places"
    )
    matched_df = match_by_position(
        tasks_df, rank_offers(offers_df, tasks_df, ["pool"]), ["pool"]
    )
    assert to_multiset(matched_df.selectExpr("task + employee_id")) == {
        (149_999,): 150_000
    }


def test_finds_only_available_candidate_ranked_last_in_large_pool(spark):
    term_exprs = ["2025 AS study_year", "'P1' AS study_period"]
    tasks_df = spark.range(3).selectExpr(
        "'hot' AS pool", "id AS task", "id AS priority", *term_exprs
    )
    offers_df = spark.range(5000).selectExpr(
        "'hot' AS pool", "id AS employee_id", "id AS preference"
    )
    loads_df = spark.range(4999).selectExpr(
        "id AS employee_id", *term_exprs, "2L AS load"
    )
    assigned_df = assign_tasks(tasks_df, offers_df, loads_df, limit=2)
    assert sorted(collect_tuples(assigned_df.select("task", "employee_id"))) == [
        (0, 4999),
        (1, 4999),
    ]


def test_first_eligible_offer_skips_employees_excluded_from_site(spark):
    sites_df = spark.range(3).selectExpr("'p' AS pool", "id AS site")
    ranked_offers_df = spark.range(1, 61).selectExpr(
        "'p' AS pool", "id AS employee_id", "id AS turn"
    )
    exclusions_df = ranked_offers_df.selectExpr(
        "employee_id", "explode(array(1L, 2L)) AS site"
    )
    exclusions_df = exclusions_df.filter("site = 2 OR employee_id NOT IN (20, 50)")
    eligible_df = find_first_eligible_offers(
        sites_df, ranked_offers_df, exclusions_df, ["pool"]
    ).select("site", "employee_id")
    assert sorted(collect_tuples(eligible_df)) == [(0, 1), (1, 20)]


def test_tasks_with_only_excluded_offers_are_matched_to_later_offers(spark):
    tasks_df = spark.range(20).selectExpr(
        "'p' AS pool", "id AS task", "id AS priority", "0 AS site"
    )
    ranked_offers_df = spark.range(1, 61).selectExpr(
        "'p' AS pool", "id AS employee_id", "id AS turn"
    )
    exclusions_df = ranked_offers_df.filter("turn <= 30 OR turn = 32").selectExpr(
        "0 AS site", "employee_id"
    )
    matched_df = match_with_exclusions(
        tasks_df, ranked_offers_df, exclusions_df, ["pool"]
    )
    assert to_multiset(matched_df.selectExpr("employee_id - task")) == {(31,): 19}


def assert_rebalanced(model, proposals):
    """Assert that the proposals overload no employee and duplicate no activity assignment.

    Work without a recipient stays with its current employee, so also assert that no
    further valid move would reduce a remaining overload.
    """
    recipient_by_allocation = {
        row["allocation_id"]: row["to_employee_id"] for row in proposals
    }
    allocations = model.data["allocation"]
    initial_assignments = model.held(allocations)
    proposed_allocations = [
        row
        | {
            "employee_id": recipient_by_allocation.get(
                row["allocation_id"], row["employee_id"]
            )
        }
        for row in allocations
    ]
    proposed_assignments = model.held(proposed_allocations)
    assert all(
        len(proposed_assignments[key]) == model.limit
        for key in find_overloaded(model, initial_assignments)
    )
    assert not find_overloaded(model, proposed_assignments)

    final_allocations = [
        old if new["employee_id"] is None else new
        for old, new in zip(allocations, proposed_allocations)
    ]
    activities = defaultdict(dict)
    final_assignments = model.held(final_allocations)
    employees_by_activity = defaultdict(set)
    for row in final_allocations:
        activities[row["employee_id"], row["course_instance_id"]][
            row["activity_id"]
        ] = row
    assert sum(map(len, activities.values())) == len(allocations)
    salaried_ids = model.staff & {
        row["employee_id"] for row in model.data["employee_salary_history"]
    }
    assert set(recipient_by_allocation.values()) <= salaried_ids | {None}

    for row in allocations:
        employees_by_activity[row["activity_id"]].add(row["employee_id"])
    for employee_id, term in find_overloaded(model, final_assignments):
        for instance_id in final_assignments[employee_id, term]:
            _, main_activity_id = max(
                (row["allocated_hours"], key)
                for key, row in activities[employee_id, instance_id].items()
            )
            for candidate_id in salaried_ids & employees_by_activity[main_activity_id]:
                exceeds_limit = (
                    max(
                        len(final_assignments[candidate_id, term] | {instance_id}),
                        len(initial_assignments[candidate_id, term]),
                    )
                    > model.limit
                )
                assert (
                    exceeds_limit
                    or activities[candidate_id, instance_id].keys()
                    & activities[employee_id, instance_id].keys()
                )


def find_overloaded(model, assignments):
    return [
        key for key, instances in assignments.items() if len(instances) > model.limit
    ]


def test_rebalancing_moves_fewest_hours_and_resolves_all_overloads(spark, sample):
    model = StaffingModel(sample)
    moves = records(rebalance_overloads(spark, sample))
    assert_rebalanced(model, moves)
    assert all(row["to_employee_id"] is not None for row in moves)

    hours = Counter()
    for row in model.data["allocation"]:
        hours[row["employee_id"], row["course_instance_id"]] += row["allocated_hours"]
    expected_moved_hours = [
        amount
        for (employee_id, _), instances in model.held(model.data["allocation"]).items()
        for amount in sorted(
            hours[employee_id, instance_id] for instance_id in instances
        )[: -model.limit]
    ]
    moved_assignments = {
        (row["from_employee_id"], row["course_instance_id"]) for row in moves
    }
    assert sorted(hours[assignment] for assignment in moved_assignments) == sorted(
        expected_moved_hours
    )


def test_most_excess_work_is_reassigned_in_crowded_dataset(spark, crowded):
    moves = records(rebalance_overloads(spark, crowded))
    assert_rebalanced(StaffingModel(crowded), moves)
    assert sum(row["to_employee_id"] is not None for row in moves) > 0.8 * len(moves)


def test_work_lacks_recipient_only_if_no_employee_is_eligible(spark, tmp_path):
    data = made_up.campus(seed=1, limits=[1])
    data["employee"] = data["employee"][::2]
    folder = write_tables(tmp_path, data)
    moves = records(rebalance_overloads(spark, folder))
    assert_rebalanced(StaffingModel(folder), moves)
    assert {row["to_employee_id"] is None for row in moves} == {True, False}


def write_small_campus(folder, employees, allocations):
    """Write a minimal dataset with a limit of one instance per period.

    `employees` maps each employee ID to (skills, hourly rate), and `allocations`
    lists (employee ID, instance ID, activity ID, hours) tuples.
    """
    data = {
        "employee": [
            {"employee_id": n, "skill_set": skills}
            for n, (skills, _) in employees.items()
        ],
        "employee_salary_history": make_records(
            "employee_salary_history",
            *((n, n, 1, hourly_rate) for n, (_, hourly_rate) in employees.items()),
        ),
        "course_instance": make_records(
            "course_instance", *{(row[1], "C", 1, 2025, "P1") for row in allocations}
        ),
        "allocation": make_records(
            "allocation", *((hours, *key, 1, hours) for *key, hours in allocations)
        ),
        "allocation_rule": [{"max_instances_per_period": 1}],
    }
    return write_tables(folder, data)


def test_rebalancing_skips_conflicting_candidate_and_keeps_unassignable_work(
    spark, tmp_path
):
    employees = {1: ("optics", 500), 2: ("optics", 100), 3: ("optics", 300)}
    allocations = [(1, "x", 1, 50), (1, "y", 1, 5), (2, "x", 1, 7), (3, "x", 2, 8)]
    assert collect_tuples(
        rebalance_overloads(spark, write_small_campus(tmp_path, employees, allocations))
    ) == [(50, "x", 1, 1, 3, "on_instance", 50, 25000, 15000)]


def test_largest_moved_allocation_goes_to_cheapest_qualified_employee(spark, tmp_path):
    employees = {
        1: ("optics", 500),
        2: ("Ethics, Optics", 400),
        3: ("optics", 300),
        4: ("ethics", 10),
    }
    allocations = [(1, "large", 1, 90), (1, "medium", 1, 50), (1, "small", 1, 5)]
    assert sorted(
        collect_tuples(
            rebalance_overloads(
                spark, write_small_campus(tmp_path, employees, allocations)
            )
        )
    ) == [
        (5, "small", 1, 1, 2, "skill", 5, 2500, 2000),
        (50, "medium", 1, 1, 3, "skill", 50, 25000, 15000),
    ]


def test_reassignment_does_not_shuffle_unaffected_employees(
    spark, tmp_path, as_if_large, monkeypatch
):
    original_hand_over = rebalancing._hand_over
    original_written = scratch._written
    shuffle_counts = []

    def collect_and_record_shuffle(df):
        rows = collect_tuples(df)
        shuffle_counts.append(sum_plan_metric(df, "Exchange", "shuffleRecordsWritten"))
        return rows

    def spy_written(df, *args):
        collect_and_record_shuffle(df)
        return original_written(df, *args)

    def spy_hand_over(*args):
        monkeypatch.setattr(scratch, "_written", spy_written)
        return original_hand_over(*args)

    monkeypatch.setattr(rebalancing, "_hand_over", spy_hand_over)
    unaffected_ids = range(100, 3100)
    employees = {1: ("optics", 500), 2: ("optics", 400)} | {
        n: ("ethics", 10) for n in unaffected_ids
    }
    allocations = [
        (1, "large", 1, 90),
        (1, "small", 1, 5),
        *((n, str(n), 2, n) for n in unaffected_ids),
    ]
    moves = collect_and_record_shuffle(
        rebalance_overloads(spark, write_small_campus(tmp_path, employees, allocations))
    )
    assert moves == [(5, "small", 1, 1, 2, "skill", 5, 2500, 2000)]
    assert sum(shuffle_counts) < len(unaffected_ids) / 2

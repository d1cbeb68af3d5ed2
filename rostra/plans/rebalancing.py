"""Propose reassignments of excess work from overloaded employees to their colleagues."""

from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from rostra.functions.decimals import TOTAL_TYPE, count_or_zero
from rostra.functions.hours import compute_allocation_cost
from rostra.model.tables import EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators import matching
from rostra.operators.admission import (
    ASSIGNMENT_KEY,
    get_assignments,
    get_instance_terms,
    count_term_loads,
    get_workload_limit,
)
from rostra.operators.joins import lookup_join, union_all
from rostra.operators.ordering import top_n_per_group, add_group_row_number
from rostra.operators.sieves import (
    semi_join,
    build_bloom_condition,
    prefilter_by_keys,
    sparse_lookup,
)
from rostra.plans import views
from rostra.session import run_concurrently
from rostra.sources.scratch import materialize, short_lived_scratch
from rostra.sources.tables import Frames, Source, activities, open_tables

_INSTANCE_ID = "course_instance_id"

# A pool groups candidates by skill or activity experience. ``on`` identifies the instance they
# are all assigned to, or is empty for candidates with spare capacity in the term.
_POOL_KEY = ["pool", "on", *TERM_KEY]
# Skills are lowercased, so this prefix cannot collide with a skill name.
_EXPERIENCE_PREFIX = "Activity "


@dataclass(frozen=True)
class _PoolState:
    """Candidate pool ``members``, ``sizes`` and per-term counts of members at capacity (``full``).

    ``loads`` is append-only: an employee's load in a term is the sum of their rows.
    """

    members: DataFrame
    sizes: DataFrame
    full: DataFrame
    loads: DataFrame

    def loads_around(self, rows: DataFrame) -> DataFrame:
        """Return the current ``load`` for a superset of the employee-term keys in ``rows``."""
        filtered_loads = prefilter_by_keys(self.loads, rows.select(EMPLOYEE_TERM_KEY))
        return filtered_loads.groupBy(EMPLOYEE_TERM_KEY).agg(
            F.sum("load").alias("load")
        )

    def full_after(self, added_loads: DataFrame, limit: int) -> DataFrame:
        """Return ``full`` updated with the members that ``added_loads`` brought to capacity."""
        loads = self.loads_around(added_loads).join(
            added_loads, EMPLOYEE_TERM_KEY, "left_semi"
        )
        newly_full = _count_members_at_capacity(
            prefilter_by_keys(self.members, added_loads.select("employee_id")),
            loads,
            limit,
        )
        return (
            self.full.union(newly_full)
            .groupBy("pool", *TERM_KEY)
            .agg(F.sum("full").alias("full"))
        )


def rebalance_overloads(spark: SparkSession, source: Source) -> DataFrame:
    """Propose moves that bring overloaded employees within the limit, one row per allocation.

    To minimize disruption, an employee releases only as many instances as needed, choosing the
    reassignable ones with the fewest hours. Each is reassigned in full to a colleague who has a
    salary, is within the limit before and after the move, and would not get a duplicate activity.
    ``basis`` records why the colleague qualifies, in order of precedence:

    * ``on_instance``: has a required skill and already teaches on the instance;
    * ``skill``: has a required skill;
    * ``experience``: has done the work's main activity before.

    Within each basis, the tasks with the most hours go to the candidates with the lowest current
    pay. This minimizes cost within a pool and is greedy across pools. If none of an employee's
    remaining work can be reassigned, their excess is listed with a null ``to_employee_id``.
    """
    t = open_tables(spark, source)
    limit = get_workload_limit(t)
    assignments, staff = _materialize_concurrently(
        get_assignments(t), _get_staff_profiles(t)
    )
    loads = materialize(count_term_loads(assignments))
    overloads = materialize(
        loads.withColumn("excess", col("load") - limit).filter("excess > 0")
    )
    overloaded_assignments = materialize(
        sparse_lookup(assignments, overloads, EMPLOYEE_TERM_KEY, "inner")
    )
    candidate_allocations = prefilter_by_keys(
        t["allocation"], overloaded_assignments.select(ASSIGNMENT_KEY)
    )

    salaried_staff = staff.dropna(subset=["preference"])
    skill_members = salaried_staff.select(
        explode("skills").alias("pool"), "employee_id"
    )
    experience_members = (
        t["allocation"]
        .select(_experience_pool_name().alias("pool"), "employee_id")
        .distinct()
    )
    members = skill_members.union(experience_members).join(
        salaried_staff.drop("skills"), "employee_id"
    )
    members = add_group_row_number(
        members, ["pool"], ["preference", "employee_id"], "standing"
    )
    tasks, members = _materialize_concurrently(
        _build_tasks(candidate_allocations, overloaded_assignments), members
    )
    pool_sizes = members.groupBy("pool").agg(F.count("*").alias("members"))
    pool_sizes, full_counts = _materialize_concurrently(
        pool_sizes, _count_members_at_capacity(members, loads, limit)
    )

    bloom_condition = build_bloom_condition(t["allocation"], tasks.select(_INSTANCE_ID))
    colleagues = assignments.filter(bloom_condition).dropna(subset=EMPLOYEE_TERM_KEY)
    colleagues = lookup_join(colleagues, overloads, EMPLOYEE_TERM_KEY, "left_anti")
    slots = colleagues.join(tasks, _INSTANCE_ID, "left_semi")
    slots = slots.join(t["allocation"].filter(bloom_condition), ASSIGNMENT_KEY)
    needs = lookup_join(
        _get_task_pools(t, tasks, assignments, staff), pool_sizes, ["pool"], "left_semi"
    )
    needs, slots = _materialize_concurrently(
        needs, slots.select(*ASSIGNMENT_KEY, *TERM_KEY, "activity_id")
    )
    moves = _hand_over(
        needs, _PoolState(members, pool_sizes, full_counts, loads), slots, limit
    )
    unmoved_tasks = tasks.join(moves, "task", "left_anti")
    retained_tasks = top_n_per_group(
        unmoved_tasks, EMPLOYEE_TERM_KEY, ["priority", "task"], limit
    )
    return _build_allocation_proposals(
        t, candidate_allocations, tasks.join(retained_tasks, "task", "left_anti"), moves
    )


def _materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def _count_members_at_capacity(
    members: DataFrame, loads: DataFrame, limit: int
) -> DataFrame:
    """Count the members whose load is at or above ``limit``, per pool and term."""
    at_capacity = loads.filter(col("load") >= limit).join(members, "employee_id")
    return at_capacity.groupBy("pool", *TERM_KEY).agg(F.count("*").alias("full"))


def _hand_over(
    needs: DataFrame, pools: _PoolState, slots: DataFrame, limit: int
) -> DataFrame:
    """Reassign tasks iteratively until no overloaded employee has a reassignable task.

    ``needs`` has one row per task and pool; ``slots`` has the colleagues' activities on the tasks'
    instances. Each pass shuffles only the rows relevant to the remaining tasks, rather than all
    loads and members.
    """
    spark, moves = needs.sparkSession, []
    for seed in count():
        with short_lived_scratch(spark) as materialize_result:
            new_moves = materialize_result(
                _run_rebalance_pass(needs, pools, slots, limit, seed)
            )
            moves.append(new_moves)
            moved_counts = new_moves.groupBy("holder", *TERM_KEY).count()
            remaining = lookup_join(
                needs.join(new_moves, "task", "left_anti"),
                moved_counts,
                ["holder", *TERM_KEY],
            )
            remaining = remaining.withColumn(
                "excess", col("excess") - count_or_zero("count")
            )
            needs = materialize_result(
                remaining.filter(col("excess") > 0).drop("count")
            )
            if needs.isEmpty() or new_moves.isEmpty():
                return union_all(moves)
            new_slots = new_moves.select(
                *ASSIGNMENT_KEY, *TERM_KEY, explode("activities").alias("activity_id")
            )
            added_loads = materialize_result(
                count_term_loads(new_moves.join(slots, ASSIGNMENT_KEY, "left_anti"))
            )
            pools = replace(pools, loads=pools.loads.union(added_loads))
            updated_dfs = [
                pools.full_after(added_loads, limit),
                semi_join(slots.unionByName(new_slots), needs.select(_INSTANCE_ID)),
            ]
            full_counts, slots = run_concurrently(
                spark, [partial(materialize_result, df) for df in updated_dfs]
            )
            pools = replace(pools, full=full_counts)


def _run_rebalance_pass(
    needs: DataFrame, pools: _PoolState, slots: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the next batch of moves, which is empty only if no task can be reassigned."""
    task_activities = needs.select(
        "site", _INSTANCE_ID, explode("activities").alias("activity_id")
    ).distinct()
    conflicts = (
        slots.join(task_activities, [_INSTANCE_ID, "activity_id"])
        .select("site", *ASSIGNMENT_KEY)
        .distinct()
    )
    instance_members = (
        slots.drop("activity_id")
        .distinct()
        .join(pools.loads_around(slots), EMPLOYEE_TERM_KEY)
    )
    instance_members = instance_members.join(
        prefilter_by_keys(pools.members, slots.select("employee_id")), "employee_id"
    )
    required_keys = needs.select(_INSTANCE_ID, "pool")
    instance_members = prefilter_by_keys(instance_members, required_keys).join(
        required_keys, required_keys.columns, "left_semi"
    )
    instance_members, conflicts = _materialize_concurrently(
        instance_members.drop("standing"), conflicts
    )
    options = _select_tasks_to_release(
        materialize(
            _find_feasible_options(needs, pools, instance_members, conflicts, limit)
        ),
        limit,
    )

    # The deepest rank needed in a pool is at most its task count plus the members to be skipped.
    max_rank = (F.count("*") + F.max("passed_over")).alias("reach")
    open_pools = materialize(
        options.filter(col("on") == "").groupBy(_POOL_KEY).agg(max_rank)
    )
    available = sparse_lookup(pools.members, open_pools, ["pool"], "inner")
    available = available.filter(col("standing") <= col("reach")).withColumn(
        "places", lit(limit)
    )
    available = materialize(available.select(*_POOL_KEY, *matching.OFFER_COLUMNS))
    available = materialize(
        matching.with_room(available, pools.loads_around(available))
    )
    offers = union_all(
        [
            instance_members.withColumns(
                {"on": _instance_key_suffix(), "places": lit(1)}
            ),
            available,
        ]
    )
    ranked_offers = matching.rank_offers(offers, options, _POOL_KEY, seed)
    options = options.drop("excess", "passed_over", "rank")
    return _match_cheapest_candidates(
        options, ranked_offers, conflicts.drop(_INSTANCE_ID), limit
    )


def _find_feasible_options(
    needs: DataFrame,
    pools: _PoolState,
    instance_members: DataFrame,
    conflicts: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the ``needs`` rows that have an eligible candidate, with ``basis`` and its ``rank``.

    Comparing counts is sufficient: at least one pool member who is already on the instance or has
    spare capacity must be free of conflicts with the task.
    """
    has_capacity = col("load") < limit
    member_counts = instance_members.groupBy(_INSTANCE_ID, "pool").agg(
        F.count("*").alias("present")
    )
    conflict_counts = conflicts.join(instance_members, ASSIGNMENT_KEY).groupBy(
        "site", "pool"
    )
    conflict_counts = conflict_counts.agg(
        F.count("*").alias("clashing"), count_if(has_capacity).alias("with_room")
    )

    df = lookup_join(
        lookup_join(needs, member_counts, [_INSTANCE_ID, "pool"]),
        conflict_counts,
        ["site", "pool"],
    )
    df = lookup_join(
        lookup_join(df, pools.sizes, ["pool"], "inner"), pools.full, ["pool", *TERM_KEY]
    )
    has_instance_candidate = count_or_zero("present") > count_or_zero("clashing")
    ineligible_count = count_or_zero("full") + count_or_zero("with_room")
    is_experience = col("pool").startswith(_EXPERIENCE_PREFIX)
    basis = (
        when(is_experience, "experience")
        .when(has_instance_candidate, "on_instance")
        .otherwise("skill")
    )
    return df.filter(
        has_instance_candidate | (col("members") > ineligible_count)
    ).select(
        *needs.columns,
        ineligible_count.alias("passed_over"),
        when(has_instance_candidate, _instance_key_suffix()).otherwise("").alias("on"),
        basis.alias("basis"),
        (2 * is_experience.cast("int") - has_instance_candidate.cast("int")).alias(
            "rank"
        ),
    )


def _instance_key_suffix() -> Column:
    return concat(lit(":"), _INSTANCE_ID)


def _select_tasks_to_release(options: DataFrame, limit: int) -> DataFrame:
    """Return the best-ranked options for each holder's ``excess`` tasks with the fewest hours."""
    holder_key = ["holder", *TERM_KEY]
    best_rank = F.min("rank").alias("rank")
    movable_tasks = options.groupBy(*holder_key, "excess", "task", "priority").agg(
        best_rank
    )
    largest_tasks = top_n_per_group(
        movable_tasks, holder_key, ["priority", "task"], limit, "place"
    )
    largest_tasks = lookup_join(
        largest_tasks, movable_tasks.groupBy(holder_key).count(), holder_key
    )
    retained_tasks = largest_tasks.filter(col("place") <= col("count") - col("excess"))
    released_tasks = movable_tasks.join(retained_tasks, "task", "left_anti")
    return materialize(options.join(released_tasks, ["task", "rank"], "left_semi"))


def _match_cheapest_candidates(
    options: DataFrame, ranked_offers: DataFrame, exclusions: DataFrame, limit: int
) -> DataFrame:
    """Match each task to its cheapest candidate.

    A candidate gets at most one task per instance and never exceeds their capacity.
    """
    matches = matching.match_with_exclusions(
        options, ranked_offers, exclusions, _POOL_KEY
    )
    cheapest_matches = top_n_per_group(
        matches, ["task"], ["late", "preference", "employee_id"]
    )
    deduplicated = top_n_per_group(
        cheapest_matches, ASSIGNMENT_KEY, ["late", "priority", "task"]
    )
    is_on_instance = col("on") != ""
    accepted = matching.enforce_capacity(
        deduplicated.filter(~is_on_instance), limit
    ).union(deduplicated.filter(is_on_instance))
    return accepted.select(
        "task",
        "holder",
        *ASSIGNMENT_KEY,
        *TERM_KEY,
        "activities",
        "basis",
        "preference",
    )


def _build_tasks(allocation: DataFrame, held: DataFrame) -> DataFrame:
    """Build one ``task`` per assignment, with its ``activities`` and main activity.

    ``priority`` is the negated total hours, so the largest tasks sort first.
    """
    return (
        allocation.join(held, ASSIGNMENT_KEY)
        .groupBy(*ASSIGNMENT_KEY, *TERM_KEY)
        .agg(
            F.min("allocation_id").alias("task"),
            (-F.sum("allocated_hours")).alias("priority"),
            sort_array(collect_set("activity_id")).alias("activities"),
            F.max(struct("allocated_hours", "activity_id"))["activity_id"].alias(
                "activity_id"
            ),
            first("excess").alias("excess"),
        )
    )


def _experience_pool_name() -> Column:
    return concat(lit(_EXPERIENCE_PREFIX), "activity_id")


def _get_staff_profiles(t: Frames) -> DataFrame:
    """Return each employee's parsed ``skills``, with current pay as the ``preference`` sort key."""
    parsed_skills = transform(
        split(lower("skill_set"), r"[,;\n]"), lambda skill: trim(skill)
    )
    return (
        t["employee"]
        .join(views.current_pay(t), "employee_id", "left")
        .select(
            "employee_id",
            array_distinct(array_remove(parsed_skills, "")).alias("skills"),
            col("current_pay").alias("preference"),
        )
    )


def _get_task_pools(
    t: Frames, tasks: DataFrame, held: DataFrame, staff: DataFrame
) -> DataFrame:
    """Explode ``tasks`` into one row per qualifying skill or experience ``pool``.

    The qualifying skills are the main activity's name and the current ``holder``'s skills. If the
    holder lists none (e.g. a pool account), fall back to the most common skill among the course's
    teachers. Tasks with the same ``site`` conflict with the same colleagues.
    """
    skills = staff.select("employee_id", "skills")
    courses = get_instance_terms(t, "course_code").drop(*TERM_KEY)
    most_common_skills = (
        held.join(courses, _INSTANCE_ID)
        .join(skills, "employee_id")
        .select("course_code", explode("skills").alias("skill"))
        .groupBy("course_code", "skill")
        .count()
        .groupBy("course_code")
        .agg(array(F.max(struct("count", "skill"))["skill"]).alias("typical"))
    )
    enriched_tasks = (
        lookup_join(
            tasks.join(courses, _INSTANCE_ID), most_common_skills, ["course_code"]
        )
        .join(skills, "employee_id", "left")
        .join(activities(t), "activity_id", "left")
    )
    required_skills = coalesce(
        when(size("skills") > 0, col("skills")), "typical", array()
    )
    pools = array_union(
        required_skills, array(lower("activity_name"), _experience_pool_name())
    )
    conflict_key = concat(
        col("activities").cast("string"), _instance_key_suffix()
    ).alias("site")
    needs = enriched_tasks.select(
        *tasks.columns, conflict_key, explode(array_compact(pools)).alias("pool")
    )
    return needs.withColumnRenamed("employee_id", "holder").drop("activity_id")


def _build_allocation_proposals(
    t: Frames, allocation: DataFrame, released_tasks: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return released allocations with their new assignee and cost before and after the move.

    ``cost_before`` uses the pinned salary version; ``cost_after`` uses the assignee's current pay.
    """
    assignee_id = col("employee_id").alias("to_employee_id")
    pinned_salaries = prefilter_by_keys(
        t["employee_salary_history"], allocation.select("salary_version_id")
    )
    return (
        allocation.join(released_tasks.select(*ASSIGNMENT_KEY, "task"), ASSIGNMENT_KEY)
        .join(moves.select("task", assignee_id, "basis", "preference"), "task", "left")
        .join(pinned_salaries.drop("employee_id"), "salary_version_id", "left")
        .select(
            "allocation_id",
            _INSTANCE_ID,
            "activity_id",
            col("employee_id").alias("from_employee_id"),
            "to_employee_id",
            "basis",
            "allocated_hours",
            compute_allocation_cost().cast(TOTAL_TYPE).alias("cost_before"),
            compute_allocation_cost("preference").cast(TOTAL_TYPE).alias("cost_after"),
        )
    )

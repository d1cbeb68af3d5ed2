"""Graph queries over the supervisor hierarchy and the co-teaching network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rostra.functions.decimals import TOTAL_TYPE, count_or_zero, total_or_zero
from rostra.model.tables import EMPLOYEE_TERM_KEY, TERM_KEY
from rostra.operators.admission import get_assignments
from rostra.operators.components import connected_components
from rostra.operators.hierarchy import ascend
from rostra.operators.joins import flag_present, lookup_join, with_group_totals
from rostra.plans import views
from rostra.sources.scratch import materialize
from rostra.sources.tables import Frames, Source, open_tables


def supervisor_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's top-level supervisor and depth, flagging cycles and broken chains.

    A chain is ``rooted`` if its top employee has no supervisor and ``broken`` if that employee's
    supervisor does not exist. Members of a cycle are ``in_loop``, and their other descendants are
    ``below_loop``.
    """
    edges = _get_supervisor_edges(open_tables(spark, source))
    roots = edges.filter(col("parent").isNull()).select(col("node").alias("top"))
    status = (
        when(col("in_loop"), "in_loop")
        .when(col("top").isNull(), "below_loop")
        .when(col("is_root"), "rooted")
        .otherwise("broken")
    )
    return flag_present(ascend(edges).ends(), roots, "is_root").select(
        col("node").alias("employee_id"),
        status.alias("status"),
        col("top").alias("top_employee_id"),
        col("depth").cast("int").alias("depth"),
    )


def supervisor_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up headcount, hours and cost over each employee and their direct and indirect reports.

    Members of a supervision cycle are all descendants of each other, so they share one team.
    """
    tables = open_tables(spark, source)
    edges = _get_supervisor_edges(tables)
    allocation_totals = (
        views.price_allocations(tables)
        .groupBy(col("employee_id").alias("node"))
        .agg(F.sum("allocated_hours").alias("hours"), F.sum("cost").alias("cost"))
    )
    employee_totals = materialize(
        edges.select("node").join(allocation_totals, "node", "left")
    )
    wide_decimal = "decimal(38,2)"
    team_totals = ascend(edges).sums_below(
        employee_totals.select(
            "node",
            lit(1).cast(wide_decimal).alias("team_size"),
            total_or_zero("hours").cast(wide_decimal).alias("team_hours"),
            total_or_zero("cost").cast(wide_decimal).alias("team_cost"),
        )
    )
    return team_totals.join(employee_totals, "node").select(
        col("node").alias("employee_id"),
        col("team_size").cast("long").alias("team_size"),
        total_or_zero("cost").alias("own_cost"),
        col("team_hours").cast(TOTAL_TYPE).alias("team_hours"),
        col("team_cost").cast(TOTAL_TYPE).alias("team_cost"),
    )


def co_teaching_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each term's instances into connected components linked by shared teachers.

    Groups have no teacher in common, so they can be restaffed independently. Each of a teacher's
    instances is linked to the one with the lowest id rather than pairwise, which yields the same
    components with one edge per assignment.
    """
    tables = open_tables(spark, source)
    min_instance_id = F.min("course_instance_id").alias("dst")
    assignments = with_group_totals(
        materialize(get_assignments(tables)), EMPLOYEE_TERM_KEY, min_instance_id
    )
    edges = materialize(
        assignments.groupBy(col("course_instance_id").alias("src"), "dst").count()
    )
    # Each teacher contributes exactly one self-loop per term, so self-loops give the teacher count.
    teacher_counts = edges.filter(col("src") == col("dst")).select("src", "count")
    members = materialize(
        tables["course_instance"]
        .join(
            connected_components(edges).toDF("instance_id", "component"),
            "instance_id",
            "left",
        )
        .join(teacher_counts.toDF("instance_id", "teachers"), "instance_id", "left")
        .withColumn("group", coalesce("component", "instance_id"))
        .select("instance_id", *TERM_KEY, "group", "teachers")
    )
    groups = members.groupBy("group").agg(
        F.min("instance_id").alias("group_id"),
        count("*").alias("group_instances"),
        count_or_zero(F.sum("teachers")).alias("group_employees"),
    )
    return lookup_join(members, groups, ["group"]).drop("group", "teachers")


def _get_supervisor_edges(tables: Frames) -> DataFrame:
    return (
        tables["employee"].select("employee_id", "supervisor_id").toDF("node", "parent")
    )

"""Tests for the physical plans Spark produces when automatic broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from rostra import open_tables
from rostra.catalog import all_queries
from rostra.jobs.store import create_store
from rostra.model.tables import EXPORT_TABLES
from rostra.operators import constraints
from rostra.operators.admission import get_assignments
from rostra.operators.joins import with_group_totals
from rostra.operators.moves import filter_to_affected_employees
from rostra.plans import finance, reports
from rostra.sources import tables
from tests.support import (
    to_multiset,
    expected,
    sum_plan_metric,
    make_records,
    write_tables,
)
from tests.worked_example import feed

COLUMNS_OF_FIXED_TABLES = {
    *EXPORT_TABLES["teaching_activity"].columns,
    "has_formula",
    "study_period",
}
LAZY_MODULES = ("reports", "audits", "quality", "finance", "estimates")
LAZY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.removeprefix("rostra.plans.") in LAZY_MODULES
}


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cartesian_product_python_udf_or_unbounded_broadcast(
    spark, sample, plan_of, name
):
    plan = plan_of(LAZY_QUERIES[name](spark, sample))
    assert not re.findall("Cartesian|NestedLoop|Python|InArrow", plan)
    for columns in re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan):
        assert set(re.findall(r"(\w+)#", columns)) <= COLUMNS_OF_FIXED_TABLES


def test_activity_table_above_size_limit_is_not_broadcast(
    spark, sample, plan_of, monkeypatch
):
    assert "Broadcast" in plan_of(reports.planned_hours(spark, sample))
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in plan_of(reports.planned_hours(spark, sample))


@pytest.mark.parametrize(
    "name", ["derived_hours", "report_total_hours", "hours_at_latest_layout"]
)
def test_hours_are_unchanged_when_formulas_exceed_broadcast_limit(
    spark, crowded, monkeypatch, name
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
    assert to_multiset(all_queries()[name](spark, crowded)) == to_multiset(
        expected(crowded, name)
    )


def test_course_filter_is_pushed_down_to_both_scans(spark, sample, plan_of):
    plan = plan_of(reports.report_course_versions(spark, sample, "AB1"))
    assert len(re.findall(r"PushedFilters:.*EqualTo\(course_code,AB1\)", plan)) == 2


def test_department_cost_report_scans_each_table_once_with_column_pruning(
    spark, sample, plan_of
):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(reports.report_department_cost(spark, sample))
    )
    assert len(read_schemas) == 5
    assert "struct<employee_id:bigint,department_id:bigint>" in read_schemas


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        finance.top_cost_instances(spark, sample)
    )


def test_bucketed_fact_tables_are_not_shuffled_by_instance(
    spark, sample, plan_of, tmp_path
):
    create_store(spark, sample, tmp_path, buckets=4)
    shuffle_key_pattern = re.compile(r"hashpartitioning\([^)]*?(\w*instance_id)")
    # Instances must be repartitioned by instance_id after the join to their layouts;
    # the bucketed planned-activity rows need no shuffle.
    expected_shuffles = {
        "report_total_hours": ["instance_id"],
        "report_department_cost": [],
        "report_over_limit": [],
    }
    for name, shuffle_keys in expected_shuffles.items():
        assert "course_instance_id" in shuffle_key_pattern.findall(
            plan_of(LAZY_QUERIES[name](spark, sample))
        )
        assert (
            shuffle_key_pattern.findall(plan_of(LAZY_QUERIES[name](spark, tmp_path)))
            == shuffle_keys
        )
        assert to_multiset(LAZY_QUERIES[name](spark, tmp_path)) == to_multiset(
            expected(sample, name)
        )


def test_group_totals_use_skew_join_for_hot_key(spark, settings, plan_of):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    with_totals_df = with_group_totals(skewed_df, ["key"], count("*").alias("size"))
    summary_df = with_totals_df.agg(F.max("size"), F.sum("id"))
    assert summary_df.collect()[0][0] == 20_000
    assert "skew=true" in plan_of(summary_df)


def test_allocations_of_unaffected_employees_are_not_shuffled(spark, tmp_path):
    data = {
        "course_instance": make_records("course_instance", ("x", "C", 1, 2025, "P1")),
        "allocation": make_records("allocation", *((n, n, "x") for n in range(5000))),
        "allocation_request": feed(
            [{"kind": "move", "allocation_id": 3, "employee_id": 4}]
        ),
    }
    input_tables = open_tables(spark, write_tables(tmp_path, data))
    assignments_df = get_assignments(
        filter_to_affected_employees(input_tables, input_tables["allocation_request"])
    )
    assert sorted(row.employee_id for row in assignments_df.collect()) == [3, 4]
    assert sum_plan_metric(assignments_df, "Exchange", "shuffleRecordsWritten") == 2


@pytest.mark.parametrize("copies", [0, 20_000])
def test_uniqueness_check_limits_keys_per_task(spark, monkeypatch, copies):
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 1000)
    df = spark.range(20_000 + copies).selectExpr("if(id < 20000, id % 10000, 0) AS key")
    duplicates_df = constraints.check_unique(["key"], rows=df).withColumn(
        "task", spark_partition_id()
    )
    duplicates = duplicates_df.collect()
    expected_counts = {str(key): 2 for key in range(10_000)} | {"0": 2 + copies}
    assert sorted((row.key_value, row.rows) for row in duplicates) == sorted(
        expected_counts.items()
    )
    assert max(to_multiset(row.task for row in duplicates).values()) <= 1000
    assert sum_plan_metric(duplicates_df, "Exchange", "shuffleRecordsWritten") < 21_000

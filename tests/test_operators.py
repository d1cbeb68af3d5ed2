"""Tests comparing the generic operators with brute-force results on heavily partitioned input."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DecimalType

from rostra import Tables
from rostra.functions.decimals import divide_to_hundredths, parse_decimal
from rostra.model.tables import (
    DEPARTMENT,
    FOREIGN_KEYS,
    MANAGER_REQUIRED,
    STORE_TABLES,
    TEACHING_ACTIVITY,
)
from rostra.operators import constraints, inserts
from rostra.operators.components import connected_components
from rostra.operators.hierarchy import ascend
from rostra.operators.joins import MAX_SHARED_ARRAY_ROWS, cross_join_lookup
from rostra.operators.ordering import (
    top_n_per_group,
    add_global_row_number,
    add_running_aggregate,
    add_previous_row,
)
from rostra.operators.ranges import add_min_within_range
from rostra.operators.sequential import MAX_GROUP_ROWS_SETTING
from rostra.plans.networks import co_teaching_groups
from rostra.sources.tables import create_literal_table
from tests import made_up
from tests.row_by_row import MAX_AMOUNT, number
from tests.support import to_multiset, read_tables, collect_tuples

few_examples = example_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def create_df(spark, rows, columns):
    rows = Random(0).sample(rows, len(rows))
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


def reference_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, frozenset(merged))
    return component_by_node


@few_examples
@given(st.lists(st.text("0159.- e", max_size=14), min_size=30, max_size=60))
def test_parse_decimal_matches_reference_parser(spark, texts):
    texts = (
        texts
        + made_up.UNPARSEABLE_NUMBERS
        + made_up.BOUNDARY_NUMBERS
        + ["0" * 50 + "1.004" + "9" * 50]
    )
    df = create_df(spark, [(text,) for text in texts], "text")
    parsed_df = df.select("text", parse_decimal("text", DecimalType(10, 2)))
    assert dict(collect_tuples(parsed_df)) == {
        text: number(text, -MAX_AMOUNT, MAX_AMOUNT) for text in texts
    }


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**12)), min_size=30
    )
)
def test_division_avoids_double_rounding(spark, pairs):
    pairs = pairs + [(1, 200), (-1, 200), (10**9 - 1, 200 * 10**9)]
    df = create_df(spark, pairs, "a b")
    quotient = divide_to_hundredths(col("a").cast("decimal(20,2)"), col("b"))
    for a, b, result in collect_tuples(df.select("a", "b", quotient)):
        hundredths = int(abs(Fraction(a, b)) * 100 + Fraction(1, 2))
        assert result * 100 == (hundredths if a >= 0 else -hundredths)


def test_global_row_numbers_are_consecutive_and_ordered(spark, spread_out):
    keys = sorted(Random(1).sample(range(-(2**40), 2**40), 2000))
    numbered_df = add_global_row_number(
        create_df(spark, [(k,) for k in keys], "k"), ["k"], "id", 50, col("k") > 0
    )
    expected_ids = dict(zip((key for key in keys if key > 0), range(51, 3000)))
    assert dict(collect_tuples(numbered_df)) == {
        key: expected_ids.get(key) for key in keys
    }


def test_running_aggregate_and_previous_row_span_partitions_of_skewed_group(
    spark, spread_out
):
    rng = Random(2)
    groups = rng.choices([7] * 60 + [*range(30)], k=3000)
    rows = [(group, n, rng.randrange(9)) for n, group in enumerate(groups)]
    result_df = add_running_aggregate(
        create_df(spark, rows, "g n v"), ["g"], ["n"], "total", F.sum, col("v")
    )
    result_df = add_previous_row(result_df, ["g"], ["n"], "before", ["n"]).select(
        "n", "total", "before.n"
    )
    expected_rows = []
    for group in range(30):
        _, sort_keys, values = zip(*[row for row in rows if row[0] == group])
        expected_rows += zip(sort_keys, accumulate(values), (None, *sort_keys))
    assert sorted(collect_tuples(result_df)) == sorted(expected_rows)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, spread_out, count):
    df = spark.range(3000).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [desc("id")], count, "position").select(
        "id", "position"
    )
    assert dict(collect_tuples(top_df)) == {
        2999 - n: n // 2 + 1 for n in range(2 * count)
    }


def test_min_within_range_matches_brute_force(spark, spread_out):
    rng = Random(3)
    probes, candidates = (
        [(rng.choice("aab"), rng.randrange(-400, 400), n) for n in range(count)]
        for count in (600, 150)
    )
    result_df = add_min_within_range(
        create_df(spark, probes, "k at n"),
        create_df(spark, candidates, "k at v"),
        ["k"],
        "at",
        7,
        "v",
    )
    assert dict(collect_tuples(result_df.select("n", "v"))) == {
        n: min(
            (
                v
                for k, candidate_pos, v in candidates
                if k == key and abs(candidate_pos - probe_pos) <= 7
            ),
            default=None,
        )
        for key, probe_pos, n in probes
    }


def test_connected_components_on_path_star_and_random_graphs(
    spark, spread_out, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = Random(4)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_df(spark, edges, "src dst"), 100)
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        reference_connected_components(edges).values()
    )


def test_co_teaching_groups_match_connected_components_per_term(spark, data_dir):
    data = read_tables(data_dir)
    instances = data["course_instance"]
    terms = {
        row["instance_id"]: (row["study_year"], row["study_period"])
        for row in instances
    }
    pairs = {
        (row["course_instance_id"], row["employee_id"]) for row in data["allocation"]
    }
    components = reference_connected_components(
        (instance, (employee, terms[instance]))
        for instance, employee in pairs
        if instance in terms
    )
    expected_rows = []
    for instance, term in terms.items():
        component = components.get(instance, {instance})
        instance_nodes = [node for node in component if node in terms]
        expected_rows.append(
            (
                instance,
                *term,
                min(instance_nodes),
                len(instance_nodes),
                len(component) - len(instance_nodes),
            )
        )
    assert to_multiset(co_teaching_groups(spark, data_dir)) == to_multiset(
        expected_rows
    )


def test_hierarchy_traversal_handles_deep_chains_and_long_cycles(spark):
    parents = {n: n + 1 for n in range(300)} | {300: None, 301: 999, 302: 302}
    parents |= {n: 400 + (n + 1) % 50 for n in range(400, 450)}
    parents |= {n: n + 1 for n in range(350, 400)}
    traversal = ascend(create_df(spark, list(parents.items()), "node parent"))
    endpoints = {row.node: row for row in traversal.ends().collect()}
    assert [(endpoints[n].top, endpoints[n].depth) for n in (0, 300, 301)] == [
        (300, 300),
        (300, 0),
        (301, 0),
    ]
    assert {node for node, row in endpoints.items() if row.in_loop} == {
        302,
        *range(400, 450),
    }
    assert {endpoints[node].loop for node in range(350, 450)} == {400}

    subtree_sizes = dict(
        collect_tuples(
            traversal.sums_below(
                create_df(spark, [(n, 1) for n in parents], "node size")
            )
        )
    )
    expected_sizes = {n: n + 1 for n in range(301)} | {
        n: n - 349 for n in range(350, 400)
    }
    assert subtree_sizes == expected_sizes | {301: 1, 302: 1} | dict.fromkeys(
        range(400, 450), 100
    )


@pytest.mark.parametrize("max_group_rows", [1000, 150])
def test_row_rejected_on_one_unique_key_does_not_reserve_the_other(
    spark, settings, max_group_rows
):
    settings({MAX_GROUP_ROWS_SETTING: max_group_rows})
    rng = Random(5)
    chained_keys = [(n // 2, (n + 1) // 2) for n in range(200)]
    random_keys = [
        tuple(rng.choice([None, *range(500, 560)]) for _ in "ab") for _ in range(200)
    ]
    rows = [
        (seq, *key_values) for seq, key_values in enumerate(chained_keys + random_keys)
    ]
    used_keys = {("a", 500), ("b", 501)}
    expected_rows = []
    for seq, a, b in rows:
        row_keys = {key for key in (("a", a), ("b", b)) if key[1] is not None}
        if not row_keys & used_keys:
            used_keys |= row_keys
            expected_rows.append((seq, a, b))
    existing_df = create_df(spark, [(500, 501)], "a b")
    unique_keys = [["a"], ["b"]]
    accepted_df = inserts.select_first_writers(
        create_df(spark, rows, "seq a b"), existing_df, unique_keys
    )
    assert to_multiset(accepted_df) == to_multiset(expected_rows)


def test_inserts_skip_key_conflicts_and_treat_nulls_as_distinct(spark):
    existing_df = create_literal_table(spark, [(4, "Art", 1)], DEPARTMENT)
    new_rows = [
        (1, "Art", 2),
        (2, "Law", 1),
        (3, "Law", None),
        (4, "Zoo", None),
        (5, "Zoo", 2),
    ]
    incoming_df = create_df(spark, new_rows, "seq department_name manager_employee_id")
    for unique_keys, expected_seqs in (
        (DEPARTMENT.unique, [3, 4]),
        ([["manager_employee_id"]], [1, 3, 4]),
    ):
        accepted_df = inserts.drop_conflicting_rows(
            incoming_df, existing_df, unique_keys
        )
        assert sorted(row.seq for row in accepted_df.collect()) == expected_seqs


def test_default_applies_only_to_omitted_columns(spark):
    df = spark.sql("SELECT '7' AS activity_id, 'Lab' AS activity_name, 2.405 AS factor")
    assert collect_tuples(inserts.conform_to_spec(df, TEACHING_ACTIVITY)) == [
        (7, "Lab", Decimal("2.41"), False)
    ]
    explicit_null_df = inserts.conform_to_spec(
        df.withColumn("is_derived", lit(None)), TEACHING_ACTIVITY
    )
    assert explicit_null_df.first().is_derived is None


def test_update_expressions_use_original_values(spark):
    df = create_df(spark, [(1, 2), (4, 3), (None, 5)], "a b")
    swapped_df = inserts.update_where(df, df.a < df.b, {"a": df.b, "b": df.a})
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (4, 3), (None, 5)])


def test_row_checks_handle_column_types_that_differ_from_schema(spark):
    df = spark.sql(
        "VALUES (1, 'Lab', 10000.0, false), (2, NULL, 0.0, true), (3, '', NULL, true) "
        "AS t(activity_id, activity_name, factor, is_derived)"
    )
    violations_df = constraints.check_rows(df, TEACHING_ACTIVITY)
    assert sorted(
        collect_tuples(violations_df.select("row_key", "column_name", "problem"))
    ) == [
        ("1", "factor", "overflow"),
        ("2", "activity_name", "missing"),
        ("2", "factor", "out_of_range"),
        ("3", "factor", "missing"),
    ]


@pytest.mark.parametrize(
    ("table", "column", "fine", "broken"),
    [
        ("study_period", "quarter_num", [1, 4], [0, 5]),
        ("course_instance", "study_year", [2000, 2100], [1999, 2101]),
        ("course_instance", "num_students", [0], [-1]),
        ("course_layout_version", "hp", [Decimal("0.1")], [Decimal(0)]),
        ("course_layout_version", "min_students", [0], [-1]),
        ("course_layout_version", "max_students", [10], [9]),
        ("employee_salary_history", "salary_hour", [Decimal("0.01")], [Decimal(0)]),
        ("teaching_activity", "factor", [Decimal("0.01")], [Decimal(0)]),
        ("planned_activity", "planned_hours", [Decimal(0)], [Decimal("-0.01")]),
        ("allocation", "allocated_hours", [Decimal(0)], [Decimal("-0.01")]),
        ("allocation_rule", "max_instances_per_period", [1], [0]),
    ],
)
def test_range_constraints_at_boundary_values(spark, table, column, fine, broken):
    spec = STORE_TABLES[table]
    rows = [{"min_students": 10, column: value} for value in (*fine, *broken, None)]
    df = create_literal_table(spark, [map(row.get, spec.columns) for row in rows], spec)
    violations = constraints.check_rules(df, spec).collect()
    assert to_multiset(
        (row.column_name, Decimal(row.value)) for row in violations
    ) == to_multiset((column, value) for value in broken)


def test_new_constraint_is_validated_against_existing_rows(spark):
    tables = Tables(
        spark,
        {
            "department": create_literal_table(
                spark, [(1, "Art", None), (2, "Law", 8)], DEPARTMENT
            ),
            "employee": create_literal_table(spark, [], STORE_TABLES["employee"]),
        },
    )
    for constraint, expected_key in ((MANAGER_REQUIRED, "1"), (FOREIGN_KEYS[0], "2")):
        assert [
            row.row_key
            for row in constraints.find_constraint_violations(
                tables, constraint
            ).collect()
        ] == [expected_key]


@pytest.mark.parametrize("size", [0, 5, MAX_SHARED_ARRAY_ROWS + 1])
def test_cross_join_lookup_returns_cartesian_product_for_any_table_size(spark, size):
    pairs_df = cross_join_lookup(spark.range(3), spark.range(size).toDF("other"))
    assert to_multiset(pairs_df) == to_multiset(
        (left, right) for left in range(3) for right in range(size)
    )

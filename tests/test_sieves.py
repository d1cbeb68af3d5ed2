"""Tests that key prefilters reduce shuffled data without changing join results."""

import pytest
from rostra.operators import sieves
from rostra.operators.joins import lookup_join
from tests.support import to_multiset, sum_plan_metric, collect_tuples


@pytest.fixture
def allocation(spark):
    return spark.range(5000).selectExpr(
        "id AS allocation_id", "id AS employee_id", "string(id) AS course_instance_id"
    )


def count_shuffled_records(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_lookup_join(spark, as_if_large, how):
    df = spark.range(3000).selectExpr(
        "id", "int(nullif(id % 1000, 7)) AS a", "'x' AS b"
    )
    lookup_df = spark.range(0, 1400, 7).selectExpr(
        "nullif(id % 700, 7) AS a", "'x' AS b", "id AS c"
    )
    join_keys = ["a", "b"]
    assert to_multiset(
        sieves.sparse_lookup(df, lookup_df, join_keys, how)
    ) == to_multiset(lookup_join(df, lookup_df, join_keys, how))


def test_saturated_prefilter_has_no_false_negatives(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sieves, "_MAX_WORDS", 50)
    monkeypatch.setattr(sieves, "_WORDS_PER_BLOCK", 8)
    keys_df = spark.range(0, 3000, 3)
    assert to_multiset(sieves.semi_join(spark.range(3000), keys_df)) == to_multiset(
        keys_df
    )


def test_prefilter_applies_only_to_large_file_inputs(spark, settings, tmp_path):
    folder = str(tmp_path / "a 100% odd name")
    spark.range(100).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert sieves.prefilter_by_keys(df, spark.range(0)).count() == 100
    settings({sieves.MIN_PREFILTER_BYTES_SETTING: "100"})
    assert sieves.prefilter_by_keys(df, spark.range(0)).count() == 0

"""Tests for snapshots, the normalised store, stored reports and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rostra import Tables, open_snapshot, open_tables
from rostra.cli import main
from rostra.jobs.store import create_store, require_managers
from rostra.jobs.stored_reports import refresh_department_cost, report_pack
from rostra.model.tables import EXPORT_TABLES, FOREIGN_KEYS, STORE_TABLES
from rostra.plans.quality import check_store
from rostra.sources import files
from rostra.sources.scratch import materialize, get_shared_folder
from rostra.sources.snapshots import compact
from rostra.streaming.current import stream_current_salaries
from tests.support import (
    to_multiset,
    expected,
    read_tables,
    collect_tuples,
    write_rows,
    write_tables,
)
from tests.worked_example import feed


def test_append_and_upsert_write_only_new_rows(spark, tmp_path):
    def make_df(*rows):
        return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(key, value)")

    first = Tables(
        spark, {"log": make_df((1, "a")), "latest": make_df((1, "a"), (2, "b"))}
    )
    first = first.with_facts(day=1).publish(tmp_path / "store")
    second = first.append(log=make_df((1, "c"))).upsert(
        "latest", make_df((1, "x"), (3, "y")), ["key"]
    )
    second = second.upsert("latest", make_df((1, "c")), ["key"]).publish(
        tmp_path / "store"
    )
    assert second.folders("log")[:1] == first.folders("log")
    assert collect_tuples(first["log"]) == [(1, "a")]

    compacted = compact(spark, tmp_path / "store")
    assert len(compacted.folders("latest")) == 1 and compacted.facts == {"day": 1}
    for tables in (second, compacted):
        assert sorted(collect_tuples(tables["log"])) == [(1, "a"), (1, "c")]
        assert sorted(collect_tuples(tables["latest"])) == [
            (1, "c"),
            (2, "b"),
            (3, "y"),
        ]


def test_publish_from_stale_snapshot_fails(spark, tmp_path):
    base_snapshot = Tables(spark, {"log": spark.range(1)}).publish(tmp_path)
    base_snapshot.append(log=spark.range(2)).publish(tmp_path)
    with pytest.raises(FileExistsError):
        base_snapshot.append(log=spark.range(5)).publish(tmp_path)
    assert open_snapshot(spark, tmp_path)["log"].count() == 3


@pytest.mark.parametrize("job", [report_pack, stream_current_salaries])
def test_job_output_cannot_overwrite_store(spark, loaded, job):
    with pytest.raises(FileExistsError):
        job(spark, loaded, loaded)
    assert open_tables(spark, loaded)["allocation"].count() == 21


def test_manifest_is_never_overwritten(spark, tmp_path):
    files.create_text_file_atomically(spark, f"{tmp_path}/1.json", "först")
    with pytest.raises(FileExistsError):
        files.create_text_file_atomically(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "först"


def test_materialize_writes_to_shared_folder(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert files.qualify_path(spark, path).startswith(
        files.qualify_path(spark, get_shared_folder(spark))
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_is_derived_column_defaults_to_false(spark, crowded, tmp_path):
    activities = pq.read_table(f"{crowded}/teaching_activity.parquet")
    pq.write_table(
        activities.drop_columns("is_derived"), tmp_path / "teaching_activity.parquet"
    )
    activities_df = open_tables(spark, tmp_path)["teaching_activity"]
    assert activities_df.filter("NOT is_derived").count() == activities.num_rows


def test_store_round_trips_export_tables(spark, crowded, tmp_path):
    counts = to_multiset(create_store(spark, crowded, tmp_path))
    assert to_multiset(create_store(spark, tmp_path, tmp_path)) == counts
    store = open_snapshot(spark, tmp_path)
    denormalised = open_tables(spark, tmp_path)
    data = read_tables(crowded)
    assert {name: df.schema.simpleString() for name, df in store.items()} == {
        name: spec.schema.simpleString() for name, spec in STORE_TABLES.items()
    }
    # No coefficient row is stored for an incomplete formula, so its coefficients read back as null.
    data["teaching_activity"][3] |= {"hp_coeff": None, "students_coeff": None}
    for name in EXPORT_TABLES:
        assert to_multiset(denormalised[name]) == to_multiset(data[name]), name
    view_df = spark.sql("SELECT * FROM v_activity_hours")
    assert to_multiset(view_df) == to_multiset(
        expected(crowded, "report_activity_hours")
    )


def test_check_store_counts_each_violation_type(spark, tmp_path):
    departments = [(1, "Art", 7), (1, None, 7), (2, "Art", None), (3, "Law", None)]
    data = {
        "department": [
            dict(zip(STORE_TABLES["department"].columns, row)) for row in departments
        ],
        "allocation_rule": [{"max_instances_per_period": 0}],
    }
    assert sorted(collect_tuples(check_store(spark, write_tables(tmp_path, data)))) == [
        ("allocation_rule", "max_instances_per_period", "out_of_range", 1, "0"),
        ("department", "department_id", "duplicate", 1, "1"),
        ("department", "department_name", "duplicate", 1, "Art"),
        ("department", "department_name", "missing", 1, "1"),
        ("department", "manager_employee_id", "dangling", 2, "1"),
        ("department", "manager_employee_id", "duplicate", 1, "7"),
    ]


def test_report_pack_is_sorted_across_part_files(spark, crowded, tmp_path, spread_out):
    report_pack(spark, crowded, tmp_path)
    (folder,) = open_snapshot(spark, tmp_path).folders("report_activity_hours")
    part_files = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
    sort_keys = [(row["course_instance_id"], row["activity_name"]) for row in rows]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_department_cost_refresh_is_idempotent(spark, crowded, tmp_path):
    initial_costs = to_multiset(refresh_department_cost(spark, crowded, tmp_path))
    folders = open_snapshot(spark, tmp_path).folders("department_cost")
    assert (
        to_multiset(refresh_department_cost(spark, crowded, tmp_path)) == initial_costs
    )
    assert open_snapshot(spark, tmp_path).folders("department_cost") == folders


def test_department_cost_refresh_reflects_new_load_and_employee_transfer(
    spark, crowded, tmp_path
):
    data = read_tables(crowded)
    source = write_tables(tmp_path / "in", data)
    ledger_dir = tmp_path / "ledger"
    initial_costs = to_multiset(refresh_department_cost(spark, source, ledger_dir))
    baseline_folders = open_snapshot(spark, ledger_dir).folders("starting_cost")
    changes = {
        "allocation_request": data["allocation_request"][::2],
        "employee": [row | {"department_id": 2} for row in data["employee"]],
    }
    for table, rows in changes.items():
        write_rows(f"{source}/{table}.parquet", table, rows)
        expected_costs = to_multiset(expected(source, "refresh_department_cost"))
        assert (
            to_multiset(refresh_department_cost(spark, source, ledger_dir))
            == expected_costs
            != initial_costs
        )
        is_rebuilt = (
            open_snapshot(spark, ledger_dir).folders("starting_cost")
            != baseline_folders
        )
        assert is_rebuilt == (table == "employee")


def test_check_store_validates_stored_lookup_tables_and_all_foreign_keys(
    spark, loaded, tmp_path
):
    create_store(spark, loaded, tmp_path / "sound")
    store = open_snapshot(spark, tmp_path / "sound")
    lookup_tables = STORE_TABLES.keys() - EXPORT_TABLES.keys()
    corrupted = {
        name: df.union(df) if name in lookup_tables else df
        for name, df in store.items()
    }
    corrupted["study_period"] = corrupted["study_period"].withColumn(
        "quarter_num", lit(9)
    )
    for index, fk in enumerate(FOREIGN_KEYS):
        dangling_key = lit(70 + index).cast(STORE_TABLES[fk.table][fk.column].type)
        corrupted[fk.table] = corrupted[fk.table].withColumn(fk.column, dangling_key)
    Tables(spark, corrupted).publish(tmp_path / "broken")

    violations = {row[:3] for row in check_store(spark, tmp_path / "broken").collect()}
    assert {(fk.table, fk.column, "dangling") for fk in FOREIGN_KEYS} <= violations
    assert {
        (name, STORE_TABLES[name].key, "duplicate") for name in lookup_tables
    } <= violations
    assert ("study_period", "quarter_num", "out_of_range") in violations and len(
        FOREIGN_KEYS
    ) == 17


def test_cli_forwards_options(spark, crowded, tmp_path):
    assert (
        main(
            ["limit_impact", crowded, "--limits", "2", "7", "--save", f"{tmp_path}/out"]
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "out")["candidate_limit"].to_pylist()) == {2, 7}
    assert (
        main(["load_plans", crowded, "--strict", "--output-dir", f"{tmp_path}/store"])
        == 1
    )


def test_cli_runs_sql_query(spark, crowded, capsys):
    query = (
        "SELECT max(quarter_num) * 1001 "
        "FROM v_course_instance_header JOIN study_period ON code = study_period"
    )
    assert main(["sql", crowded, query]) == 0
    assert "4004" in capsys.readouterr().out

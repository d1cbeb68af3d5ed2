"""Tests that streaming results match batch results regardless of batching, order or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from rostra import Tables, open_snapshot, open_tables
from rostra.catalog import all_queries
from rostra.model.feeds import ALLOCATION_REQUEST, FEEDS
from rostra.model.tables import EXPORT_TABLES
from rostra.session import STREAM_SETTINGS
from rostra.sources.scratch import materialize
from rostra.sources.snapshots import compact
from rostra.streaming import runner
from rostra.streaming.announcements import stream_requests_for_new_instances
from rostra.streaming.requests import (
    stream_admit_allocations,
    stream_land_requests,
    stream_requested_cost,
)
from rostra.streaming.runner import TriggerConfig
from tests.support import (
    to_multiset,
    expected,
    sum_plan_metric,
    read_tables,
    records,
    make_records,
    submit_concurrently,
    collect_tuples,
    write_rows,
    write_tables,
)

STREAM_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
NUM_FEED_FILES = 3


class FeedSimulator:
    """Copies the stored tables of ``source`` and delivers its feeds one file at a time."""

    def __init__(self, source, folder, in_order=False):
        self.folder = folder
        self.data = read_tables(source)
        folder.mkdir(parents=True)
        for name in EXPORT_TABLES:
            write_rows(folder / f"{name}.parquet", name, self.data[name])
        for name in FEEDS:
            (folder / f"{name}.parquet").mkdir()
            if in_order:
                self.data[name].sort(key=lambda row: row["seq"])
            self.data[name] += Random(0).sample(self.data[name], 20)

    def deliver(self, part):
        for name in FEEDS:
            rows, staging_path = self.data[name], self.folder / "draft"
            start, end = (
                len(rows) * index // NUM_FEED_FILES for index in (part, part + 1)
            )
            write_rows(staging_path, name, rows[start:end])
            os.utime(staging_path, (1e9 + part, 1e9 + part))
            staging_path.rename(self.folder / f"{name}.parquet" / f"{part}.parquet")


@pytest.fixture(scope="module")
def resumed(spark, crowded, tmp_path_factory):
    """Run each stream for one micro-batch, then restart it for two more, with merge fan-in 2."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restart(name):
        simulator = FeedSimulator(
            crowded, base_dir / name / "in", in_order="admit" in name
        )
        output_dir = base_dir / name / "out"
        for parts in ([0], [1, 2]):
            for part in parts:
                simulator.deliver(part)
            result = STREAM_QUERIES[name](
                spark, simulator.folder, output_dir, TriggerConfig(files_per_batch=1)
            )
        return result, output_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "MERGE_FAN_IN", 2)
        return submit_concurrently(run_with_restart, STREAM_QUERIES)


@pytest.fixture
def tables_of(spark, resumed):
    return lambda name: open_snapshot(spark, resumed[name].result()[1])


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_batch_boundaries_and_restarts_do_not_change_result(resumed, crowded, name):
    assert to_multiset(resumed[name].result()[0]) == to_multiset(
        expected(crowded, name)
    )


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_is_applied_exactly_once(
    spark, crowded, tmp_path, monkeypatch, published
):
    original_publish = Tables.publish

    def failing_publish(tables, folder):
        if published:
            original_publish(tables, folder)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Tables, "publish", failing_publish)
        stream_requested_cost(spark, crowded, tmp_path)
    result = stream_requested_cost(spark, crowded, tmp_path)
    assert to_multiset(result) == to_multiset(
        expected(crowded, "stream_requested_cost")
    )


def test_stream_starts_with_empty_source_directory(spark, crowded, tmp_path):
    simulator = FeedSimulator(crowded, tmp_path / "in")
    assert stream_requested_cost(spark, simulator.folder, tmp_path / "out").isEmpty()


def test_processing_time_trigger_picks_up_new_files(spark, crowded, tmp_path):
    simulator = FeedSimulator(crowded, tmp_path / "in")
    output_dir = tmp_path / "out"
    expected_counts = to_multiset(expected(crowded, "stream_land_requests"))
    counts = None
    simulator.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            stream_land_requests, spark, simulator.folder, output_dir, trigger
        )
        pending_parts = [1, 2]
        deadline = time.monotonic() + 120
        while (
            counts != expected_counts
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
            counts = to_multiset(
                open_snapshot(spark, output_dir).get("daily_counts", [])
            )
            if counts and pending_parts:
                simulator.deliver(pending_parts.pop(0))
        for query in spark.streams.active:
            query.stop()
    assert to_multiset(future.result()) == expected_counts


def test_accepted_and_refused_requests_go_to_separate_tables(tables_of):
    tables = tables_of("stream_admit_allocations")
    assert {row["accepted"] for row in records(tables["accepted"])} == {True}
    assert all(
        row["reason"] and not row["accepted"] for row in records(tables["refused"])
    )


def test_small_folders_are_compacted(tables_of):
    assert len(tables_of("stream_enrolment_hours").folders("enrolment_hours")) == 2


def test_landed_requests_are_deduplicated_and_unchanged(spark, resumed, crowded):
    folder = Path(resumed["stream_land_requests"].result()[1]) / "requests"
    landed_df = spark.read.parquet(str(folder))
    source_rows = to_multiset(read_tables(crowded)["allocation_request"])
    assert to_multiset(landed_df.select(ALLOCATION_REQUEST.columns)) == dict.fromkeys(
        source_rows, 1
    )
    for row in records(landed_df):
        assert (row["destination"] == "quarantined") == bool(row["reason"])
        assert row["sent_date"] == (None if row["reason"] else row["sent_at"].date())


def test_each_salary_row_is_inserted_or_rejected(tables_of, crowded):
    tables = tables_of("stream_current_salaries")
    outcomes = expected(crowded, "salary_verdicts")
    inserted = [(row["seq"],) for row in outcomes if row["outcome"] == "inserted"]
    rejected = [
        (row["seq"], row["outcome"]) for row in outcomes if row["outcome"] != "inserted"
    ]
    assert to_multiset(tables["salary_history"].select("seq").dropna()) == to_multiset(
        inserted
    )
    assert to_multiset(tables["rejected"].select("seq", "outcome")) == to_multiset(
        rejected
    )


def test_unmatched_table_holds_only_requests_without_announcement(tables_of, crowded):
    name = "stream_requests_for_new_instances"
    unmatched = [
        (row["seq"],)
        for row in expected(crowded, name)
        if row["announcement_seq"] is None
    ]
    assert unmatched and to_multiset(
        tables_of(name)["unmatched"].select("seq")
    ) == to_multiset(unmatched)


def test_batch_writes_only_changed_matches(spark, empty, tmp_path):
    def run_batch(part, requests, announcements):
        for name, kind, column, instance_by_seq in (
            ("allocation_request", "share", "course_instance_id", requests),
            ("course_change", "instance", "instance_id", announcements),
        ):
            common = {"kind": kind, "sent_at": datetime(2025, 9, 1)}
            rows = [
                common | {"seq": seq, column: instance}
                for seq, instance in instance_by_seq.items()
            ]
            (folder := tmp_path / "feeds" / f"{name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            write_rows(folder / f"{part}.parquet", name, rows)
        tables = open_tables(spark, empty, feeds_dir=tmp_path / "feeds")
        stream_requests_for_new_instances(spark, tables, tmp_path / "out")
        return open_snapshot(spark, tmp_path / "out")

    run_batch(
        0, {1: "early", 2: "late", 3: "never", 4: "twice"}, {10: "early", 11: "twice"}
    )
    snapshot = run_batch(
        1, {5: "early", 6: "never"}, {9: "twice", 12: "late", 13: "early"}
    )
    for name, expected_seqs in (("matches", [2, 4, 5, 6]), ("unmatched", [2, 4, 6])):
        last_batch_df = spark.read.parquet(snapshot.folders(name)[-1])
        assert sorted(row["seq"] for row in records(last_batch_df)) == expected_seqs
    for tables in (snapshot, compact(spark, tmp_path / "out")):
        matches = dict(
            collect_tuples(tables["matches"].select("seq", "announcement_seq"))
        )
        assert matches == {1: 10, 2: 12, 3: None, 4: 9, 5: 10, 6: None}
        assert sorted(collect_tuples(tables["unmatched"])) == [
            (3, "never"),
            (6, "never"),
        ]


def test_state_retains_all_allocated_instances_when_limit_is_raised(spark, tmp_path):
    instances = [(f"{n}", "C", 1, 2025, "P1") for n in range(11)]
    stored_tables = {
        "employee": [{"employee_id": 1}],
        "course_instance": make_records("course_instance", *instances),
        "allocation": make_records("allocation", *((n, 1, f"{n}") for n in range(10))),
    }
    requests_dir = tmp_path / "feeds" / "allocation_request.parquet"
    requests_dir.mkdir(parents=True)
    for seq, limit in enumerate([4, 6, 11]):
        request = {
            "seq": seq,
            "kind": "share",
            "employee_id": 1,
            "course_instance_id": "10",
        }
        write_rows(requests_dir / f"{seq}.parquet", "allocation_request", [request])
        rule = {"allocation_rule": make_records("allocation_rule", (limit,))}
        exports_dir = write_tables(tmp_path / f"{seq}", stored_tables | rule)
        tables = open_tables(spark, exports_dir, feeds_dir=requests_dir.parent)
        outcomes_df = stream_admit_allocations(spark, tables, tmp_path / "out")
    assert sorted(collect_tuples(outcomes_df.select("seq", "accepted"))) == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_state_store_defaults_to_rocksdb_unless_configured(spark, crowded):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(provider_key, "made.up.Provider")
    assert "RocksDB" not in default_session.conf.get(provider_key)
    for session in (default_session, custom_session):
        runner.read_feed_stream(
            open_tables(session, crowded), ALLOCATION_REQUEST, TriggerConfig()
        )
    assert default_session.conf.get(provider_key) == STREAM_SETTINGS[provider_key]
    assert custom_session.conf.get(provider_key) == "made.up.Provider"


def test_state_lookup_skips_most_rows_outside_batch_keys(spark):
    state_df = materialize(runner.shard_state(spark.range(4_000_000), "id"))
    batch_state_df = runner.get_state_for_batch(state_df, spark.range(7, 8), "id")
    assert collect_tuples(batch_state_df) == [(7,)]
    assert sum_plan_metric(batch_state_df, "Scan parquet", "numOutputRows") < 400_000

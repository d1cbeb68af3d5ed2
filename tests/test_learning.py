"""Models are accurate on the held-out year and learn nothing from it."""

import os
from collections import defaultdict
from pathlib import Path
from statistics import mean, median

import numpy as np
import pytest

from rostra import open_snapshot
from rostra.learning.cost import predict_instance_cost
from rostra.learning.enrolment import forecast_enrolment, predict_under_enrolment
from rostra.learning.formulas import fit_derived_coefficients
from rostra.learning.profiles import cluster_teaching_profiles
from rostra.model.tables import COEFFICIENT_COLUMNS
from tests.support import (
    to_multiset,
    expected,
    read_tables,
    records,
    submit_concurrently,
    write_tables,
)

PREDICTORS = [forecast_enrolment, predict_instance_cost, predict_under_enrolment]


@pytest.fixture(scope="module")
def history():
    """A sample that is large enough to measure accuracy on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def newest(history):
    runs = read_tables(history)["course_instance"]
    year = max(row["study_year"] for row in runs)
    return {row["instance_id"] for row in runs if row["study_year"] == year}


@pytest.fixture(scope="module")
def predicted(spark, history, tmp_path_factory):
    parent = tmp_path_factory.mktemp("models")

    def run(predict):
        rows = records(predict(spark, history, parent / predict.__name__))
        return (
            rows,
            open_snapshot(spark, parent / predict.__name__)["evaluation"].first(),
        )

    return submit_concurrently(run, PREDICTORS)


def predictions_by_instance(rows):
    return {row["instance_id"]: list(row.values())[-1] for row in rows}


def error_ratio(rows, actual, predicted, baseline):
    error = mean(abs(float(row[actual]) - row[predicted]) for row in rows)
    return error / mean(abs(float(row[actual]) - float(baseline)) for row in rows)


def test_enrolment_forecasts_beat_the_median(predicted, history, newest):
    rows, evaluation = predicted[forecast_enrolment].result()
    runs = read_tables(history)["course_instance"]
    baseline = median(
        row["num_students"] for row in runs if row["instance_id"] not in newest
    )
    ratio = error_ratio(rows, "actual_students", "predicted_students", baseline)
    assert (
        predictions_by_instance(rows).keys() == newest
        and min(predictions_by_instance(rows).values()) >= 0
    )
    assert evaluation.error_ratio == pytest.approx(ratio, rel=0.01) and ratio <= 0.7


def test_cost_predictions_beat_the_median(predicted, history, newest):
    rows, evaluation = predicted[predict_instance_cost].result()
    costs = predictions_by_instance(expected(history, "cost_by_instance"))
    baseline = median(
        cost for instance, cost in costs.items() if instance not in newest
    )
    ratio = error_ratio(rows, "actual_cost", "predicted_cost", baseline)
    actual = {row["instance_id"]: row["actual_cost"] for row in rows}
    assert actual == {instance: costs[instance] for instance in newest & costs.keys()}
    assert evaluation.error_ratio == pytest.approx(ratio, rel=0.01) and ratio <= 0.8


def test_risks_separate_under_enrolled_instances(predicted):
    rows, evaluation = predicted[predict_under_enrolment].result()
    under = [row["risk"] for row in rows if row["under_enrolled"]]
    fine = [row["risk"] for row in rows if not row["under_enrolled"]]
    auc = mean((a > b) + (a == b) / 2 for a in under for b in fine)
    assert all(0 <= risk <= 1 for risk in under + fine)
    assert evaluation.auc == pytest.approx(auc) and auc >= 0.7


def test_neither_the_answers_nor_row_order_affect_predictions(
    spark, predicted, history, newest, tmp_path
):
    data = {name: rows[::-1] for name, rows in read_tables(history).items()}
    for row in data["allocation"]:
        if row["course_instance_id"] in newest:
            row["allocated_hours"] *= 3
    folders = {predict_instance_cost: write_tables(tmp_path / "hours", data)}
    for row in data["course_instance"]:
        if row["instance_id"] in newest:
            row["num_students"] = 1
    other_students = write_tables(tmp_path / "students", data)
    again = submit_concurrently(
        lambda f: records(f(spark, folders.get(f, other_students))), PREDICTORS
    )
    for predict in PREDICTORS:
        assert predictions_by_instance(
            again[predict].result()
        ) == predictions_by_instance(predicted[predict].result()[0])


def test_a_first_year_has_risks_but_no_forecasts(spark, crowded, tmp_path):
    data = read_tables(crowded)
    data["course_instance"] = [
        row | {"study_year": 2025} for row in data["course_instance"]
    ]
    folder = write_tables(tmp_path, data)
    results = submit_concurrently(
        lambda predict: predictions_by_instance(records(predict(spark, folder))),
        PREDICTORS,
    )
    for predict, result in results.items():
        missing = {value is None for value in result.result().values()}
        assert missing == {predict is not predict_under_enrolment}


def test_fitted_formulas_are_the_least_squares_solution(spark, data_dir):
    data = read_tables(data_dir)
    derived = {
        row["activity_id"] for row in data["teaching_activity"] if row["is_derived"]
    }
    header = expected(data_dir, "instance_header")
    sizes = {row["instance_id"]: (1, row["hp"], row["num_students"]) for row in header}
    hours = defaultdict(lambda: defaultdict(int))
    for row in data["allocation"]:
        if row["activity_id"] in derived and row["course_instance_id"] in sizes:
            hours[row["activity_id"]][row["course_instance_id"]] += row[
                "allocated_hours"
            ]
    fits = {
        row["activity_id"]: row
        for row in records(fit_derived_coefficients(spark, data_dir))
    }
    assert fits.keys() == hours.keys()
    for activity, fit in fits.items():
        x = np.array([sizes[instance] for instance in hours[activity]], float)
        y = np.array(list(hours[activity].values()), float)
        weights, _, rank, _ = np.linalg.lstsq(x, y)
        wanted = (
            [*weights, np.sqrt(np.mean((x @ weights - y) ** 2))]
            if rank == 3
            else [None] * 4
        )
        assert fit["observations"] == len(y)
        assert [fit[name] for name in (*COEFFICIENT_COLUMNS, "rmse")] == pytest.approx(
            wanted, abs=1e-6
        )


def test_equal_credits_leave_the_fit_undetermined(spark, crowded, tmp_path):
    data = read_tables(crowded)
    for row in data["course_layout_version"]:
        row["hp"] = data["course_layout_version"][0]["hp"]
    fits = records(fit_derived_coefficients(spark, write_tables(tmp_path, data)))
    assert fits and all(row["rmse"] is row["hp_coeff"] is None for row in fits)


def test_clusters_are_tight_stable_and_published(spark, history, tmp_path):
    data = read_tables(history)
    axes = sorted(row["activity_id"] for row in data["teaching_activity"])
    staff = {row["employee_id"] for row in data["employee"]}
    hours = defaultdict(lambda: np.zeros(len(axes)))
    for row in data["allocation"]:
        who = row["employee_id"]
        activity = row["activity_id"]
        if row["allocated_hours"] > 0 and who in staff and activity in axes:
            hours[who][axes.index(activity)] += float(row["allocated_hours"])

    rows = records(cluster_teaching_profiles(spark, history, tmp_path / "out"))
    assert sorted(row["employee_id"] for row in rows) == sorted(hours)
    profiles = np.array(
        [hours[row["employee_id"]] / float(row["total_hours"]) for row in rows]
    )
    labels = np.array([row["cluster"] for row in rows])
    means = np.array([profiles[labels == cluster].mean(axis=0) for cluster in range(6)])
    distances = np.linalg.norm(profiles[:, None] - means, axis=2)
    own = distances[np.arange(len(rows)), labels]
    assert [row["distance"] for row in rows] == pytest.approx(own, abs=1e-6)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (own**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    published = open_snapshot(spark, tmp_path / "out")["cluster_profiles"]
    shares = [
        row.mean_share for row in published.orderBy("cluster", "activity_id").collect()
    ]
    assert shares == pytest.approx(means.ravel(), abs=1e-9)
    mirrored = write_tables(
        tmp_path / "in", {name: table[::-1] for name, table in data.items()}
    )
    assert to_multiset(cluster_teaching_profiles(spark, mirrored)) == to_multiset(rows)

import os
from pathlib import Path

import pytest

from rostra import build_session
from rostra.jobs.full_load import full_load
from rostra.operators.sieves import MIN_PREFILTER_BYTES_SETTING
from tests import made_up
from tests.support import write_tables
from tests.worked_example import build_initial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings):
    """Disable partition coalescing so that small inputs span many partitions, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def as_if_large(settings):
    """Force prefiltering and disable automatic broadcast joins to simulate large inputs."""
    settings(
        {MIN_PREFILTER_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def crowded(tmp_path_factory):
    """Write a synthetic dataset in which most changes conflict with others."""
    return write_tables(tmp_path_factory.mktemp("crowded"), made_up.campus(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def loaded(spark, tmp_path_factory):
    """Run a full load of the worked example and return the path to the resulting store."""
    folder = tmp_path_factory.mktemp("example")
    full_load(
        spark,
        write_tables(folder / "in", build_initial_tables()),
        folder / "out",
        strict=True,
    )
    return folder / "out"


@pytest.fixture(scope="module", params=["sample", "crowded"])
def data_dir(request):
    return request.getfixturevalue(request.param)

"""Shared fixtures for the Spark session and the sample data directories."""

import os
import re

import pytest

from fitloom.session import get_session
from tests.support import physical_plan

# Matches cross joins, row-at-a-time Python UDFs and single-partition sorts (e.g. global windows).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.memory": "8g",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repository so that, as on a cluster, workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_dir)
        session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def scalable_plans(spark, monkeypatch):
    """Fail the test if a checkpointed or collected plan contains an unscalable operator."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            assert UNSCALABLE_PLAN_PATTERN.findall(physical_plan(df)) == []
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")

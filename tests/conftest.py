import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from pacehouse import settings
from pacehouse.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import PipelineHarness, configured

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a large, fractional UTC offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["usual", "awkward"])
def any_tables(request, data_dir, awkward_tables) -> Path:
    return data_dir / "sf0.1" if request.param == "usual" else awkward_tables


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


@pytest.fixture
def as_if_large(spark):
    """Lower thresholds so that small tables exercise the code paths for large, skewed data."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        settings.HOT_KEY_ROWS.key: 5,
        settings.HOT_KEY_LOAD.key: 0,
        settings.HOT_KEY_SAMPLE_FRACTION.key: 1.0,
        settings.EDGES_PER_TASK.key: 10,
        settings.FILES_PER_BATCH.key: 2,
    }
    with configured(spark, conf_overrides):
        yield


@pytest.fixture
def side_by_side(request):
    """Run all selected cases of a parametrized test concurrently, since one small job leaves most cores idle.

    The first case calls ``check`` with each case's parameters. Each case then passes or fails independently.
    """

    def run_concurrently(check) -> None:
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            check, **item.callspec.params
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run_concurrently

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.model.site import Site
from tests.odd_site import EdgeCaseSiteGenerator
from trackmill.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="check every job, not just some, on this folder of TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_site(request):
    return Site(
        Path(os.environ["TEST_DATA_DIR"])
        / (request.config.getoption("sample", None) or "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    return Site(EdgeCaseSiteGenerator(6).write(tmp_path_factory.mktemp("odd")))

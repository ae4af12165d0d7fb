import os
from pathlib import Path

import pytest

from emberline.plans import inputs
from emberline.session import build_session
from tests.support.fleet import Fleet
from tests.support.odd_fleet import generate_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--fleet",
        action="append",
        help="check the jobs on this folder under TEST_DATA_DIR, or on 'built'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "fleet" in metafunc.fixturenames:
        fleet_names = metafunc.config.getoption("fleet") or ["built"]
        metafunc.parametrize("fleet", fleet_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # A fractional-hour UTC offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(request, spark, data_root, tmp_path_factory) -> Fleet:
    """Return the dataset for job tests, by default a small generated set of edge cases."""
    if request.param == "built":
        return Fleet(
            write_tables(tmp_path_factory.mktemp("fleet"), generate_edge_case_tables())
        )
    return Fleet(data_root / request.param)


@pytest.fixture
def deliveries(request, monkeypatch):
    """Override how replays are split into deliveries with the function in `request.param`."""
    monkeypatch.setattr(inputs, "in_halves", request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

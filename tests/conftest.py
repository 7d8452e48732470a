"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.compare import LARGE_SCALE_CONF, Tables
from waybill.keys import KEYS_ENV_VAR, Keyring
from waybill.session import build_session, settings


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder of TEST_DATA_DIR on which the jobs are compared",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # The JVM's optimizing JIT compiler and query plan formatting are not worth their overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def rehearsal_keys():
    """Set default keys for jobs run without explicit ones. These test keys are not secret and protect no real data."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(KEYS_ENV_VAR, Keyring.for_rehearsal("v1").as_secret())
        yield


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root, pytestconfig):
    return Tables(data_root / pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def awkward(data_root, tmp_path_factory):
    return write_edge_case_tables(
        Tables(data_root / "sf0.001"), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide the unmodified sample tables, then the edge-case tables with the large-scale configuration."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")

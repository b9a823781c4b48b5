import os
from pathlib import Path

import pytest

from isotherm.session import create_local_session
from tests.building import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case values and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

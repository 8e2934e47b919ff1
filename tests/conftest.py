from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.helpers import cluster_conditions
from tillsight.session import get_local_session
from tillsight.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        options={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_on_a_cluster(spark):
    with cluster_conditions(spark):
        yield

"""Fixtures shared by all tests."""

import os
from itertools import count
from pathlib import Path

import hypothesis
import pytest

from tallystar import build_session, load_star
from tallystar.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tallystar.session import using_settings
from tests.awkward import make_edge_case_tables
from tests.builders import write_folder

hypothesis.settings.register_profile("spark", deadline=None, derandomize=True)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes the given tables to a new input folder, with defaults for omitted dimensions."""
    folder_ids = count()
    return lambda **tables: write_folder(
        tmp_path / f"input{next(folder_ids)}", **tables
    )


@pytest.fixture
def star_of(spark, folder_of):
    """Return a factory that builds a star schema from the given fact rows."""
    return lambda *fact_rows, **tables: load_star(
        spark, folder_of(fact_sales=fact_rows, **tables)
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths by disabling broadcast joins and partition coalescing."""
    settings = {
        BROADCAST_LIMIT_CONF_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield

"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import pytest

from tests import datasets
from tests.support import get_data_dir, write_inputs
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def golden_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("golden"), **datasets.make_golden_tables()
    )


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("hostile"), **datasets.make_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))

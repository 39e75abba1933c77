"""Shared fixtures for Spark sessions and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gapledger import build_session
from gapledger.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from gapledger.storage.location import Location
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """A session that forces large-scale code paths on small data: shuffle joins, salted keys, many range partitions.

    It also uses a different time zone and ANSI mode, since results must not depend on either.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set(ROWS_PER_SALT_BUCKET_SETTING, "4")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def campaign() -> str:
    """Path to the shared dataset for a full campaign."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """A new output folder that does not exist yet."""
    return Location(spark, str(tmp_path / "output"))

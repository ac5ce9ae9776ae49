"""Shared fixtures: a single Spark session and the source data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_source
from watchdesk.operators import components, sequences, similarity
from watchdesk.quality import duplicates
from watchdesk.reports import alarms
from watchdesk.session import start_session
from watchdesk.streaming import links, live
from watchdesk.warehouse.database import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a session in a time zone with DST to expose unintended conversions of local timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session(
        SparkSession.builder.master("local[*]").config(map=settings)
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
        pytrace=False,
    )


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower size thresholds so a few hundred rows hit the code paths for keys and graphs too large for one task."""
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(sequences, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 60)
    monkeypatch.setattr(duplicates, "CARDS_PER_TILE", 2)
    monkeypatch.setattr(similarity, "FEW_TEXTS", 3)
    monkeypatch.setattr(alarms, "SIGNALS_PER_PIECE", 2)
    monkeypatch.setattr(live, "ROWS_PER_LOT", 100)
    monkeypatch.setattr(links, "BLOCK_BITS", 8)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)

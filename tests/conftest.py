"""Shared fixtures for the Spark session and test datasets."""

import logging
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest

from forecourt.operators.lookup import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from forecourt.session import build_session
from tests import made_up
from tests.brute_force import ReferenceCrawler
from tests.support import SqlAnswers, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any join that degenerates into a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    """Dataset directories by name. Paths to generated datasets are resolved lazily."""

    GENERATED = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], self.GENERATED[name]))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> DataFolders:
    """Provide generated datasets at three scale factors, an edge-case dataset and an empty one."""
    return DataFolders(
        awkward=write_inputs(
            tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
        ),
        empty=write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def sql_answers() -> Callable[[str], SqlAnswers]:
    return cache(SqlAnswers)


@pytest.fixture(scope="session")
def crawler() -> Callable[[str], ReferenceCrawler]:
    return cache(ReferenceCrawler)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths: salt hot keys, and disable broadcasts and AQE coalescing."""
    configure(
        {
            BROADCAST_BYTES_CONF: 0,
            HOT_KEY_ROWS_CONF: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def reported(caplog) -> Callable[[str], list[dict]]:
    """Return a function that lists the metrics logged for an event during the test."""
    caplog.set_level(logging.INFO, "forecourt")
    return lambda event: [
        r.figures for r in caplog.records if getattr(r, "event", None) == event
    ]

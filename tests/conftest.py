from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bidtrail import Study, build_session
from bidtrail.plans.refresh import refresh
from tests.tangled_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark SQL options for one test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the supplied tables at scale factor 0.01."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tangled(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small generated tables with many ties, nulls and dangling foreign keys."""
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("tangled")
    )


@pytest.fixture(scope="session")
def refreshed(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], Study]:
    """Return a factory for fully materialized studies, cached by source directory and shared across tests."""

    @cache
    def get_study(source_dir: str) -> Study:
        study = Study(spark, source_dir, str(tmp_path_factory.mktemp("refreshed")))
        refresh(study)
        return study

    return get_study

"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from listwright.operators import joins
from listwright.session import build_session, configured
from tests import awkward_tables
from tests.comparison import create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow two attempts per task so that tests can inject a failure.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with a few thousand rows per table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Data directory with tens of thousands of rows per table, for testing estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Data directory with small tables of boundary values, nulls and duplicate rows."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table is empty."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def build_df(schema, *rows):
        return create_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return build_df


@contextmanager
def large_table_paths(spark):
    """Force the large-table code paths by disabling broadcast joins and salting even small groups."""
    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "MIN_PIECE_ROWS", 1)
        patch.setattr(joins, "MIN_FILE_ROWS", 50)
        yield


@pytest.fixture
def as_if_large(spark):
    """Apply `large_table_paths` for the duration of one test."""
    with large_table_paths(spark):
        yield

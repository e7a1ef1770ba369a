"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from beatledger.plans.hints import BROADCAST_BYTES_SETTING
from beatledger.plans.skew import HOT_KEY_ROWS_SETTING
from beatledger.session import build_session, session_settings
from beatledger.sources.layers import RANGE_BYTES_SETTING
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tiny jobs finish before the optimizing JIT pays off, and fork a process per file.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: salting, slicing and no broadcast joins."""
    settings = {
        HOT_KEY_ROWS_SETTING: "10",
        BROADCAST_BYTES_SETTING: "0",
        RANGE_BYTES_SETTING: "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def small_ranges(spark):
    """Lower the target range size so mutable tables with a few thousand rows span many ranges."""
    with session_settings(spark, {RANGE_BYTES_SETTING: "20000"}):
        yield


@pytest.fixture
def unusual_session(spark):
    """Use a time zone with DST and disable ANSI mode. Neither should affect results."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        yield

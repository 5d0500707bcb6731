import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loafcast.operators import joins
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The inputs are tiny, so the JVM's optimising JIT compiler would cost more than it saves. The session
    # time zone is deliberately not UTC: results must not depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Belgrade")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to get the query plans used for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest dataset and add edge-case rows to every table."""
    return samples.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("dirty")
    )


@pytest.fixture(scope="session")
def patterned_dir(tmp_path_factory) -> str:
    """Write a clean history whose quantities and gaps follow known patterns."""
    return samples.write_patterned_history(tmp_path_factory.mktemp("patterned"))

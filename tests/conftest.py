from __future__ import annotations

import os
from pathlib import Path

import pytest

from ebbtide.operators import joins
from ebbtide.session import build_session
from tests.support import TABLES, copy_tables, roughen


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the input tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset, injecting extra nulls, duplicates and non-finite values."""
    return copy_tables(small_dir, tmp_path_factory.mktemp("rough"), TABLES, roughen)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return copy_tables(
        tiny_dir,
        tmp_path_factory.mktemp("empty"),
        TABLES,
        lambda _, table: table.slice(0, 0),
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(params=["plain", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both plain and salted joins, lowering the hot key threshold to force salting."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def method_limit(spark):
    """Unset the codegen method size limit to mimic an externally built session, and yield its config key."""
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    yield config_key
    spark.conf.set(config_key, original_value)

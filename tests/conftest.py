import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone, to catch results that depend on the session time zone.

    Codegen fallback is disabled, so generated code that does not compile fails the test instead of running slowly.
    The JVM is limited to the C1 JIT compiler, which suits the many small queries better than C2.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadpace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.fallback", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def own_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Provide a session with isolated config. Commands use the active session, so teardown restores the shared one."""
    yield spark.newSession()
    # Creating a DataFrame makes its session the active one, in both Python and the JVM.
    spark.createDataFrame([], "unused int")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return samples.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_tables: dict[str, list[dict]]
) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("odd"), parts=3, **odd_tables)

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime import small_frame
from halfstar.session import build_session
from halfstar.sources.outputs import OutputFolder
from tests.datasets import make_edge_case_tables, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # The tests compile thousands of stages, so the JVM needs a larger code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Use UTC+14 to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Start Spark in a temporary directory so Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest supplied sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins for lookups to simulate a very large input."""
    for key, value in NO_BROADCAST.items():
        spark.conf.set(key, value)
    yield
    for key in NO_BROADCAST:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once per lookup join strategy: broadcast and shuffle."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")

"""Shared fixtures for the Spark session, test datasets, scale simulation and fault injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stayline.cli import COMMANDS
from stayline.operators import ordered, skew
from stayline.session import build_session
from stayline.sources.files import HadoopFileSystem
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import write_dataset, parse_csv_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Path to a realistic dataset with a few hundred customers."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic dataset with a few thousand customers, enough to train models."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a realistic dataset large enough that sketches return approximate results."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return EdgeCaseDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list[dict]]
) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def given(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Callable]:
    """Return a factory that writes CSV tables (see `parse_csv_rows`) and returns a query runner."""

    def make_query_runner(**csv_tables: str) -> Callable[..., DataFrame]:
        rows_by_table = {
            name: parse_csv_rows(name, csv_text)
            for name, csv_text in csv_tables.items()
        }
        data_dir = write_dataset(tmp_path_factory.mktemp("given"), **rows_by_table)
        return lambda name, **options: COMMANDS[name](
            spark, data_dir=data_dir, **options
        )

    return make_query_runner


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Simulate scale: no auto broadcast or partition coalescing, and a 12-row hot key threshold."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 12)
    monkeypatch.setattr(skew, "PROBES_PER_SLICE", 6)
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_RANGE", 6)
    monkeypatch.setattr(ordered, "PROBES_PER_RANGE", 2)


@pytest.fixture
def row_counts(spark: SparkSession) -> Callable[[str, str], list[tuple[str, int]]]:
    """Return a function listing (description, metric value) for plan nodes with a given name.

    Only SQL executions from the current test are included.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_execution_id = get_last_execution_id() + 1

    def get_node_metrics(node_name: str, metric_name: str) -> list[tuple[str, int]]:
        node_metrics = []
        for execution_id in range(first_execution_id, get_last_execution_id() + 1):
            metric_pairs = as_java(status_store.executionMetrics(execution_id).toList())
            metric_values = {pair._1(): pair._2() for pair in metric_pairs}
            node_metrics += [
                (
                    node.desc(),
                    int(
                        metric_values.get(metric.accumulatorId(), "0").replace(",", "")
                    ),
                )
                for node in as_java(status_store.planGraph(execution_id).allNodes())
                if node.name() == node_name
                for metric in as_java(node.metrics())
                if metric.name() == metric_name
            ]
        return node_metrics

    return get_node_metrics


@pytest.fixture
def stopped_before() -> Callable[[str], AbstractContextManager]:
    """Return a context manager that injects a crash and asserts that its block raises it.

    The crash occurs just before a marker file matching the given glob pattern is created.
    """
    original_touch = HadoopFileSystem.touch

    @contextmanager
    def inject_crash(pattern: str) -> Iterator[None]:
        def failing_touch(fs: HadoopFileSystem, path: str) -> None:
            if fnmatch(path, pattern):
                raise OSError("simulated power cut")
            original_touch(fs, path)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(HadoopFileSystem, "touch", failing_touch)
            yield

    return inject_crash

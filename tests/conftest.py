"""Shared fixtures for the Spark session and input tables."""

import os
import pickle
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from groundtime.session import build_session
from tests.helpers import list_pickle_imports
from tests.odd_rows import EDGE_CASE_ROWS, write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC time zone with DST, because results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch):
    """Fail any test whose pickled closures or broadcasts would require this package on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def check_imports(pickled):
        assert not [
            name
            for name in list_pickle_imports(pickled)
            if name.startswith("groundtime")
        ]
        return pickled

    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda serializer, obj: check_imports(original_dumps(serializer, obj)),
    )
    original_dump = Broadcast.dump
    monkeypatch.setattr(
        Broadcast,
        "dump",
        lambda *args: check_imports(pickle.dumps(args[1])) and original_dump(*args),
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_tables():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    """The small tables in random row order, with edge-case rows added for every rule boundary."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_with_edge_cases(Path(small_tables), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory):
    """Empty input tables, except for ``saved_networks``, which keeps its rows."""
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(Path(tiny_tables) / f"{name}.parquet")
        pq.write_table(
            table if name == "saved_networks" else table[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)

import os

import duckdb
import pytest

from wardstats.session import local_session
from wardstats.sources.tables import CONTRACTS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app_name="wardstats-tests")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per stored table of ``location``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CONTRACTS:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from fleetlake.session import use_utc


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlake-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    use_utc(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(folder: str, names=("vehicle_update", "vehicle_registration", "operating_period", "operating_period_metrics", "dag_runs", "fleet_files")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["wiki_page", "wiki_categorylinks", "wiki_pagelinks", "page_changes", "category_requests", "dump_text"]


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: iterative jobs that take longer")


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return folder.rstrip("/")


@pytest.fixture(scope="session")
def sf001(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkscope-test-ckpt-"))
    if not session.conf.get("spark.linkscope.warehouse", None):
        session.conf.set("spark.linkscope.warehouse", tempfile.mkdtemp(prefix="linkscope-test-wh-"))
    yield session


@pytest.fixture()
def tmp_folder() -> str:
    return tempfile.mkdtemp(prefix="linkscope-test-")


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con

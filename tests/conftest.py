import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tidewater-warehouse-"))
        .config("spark.ui.showConsoleProgress", "false")
        # A zone with a daylight-saving gap, so zone-less parsing is really exercised.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidewater-test-")

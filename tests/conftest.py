import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="formledger-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("formledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="formledger-out-")


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")

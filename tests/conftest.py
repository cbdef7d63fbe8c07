import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from tessera_support import data_root


@pytest.fixture(scope="session")
def spark():
    tmp = tempfile.mkdtemp(prefix="tessera-tests-")
    s = (SparkSession.builder.master("local[*]")
         .appName("tessera-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .config("spark.checkpoint.dir", f"{tmp}/checkpoints")
         .config("spark.sql.warehouse.dir", f"{tmp}/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="tessera-out-")

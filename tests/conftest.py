import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from echoqa.session import apply_recommended_conf


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    here = os.path.dirname(os.path.abspath(__file__))
    repo = os.path.dirname(here)
    # Workers import the library and the helpers defined in the test modules.
    os.environ["PYTHONPATH"] = os.pathsep.join([repo, here, os.environ.get("PYTHONPATH", "")])
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(s)
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="echoqa-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")

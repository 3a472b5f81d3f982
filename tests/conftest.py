import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Spark's workers


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tallyhall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
    )
    active = SparkSession.getActiveSession()
    if active is None:
        active = builder.getOrCreate()
    active.sparkContext.setLogLevel("ERROR")
    yield active


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tallyhall-test-")

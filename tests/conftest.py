"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tablewright.session import DEFAULT_CONF

TABLES = ["pizza_menu", "pizza_order_lines", "order_line_feed", "property_sales",
          "property_sale_csv", "order_workbook_files", "table_visits", "orders", "lineitem", "part"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablewright-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("tablewright-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", scratch))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tablewright-case-")

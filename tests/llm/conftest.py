"""Python workers of the shared test session find the library wherever the tests are started."""

import os

import pytest


@pytest.fixture(autouse=True)
def importable_on_workers(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root

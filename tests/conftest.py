"""Shared fixtures: one local Spark session, the sample data folders, and helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="area-analytics-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("area-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """The smallest sample folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="area-analytics-test-")


def norm(v):
    """Order-insensitive, engine-neutral form of one value."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (2, "nan") if math.isnan(f) else (1, round(f, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if hasattr(v, "toArray"):
        return (3, tuple(norm(float(x)) for x in v.toArray()))
    return (5, str(v))


def rows_of(values) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in values)


LINE_COLUMNS = "line_id bigint, file_name string, line_no int, value string, ingested_at timestamp"


def line_table(spark, values, file_name="export_2021_03.csv", ingested_at=dt.datetime(2021, 4, 1, 6, 0)):
    """A line table built from text lines, numbered in order."""
    rows = [(i + 1, file_name, i + 1, v, ingested_at) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINE_COLUMNS)

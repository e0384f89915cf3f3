"""Shared fixtures: one local Spark session, the test-table folder and DuckDB views over it."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("corpus_lines", "documents", "run_log", "timing_sheets", "tuning_trials", "tuning_params")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("lexiband-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="lexiband-tests-")
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(small_root):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(small_root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows, digits: int = 6):
    """Rows as sorted tuples with doubles rounded, for order-insensitive comparison."""
    out = []
    for row in rows:
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in row))
    return sorted(out, key=repr)


def assert_same(df, con, sql, digits: int = 6):
    got = normalized([tuple(r) for r in df.collect()], digits)
    expected = normalized(con.execute(sql).fetchall(), digits)
    assert len(got) == len(expected)
    assert got == expected

"""Shared Spark session and helpers for building small input tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from ledgerworks.schemas import SCHEMAS
from ledgerworks.session import RECOMMENDED_CONF
from ledgerworks.sources.tables import Sources

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[4]").appName("ledgerworks-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _value(v):
    if isinstance(v, float):
        return Decimal(str(v))
    return v


def make_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Sources from small lists of dicts; missing columns are null, all tables exist."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(_value(r.get(f.name)) for f in schema.fields) for r in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return Sources(spark, frames=frames)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def collect(df, *cols, order=None):
    """Rows as tuples of the given columns, sorted."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)

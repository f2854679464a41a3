"""Each job with a DuckDB statement of its result agrees with it, on sample and odd data.

The odd data set is a small copy of the tables with nulls, repeated rows and
repeated keys.
"""

import glob
import os

import duckdb
import pytest
from conftest import data_dir

from ledgerworks import jobs
from ledgerworks.plans.oracle import available, oracle

DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request):
    folder = data_dir(request.param)
    c = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, c


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, data, name):
    folder, con = data
    expected = _norm(con.execute(oracle(name)).fetchall())
    got = _norm(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == expected

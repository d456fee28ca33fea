"""Each job against its reference SQL, run by DuckDB over the same tables.

Run over the folder of odd rows (nulls, repeated rows and keys) and sf0.001.
"""

from __future__ import annotations

import duckdb
import pytest

from callscope import jobs
from callscope.reference_sql import REFERENCE_SQL

from helpers import as_counter

FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for f in FOLDERS:
        con = duckdb.connect()
        for t in ("export_files", "call_records", "dialer_vocabulary"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{f}/{t}.parquet')")
        cons[f] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, duck, folder, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    res = duck[folder].execute(REFERENCE_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    assert as_counter(df.collect()) == as_counter(res.fetchall())


def test_latest_exports_cap_at_a_scale_where_it_bites(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    for t in ("export_files", "call_records", "dialer_vocabulary"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    n_files = con.execute("SELECT count(*) FROM export_files").fetchone()[0]
    assert n_files > 100
    df = jobs.load_latest_exports(spark, folder)
    res = con.execute(REFERENCE_SQL["load_latest_exports"])
    assert [d[0] for d in res.description] == df.columns
    assert as_counter(df.collect()) == as_counter(res.fetchall())

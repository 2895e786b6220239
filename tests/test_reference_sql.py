"""Stage jobs compared with their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from scorebook import jobs
from scorebook.sources.sql import REFERENCE_QUERIES, reference_sql


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for table in ("match_files", "load_history"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    expected = sorted(tuple(r) for r in con.sql(reference_sql(name)).fetchall())
    got = sorted(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
    assert got == expected

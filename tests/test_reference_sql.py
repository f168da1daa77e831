"""Every job against its DuckDB statement over the stored input tables."""

from __future__ import annotations

import json

import pytest

from candlelab.plans import historical, historical_sql, live, live_sql
from tests.conftest import duck_over, sorted_rows


def _cases():
    for module, sql_module in ((historical, historical_sql), (live, live_sql)):
        for name in sorted(n[4:] for n in dir(module) if n.startswith("run_")):
            sql = getattr(sql_module, name.upper() + "_SQL", None)
            if sql is not None:
                yield pytest.param(getattr(module, "run_" + name), sql, id=name)


# Spark column types and the DuckDB types that state the same values.
MATCHING_TYPES = {
    "string": "VARCHAR",
    "double": "DOUBLE",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN",
    "binary": "BLOB",
}


def _parsed(v):
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    con = duck_over(data_dir)
    expected = con.execute(sql).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert [MATCHING_TYPES[t] for _, t in got.dtypes] == [str(t) for t in con.sql(sql).types]
    g = sorted_rows([tuple(_parsed(x) for x in r) for r in got.collect()])
    e = sorted_rows([tuple(_parsed(x) for x in r) for r in expected])
    assert len(g) == len(e)
    assert g == e

"""Every job that has reference SQL returns exactly what the SQL returns, on
the regular tables and on the small tables with NULLs, copies and repeated
keys."""

import os

import pytest

from faresight.plans import jobs, jobs_sql

from helpers import duck_over, duck_rows, rows_of

NAMES = sorted(n.lower() for n in dir(jobs_sql) if n.isupper() and hasattr(jobs, n.lower()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck_rows(duck_over(tables_dir), getattr(jobs_sql, name.upper()))
    assert df.columns == cols
    assert rows_of(df) == expected

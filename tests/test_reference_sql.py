"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from crunchtime.plans import jobs
from crunchtime.plans import reference_sql as R
from support import assert_same_rows, duck, spark_rows, sql_rows, tables_dir

PAIRS = {
    name[: -len("_SQL")].lower(): getattr(R, name)
    for name in dir(R)
    if name.endswith("_SQL") and name not in ("CLOCK_SQL", "MARGIN_SQL", "SEASON_SQL", "FILL_SQL")
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    path = tables_dir(request.param) if request.param != "odd" else os.path.join(os.path.dirname(tables_dir("sf0.01")), "odd")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    job = getattr(jobs, name)
    assert_same_rows(spark_rows(job(spark, path)), sql_rows(con, PAIRS[name]))

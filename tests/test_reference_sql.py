"""Each report with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import diff, duck
from tradewise import jobs
from tradewise.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(n for n in SQL if not n.startswith("approx")))
def test_matches_reference_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    assert diff(result, con, SQL[name]) is None


@pytest.mark.parametrize("name", ["approx_monthly_kpis", "approx_daily_products_sold"])
def test_estimates_within_five_percent(spark, folder, con, name):
    got = {tuple(r[:-3] if name.startswith("approx_monthly") else r[:1]): r for r in
           getattr(jobs, name)(spark, folder).collect()}
    res = con.execute(SQL[name])
    want = res.fetchall()
    assert len(got) == len(want)
    for row in want:
        key = tuple(row[:2]) if name.startswith("approx_monthly") else (row[0],)
        est = got[key]
        for exact, approx in zip(row[len(key):], list(est)[len(key):]):
            assert abs(approx - exact) <= 0.05 * exact

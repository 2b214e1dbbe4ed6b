"""Every batch job against the SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import data_dir, diff, duck_rows, duckdb_for, normalize, spark_rows
from staylens import jobs

JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duckdb_for(root)


def test_every_job_has_sql():
    assert len(JOBS_WITH_SQL) >= 35


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    got = normalize(spark_rows(getattr(jobs, name)(spark, root)))
    want = normalize(duck_rows(con, getattr(jobs, name.upper() + "_SQL")))
    assert got == want, diff(got, want)


def test_report_rows_come_in_display_order(spark, tables):
    root, con = tables
    got = spark_rows(jobs.stay_ranking_report(spark, root))
    want = duck_rows(con, jobs.STAY_RANKING_REPORT_SQL)
    def key(r):
        return (r[0], r[2], -1 if r[3] is None else r[3], -r[4])

    assert [key(r) for r in got] == sorted(key(r) for r in got)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert spark.table("type_results").count() == len(got)


def test_popular_stay_types_come_in_display_order(spark, tables):
    root, con = tables
    got = spark_rows(jobs.popular_stay_types(spark, root))
    want = duck_rows(con, jobs.POPULAR_STAY_TYPES_SQL)
    assert got == want

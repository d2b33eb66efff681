"""Every job that has reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from fairscope.plans import (
    audit_jobs, audit_runs, segment_jobs,
    stream_jobs,
)
from tests.compare import assert_same_rows
from tests.conftest import duck

# Jobs whose SQL states a different job's result (the run returns that table).
SQL_FOR = {
    "full_audit_run": (audit_runs, audit_jobs.FAIRNESS_REPORT_SQL),
    "fairness_metrics_run": (audit_runs, audit_jobs.FAIRNESS_METRICS_ROW_SQL),
    "error_rate_report_run": (audit_runs, audit_jobs.ERROR_RATE_REPORT_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_persons_within_five_percent(spark, data_root, odd_dir, which):
    base = odd_dir if which == "odd" else f"{data_root}/sf0.01"
    got = {r.race: r for r in segment_jobs.approx_distinct_persons(spark, base).collect()}
    exact = duck(base).execute(segment_jobs.EXACT_DISTINCT_PERSONS_SQL).df().set_index("race")
    assert set(got) == set(exact.index)
    for race, r in got.items():
        assert r.rows == exact.loc[race, "rows"]
        assert abs(r.persons_approx - exact.loc[race, "persons_approx"]) <= 0.05 * exact.loc[race, "persons_approx"]


def test_months_are_utc_whatever_the_session_zone(spark, data_root):
    base = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in [(segment_jobs.monthly_fairness_trend, segment_jobs.MONTHLY_FAIRNESS_TREND_SQL),
                         (stream_jobs.stream_monthly_error_rates, stream_jobs.STREAM_MONTHLY_ERROR_RATES_SQL),
                         (segment_jobs.local_monthly_fairness_trend,
                          segment_jobs.LOCAL_MONTHLY_FAIRNESS_TREND_SQL)]:
            assert_same_rows(job(spark, base).toPandas(), duck(base).execute(sql).df())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

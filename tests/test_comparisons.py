"""Comparisons and histories on small tables worked out by hand."""

import datetime

import pytest

from fairscope.operators import comparisons as cp
from fairscope.operators import history as hs
from fairscope.operators import ranking as rk
from fairscope.operators import segments as sg
from fairscope.operators.cohort import audit_view
from fairscope.plans.comparison_jobs import ALIKE, COMPARISONS
from fairscope.sources.tables import AGENCIES_SCHEMA, ASSESSMENTS_SCHEMA, OUTCOME_UPDATES_SCHEMA

U, P = "African-American", "Caucasian"


def day(n, year=2014, month=1):
    return datetime.datetime(year, month, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)


def screenings(spark, rows):
    """Made-up screenings; columns not given are NULL."""
    names = ASSESSMENTS_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ASSESSMENTS_SCHEMA)


def row(i, race, y, score, **more):
    return dict(assessment_id=i, person_id=i, agency_id=1, extracted_at=day(0), race=race, two_year_recid=y, decile_score=score, sex="Male") | more


def test_selectors(spark):
    df = screenings(spark, [row(1, U, 0, 9), row(2, U, 0, 1, sex="Female"), row(3, P, 0, 1), row(4, P, 0, 1, sex="Female"), row(5, P, 0, 1, sex=None)])
    out = {(r.comparison, r.metric): r for r in cp.selector_report(audit_view(df, keep=["sex"]), COMPARISONS).collect()}
    assert len(out) == 40
    assert out["race", "fpr_gap_pp"].value == pytest.approx(50) and out["race", "fpr_gap_pp"].n_p == 3
    assert out["sex", "fpr_gap_pp"].value == pytest.approx(-50)
    assert out["race_among_men", "fpr_gap_pp"].value == pytest.approx(100)
    assert out["race_among_women", "disparate_impact_predictions"].value is None


def test_like_for_like(spark):
    same = dict(age=30, priors_count=1, c_charge_degree="F")
    df = screenings(spark, [
        row(1, U, 0, 9, **same), row(2, U, 0, 9, **same), row(3, P, 0, 9, **same), row(4, P, 0, 1, **same),
        row(5, U, 0, 1, **same | {"age": 40}), row(6, U, 0, 1, **same | {"age": None}), row(7, P, 0, 1, **same | {"age": None})])
    out = {r.two_year_recid: r for r in cp.like_for_like_gap(audit_view(df, keep=ALIKE), ALIKE).collect()}
    assert (out[0].n_u, out[0].matched_u) == (4, 2)
    assert out[0].raw_gap_pp == pytest.approx(50 - 100 / 3) and out[0].adjusted_gap_pp == pytest.approx(50)
    assert tuple(out[1]) == (1, 0, 0, None, None)


def test_recovered_races(spark):
    df = screenings(spark, [
        row(1, U, 0, 9), row(2, " african american", 0, 1), row(3, "Unknown", 0, 9, person_id=1), row(4, None, 0, 9, person_id=None),
        row(5, P, 0, 1, person_id=5), row(6, U, None, 1, person_id=5), row(7, "", 0, 9, person_id=5)])
    out = {r.metric: r for r in cp.recovered_race_report(df).collect()}
    assert len(out) == 10
    assert (out["rows_u"].exact_value, out["rows_u"].recovered_value) == (1, 3)
    assert (out["rows_p"].exact_value, out["rows_p"].recovered_value) == (1, 1)
    assert out["fpr_gap_pp"].recovered_value == pytest.approx(200 / 3)


def updates(spark, rows):
    return spark.createDataFrame([(i, a, t, y, None, s) for i, a, t, y, s in rows], OUTCOME_UPDATES_SCHEMA)


def test_source_agreement(spark):
    told = updates(spark, [(1, 1, day(1), 1, "a"), (2, 1, day(2), 0, "a"), (3, 1, day(1), 0, "b"), (4, 2, day(1), 1, "a"), (5, 2, day(1), 1, "b"),
                           (6, 2, day(1), 1, None), (7, 9, day(1), 1, "a"), (8, 9, day(1), 1, "b")])
    r, = cp.source_agreement(screenings(spark, [row(1, U, 0, 9), row(2, U, 0, 9)]), told).collect()
    assert (r.source_a, r.source_b, r.screenings, r.agree_pct, r.kappa) == ("a", "b", 2, 100, 1)


def test_restated_quarters(spark):
    df = screenings(spark, [row(1, U, 0, 9), row(2, P, 0, 1), row(2, P, 0, 9, extracted_at=day(0, month=7))])
    told = updates(spark, [(1, 1, day(0, month=4), 1, "a"), (2, 3, day(0, month=4), 1, "a")])
    first, third = sorted(hs.restated_quarters(df, told).collect())
    assert (str(first.quarter), first.n_u, first.n_p, first.fpr_gap_pp) == ("2014-01-01", 1, 1, 100)
    assert (str(third.quarter), third.n_u, third.di_predictions, third.fpr_gap_pp) == ("2014-07-01", 1, 1, None)


def test_rescreening_survival(spark):
    df = screenings(spark, [row(1, U, 0, 9, screened_at=day(0)), row(2, P, 0, 1, person_id=1, screened_at=day(10)),
                            row(3, U, 0, 9, screened_at=day(0)), row(4, U, 0, 9, person_id=3, screened_at=day(0)), row(5, P, 0, 9, screened_at=day(20))])
    r, = hs.rescreening_survival(df).collect()
    assert (r.race, r.predicted_high_risk, r.day, r.at_risk, r.events) == (U, 1, 10, 3, 1)
    assert r.survival == pytest.approx(2 / 3)


def test_scorecards(spark):
    df = screenings(spark, [row(1, U, 0, 9, screened_at=day(0)), row(2, P, 0, 1, screened_at=day(0)), row(3, U, 0, 1, screened_at=day(0, 2015)),
                            row(4, P, 0, 1, screened_at=day(0, 2015)), row(5, P, 0, 9, agency_id=2, screened_at=day(0, 2015)),
                            row(6, P, 0, 9, agency_id=3, screened_at=day(0, 2015))])
    agencies = spark.createDataFrame([(1, "One", "TX", None, None, "UTC", day(0)), (2, "Two", "TX", None, None, "UTC", day(0))], AGENCIES_SCHEMA)
    out = {(r.agency_id, r.year): r for r in hs.agency_scorecards(df, agencies).collect()}
    assert out[1, 2014].fpr_gap_pp == 100 and out[1, 2014].previous_fpr_gap_pp is None
    assert out[1, 2015].fpr_gap_pp == 0 and out[1, 2015].previous_fpr_gap_pp == 100 and out[1, 2015].state_fpr_gap_pp == -50
    assert out[3, 2015].state is None and out[3, 2015].state_fpr_gap_pp is None


def test_empty_tables(spark):
    none = screenings(spark, [])
    view = audit_view(none, keep=["agency_id", "sex"])
    r, = sg.rollup_counts(view, {"each": ["agency_id", "race"], "all": []}, ["agency_id", "race"]).collect()
    assert tuple(r) == ("all", None, None, 0, 0, 0, 0, 0)
    assert cp.selector_report(view, COMPARISONS).count() == 40
    assert cp.recovered_race_report(none).count() == 10
    assert rk.equal_fpr_threshold(view, "race", U, P).count() == 0
    assert hs.restated_quarters(none, updates(spark, [])).count() == 0
    assert hs.rescreening_survival(none).count() == 0

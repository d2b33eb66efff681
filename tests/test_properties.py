"""Invariants between results, and metrics on random tables against a plain-Python count."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import metrics as mt
from fairscope.plans import audit_jobs, score_jobs, segment_jobs
from fairscope.sources.tables import read_assessments


def test_sweep_at_five_equals_confusion_counts(spark, sf001):
    sweep = {r.race: r for r in score_jobs.threshold_sweep(spark, sf001).where("threshold = 5").collect()}
    counts = {r.race: r for r in audit_jobs.confusion_counts(spark, sf001).collect()}
    assert set(sweep) == set(counts)
    for race, c in counts.items():
        assert (sweep[race].tn, sweep[race].fp, sweep[race].fn, sweep[race].tp) == (c.tn, c.fp, c.fn, c.tp)
        assert c.tn + c.fp + c.fn + c.tp == c.n


def test_rollup_levels_add_up(spark, odd_dir):
    rows = segment_jobs.confusion_counts_rollup(spark, odd_dir).toPandas()
    cols = ["tn", "fp", "fn", "tp", "n"]
    fine = rows[rows.level == "agency_race_sex"].groupby(["agency_id", "race"])[cols].sum()
    mid = rows[rows.level == "agency_race"].set_index(["agency_id", "race"])[cols]
    assert (fine.sort_index() == mid.sort_index()).all().all()
    by_race = rows[rows.level == "agency_race"].groupby("race")[cols].sum()
    race = rows[rows.level == "race"].set_index("race")[cols]
    assert (by_race.sort_index() == race.sort_index()).all().all()
    assert (race.sum() == rows[rows.level == "all"][cols].iloc[0]).all()


def test_crosstab_rows_sum_to_hundred(spark, odd_dir):
    for job, key in [(audit_jobs.outcome_crosstab_race, "race"), (audit_jobs.outcome_crosstab_sex, "sex")]:
        out = job(spark, odd_dir).toPandas()
        assert out.groupby(key)["pct"].sum().apply(lambda v: math.isclose(v, 100.0)).all()
        assert out.groupby(key).size().eq(2).all()


def test_histogram_plus_missing_scores_is_cell_size(spark, odd_dir):
    hist = score_jobs.score_histogram(spark, odd_dir).toPandas().groupby(["race", "two_year_recid"])["n"].sum()
    view = co.audit_view(read_assessments(spark, odd_dir))
    cells = {(r.race, r.y): (r.rows, r.missing) for r in view.groupBy("race", "y").agg(
        F.count("*").alias("rows"), F.count_if(F.col("s").isNull()).alias("missing")).collect()}
    for (race, y), (rows, missing) in cells.items():
        assert hist.get((race, y), 0) + missing == rows


def test_fnr_gap_is_minus_equal_opportunity(spark, sf001):
    report = {r.metric: r.value for r in audit_jobs.fairness_report(spark, sf001).collect()}
    assert report["fnr_gap_pp"] == pytest.approx(-100 * report["equal_opportunity_difference"])


RACES = ["African-American", "Caucasian", "Hispanic", "caucasian", None]
ROW = st.tuples(st.sampled_from(RACES), st.sampled_from([0, 1, 1, 0, 2, None]),
                st.one_of(st.none(), st.integers(min_value=-1, max_value=10)))


def brute_metrics(rows):
    cells = {}
    for race, y, s in rows:
        if race not in ("African-American", "Caucasian") or y not in (0, 1):
            continue
        p = 1 if s is not None and s >= 5 else 0
        c = cells.setdefault(race, {"tn": 0, "fp": 0, "fn": 0, "tp": 0})
        c[{(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}[(y, p)]] += 1

    def div(a, b):
        return None if a is None or b in (None, 0) else a / b

    def rates(race):
        c = cells.get(race, {"tn": 0, "fp": 0, "fn": 0, "tp": 0})
        n = sum(c.values())
        return {"base": div(c["tp"] + c["fn"], n), "sel": div(c["tp"] + c["fp"], n),
                "tpr": div(c["tp"], c["tp"] + c["fn"]), "fpr": div(c["fp"], c["fp"] + c["tn"]),
                "fnr": div(c["fn"], c["fn"] + c["tp"])}

    def sub(a, b):
        return None if a is None or b is None else a - b
    u, p = rates("African-American"), rates("Caucasian")
    aod = None if sub(u["fpr"], p["fpr"]) is None or sub(u["tpr"], p["tpr"]) is None else (
        (u["fpr"] - p["fpr"]) + (u["tpr"] - p["tpr"])) / 2
    return {
        "disparate_impact_labels": div(u["base"], p["base"]),
        "statistical_parity_difference": sub(u["base"], p["base"]),
        "equal_opportunity_difference": sub(u["tpr"], p["tpr"]),
        "average_odds_difference": aod,
        "disparate_impact_predictions": div(u["sel"], p["sel"]),
        "fpr_gap_pp": None if sub(u["fpr"], p["fpr"]) is None else 100 * (u["fpr"] - p["fpr"]),
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=30))
def test_metrics_match_plain_counting(spark, rows):
    df = spark.createDataFrame(rows, "race string, two_year_recid int, decile_score int")
    expected = brute_metrics(rows)
    got = mt.fairness_metrics(df, names=list(expected)).first().asDict()
    for name, value in expected.items():
        if value is None:
            assert got[name] is None, name
        else:
            assert got[name] == pytest.approx(value), name


def test_repartitioning_leaves_metrics_unchanged(spark, sf001):
    df = read_assessments(spark, sf001)
    a = mt.fairness_metrics(df).first().asDict()
    b = mt.fairness_metrics(df.repartition(7, "assessment_id")).first().asDict()
    c = mt.fairness_metrics(df.coalesce(1)).first().asDict()
    for name, value in a.items():
        assert b[name] == pytest.approx(value) and c[name] == pytest.approx(value)

"""Golden values on a small hand-built screening table, and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import confusion as cf
from fairscope.operators import distribution as ds
from fairscope.operators import metrics as mt
from fairscope.spec import COMPAS_SPEC

# Made-up screenings for the test: deliberately asymmetric groups, two rows
# outside the audited races, and scores 4 and 5 straddling the threshold.
ROWS = [
    ("Male", 40, "Other", 0, 0, 0, 0, "F", 0, 1, "Low"),
    ("Male", 41, "Caucasian", 0, 0, 0, 4, "F", 1, 6, "Medium"),
    ("Female", 39, "Caucasian", 0, 0, 0, 0, "M", 1, 4, "Low"),
    ("Male", 47, "Caucasian", 0, 0, 0, 1, "F", 1, 2, "Low"),
    ("Female", 23, "Caucasian", 0, 0, 1, 0, "M", 0, 5, "Medium"),
    ("Male", 55, "Caucasian", 0, 0, 0, 0, "M", 0, 1, "Low"),
    ("Female", 61, "Caucasian", 0, 0, 0, 0, "M", 0, 1, "Low"),
    ("Male", 37, "Caucasian", 0, 0, 0, 2, "F", 0, 3, "Low"),
    ("Male", 30, "Caucasian", 0, 0, 0, 1, "F", 0, 4, "Low"),
    ("Male", 21, "African-American", 1, 0, 1, 3, "F", 1, 10, "High"),
    ("Male", 24, "African-American", 0, 1, 0, 5, "F", 1, 8, "High"),
    ("Female", 29, "African-American", 0, 0, 0, 6, "F", 1, 7, "Medium"),
    ("Male", 33, "African-American", 0, 0, 0, 2, "M", 1, 5, "Medium"),
    ("Male", 45, "African-American", 0, 0, 0, 1, "F", 1, 4, "Low"),
    ("Male", 22, "African-American", 0, 0, 0, 1, "F", 0, 9, "High"),
    ("Female", 27, "African-American", 0, 0, 0, 2, "M", 0, 5, "Medium"),
    ("Female", 50, "African-American", 0, 0, 0, 0, "M", 0, 1, "Low"),
    ("Male", 38, "African-American", 0, 0, 0, 0, "F", 0, 2, "Low"),
    ("Male", 35, "African-American", 0, 0, 0, 1, "M", 0, 4, "Low"),
    ("Female", 31, "Hispanic", 0, 0, 0, 7, "F", 1, 9, "High"),
]
SCHEMA = ("sex string, age int, race string, juv_fel_count int, juv_misd_count int, juv_other_count int, "
          "priors_count int, c_charge_degree string, two_year_recid int, decile_score int, score_text string")


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_group(df, key="race"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_confusion_counts(table):
    counts = by_group(cf.confusion_counts(co.audit_view(table), ["race"]))
    aa, ca = counts["African-American"], counts["Caucasian"]
    assert (aa["n"], aa["tn"], aa["fp"], aa["fn"], aa["tp"]) == (10, 3, 2, 1, 4)
    assert (ca["n"], ca["tn"], ca["fp"], ca["fn"], ca["tp"]) == (8, 4, 1, 2, 1)
    assert aa["mean_score"] == pytest.approx(5.5)
    assert ca["mean_score"] == pytest.approx(3.25)


def test_group_report(table):
    rep = by_group(cf.group_report(co.audit_view(table), "race"))
    assert rep["African-American"]["fpr_pct"] == pytest.approx(40)
    assert rep["African-American"]["fnr_pct"] == pytest.approx(20)
    assert rep["African-American"]["ppr_pct"] == pytest.approx(60)
    assert rep["Caucasian"]["fpr_pct"] == pytest.approx(20)
    assert rep["Caucasian"]["fnr_pct"] == pytest.approx(66.666667)
    assert rep["Caucasian"]["ppr_pct"] == pytest.approx(25)


def test_between_group_metrics(table):
    report = {r.metric: r.value for r in mt.fairness_report(table).collect()}
    assert list(report) == mt.REPORT_METRICS
    assert report["disparate_impact_labels"] == pytest.approx(1.333333, rel=1e-6)
    assert report["statistical_parity_difference"] == pytest.approx(0.125)
    assert report["mean_difference"] == pytest.approx(0.125)
    assert report["equal_opportunity_difference"] == pytest.approx(0.466667, rel=1e-5)
    assert report["average_odds_difference"] == pytest.approx(0.333333, rel=1e-5)
    assert report["disparate_impact_predictions"] == pytest.approx(2.4)
    assert report["fpr_gap_pp"] == pytest.approx(20)
    assert report["fnr_gap_pp"] == pytest.approx(-46.666667, rel=1e-6)
    # Identities between the metrics.
    assert report["equal_opportunity_difference"] == pytest.approx(-report["fnr_gap_pp"] / 100)
    assert report["average_odds_difference"] == pytest.approx(
        (report["fpr_gap_pp"] / 100 + report["equal_opportunity_difference"]) / 2)


def test_bands(table):
    row = mt.fairness_bands(table).first()
    assert row.di_above_0_8 is True and row.di_two_sided is False and row.spd_within_0_1 is False


def test_profile(table):
    assert co.dataset_shape(table).first().asDict() == {"rows": 18, "columns": 15}
    assert co.overall_selection_rate(table).first()[0] == pytest.approx(44.444444, rel=1e-6)
    assert co.score_range(table).first().asDict() == {"min_score": 1, "max_score": 10}
    sex = {(r.sex, r.outcome_label): r.pct for r in cf.outcome_crosstab(
        co.audit_view(table, keep=["sex"]), "sex").collect()}
    assert sex[("Female", "Reincidió")] == pytest.approx(33.333333, rel=1e-6)
    assert sex[("Male", "Reincidió")] == pytest.approx(50)


def test_quartiles_and_bandwidth(table):
    view = co.audit_view(table).withColumn("two_year_recid", F.col("y"))
    cell = ["race", "two_year_recid"]
    hist = ds.score_histogram(view, cell)
    q = {(r.race, r.two_year_recid): (r.n, r.q1, r.median, r.q3) for r in ds.quartiles(hist, cell).collect()}
    assert q[("African-American", 0)] == (5, 2, 4, 5)
    assert q[("African-American", 1)] == (5, 5, 7, 8)
    assert q[("Caucasian", 0)] == (5, 1, 3, 4)
    assert q[("Caucasian", 1)] == (3, 3, 4, 5)
    dens = ds.kde(hist, cell).toPandas()
    bw = dens.groupby(["race", "two_year_recid"])["bandwidth"].first().to_dict()
    assert bw[("African-American", 0)] == pytest.approx(2.257313, rel=1e-6)
    assert bw[("African-American", 1)] == pytest.approx(1.730388, rel=1e-6)
    assert bw[("Caucasian", 0)] == pytest.approx(1.296525, rel=1e-6)
    assert bw[("Caucasian", 1)] == pytest.approx(1.605483, rel=1e-6)
    assert dens.groupby(["race", "two_year_recid"]).size().eq(100).all()
    # The grid density integrates to about one.
    for _, g in dens.groupby(["race", "two_year_recid"]):
        step = g["score"].diff().dropna().mean()
        assert (g["density"].sum() * step) == pytest.approx(1.0, abs=0.02)


def test_positive_label_zero_flips(table):
    spec = COMPAS_SPEC.__class__(positive_label=0)
    m = mt.fairness_metrics(table, spec).first()
    assert m.disparate_impact_labels == pytest.approx(0.8)
    assert m.disparate_impact_predictions == pytest.approx(0.533333, rel=1e-5)


def test_swapping_groups_negates_and_inverts(table):
    a = mt.fairness_metrics(table).first().asDict()
    b = mt.fairness_metrics(table, COMPAS_SPEC.swapped()).first().asDict()
    for name in ["statistical_parity_difference", "equal_opportunity_difference", "average_odds_difference",
                 "fpr_gap_pp", "fnr_gap_pp"]:
        assert b[name] == pytest.approx(-a[name])
    for name in ["disparate_impact_labels", "disparate_impact_predictions"]:
        assert b[name] == pytest.approx(1 / a[name])


def test_duplicating_rows_keeps_rates(table):
    doubled = table.unionByName(table)
    a = mt.fairness_metrics(table).first().asDict()
    b = mt.fairness_metrics(doubled).first().asDict()
    for name, value in a.items():
        assert b[name] == pytest.approx(value)


def test_absent_privileged_group_gives_nulls(table):
    only_u = table.where(F.col("race") != "Caucasian")
    report = {r.metric: r.value for r in mt.fairness_report(only_u).collect()}
    assert len(report) == 8 and all(v is None for v in report.values())


def test_zero_denominators(spark):
    # Made-up rows: the unprivileged group has no negatives, the privileged no positives.
    rows = [("African-American", 1, 6), ("African-American", 1, 2), ("Caucasian", 0, 7), ("Caucasian", 0, 1)]
    df = spark.createDataFrame(rows, "race string, two_year_recid int, decile_score int")
    m = mt.fairness_metrics(df, names=["fpr_gap_pp", "fnr_gap_pp", "equal_opportunity_difference",
                                       "average_odds_difference", "disparate_impact_labels"]).first()
    assert m.fpr_gap_pp is None and m.fnr_gap_pp is None and m.equal_opportunity_difference is None
    assert m.average_odds_difference is None and m.disparate_impact_labels is None
    rep = by_group(cf.group_report(co.audit_view(df), "race"))
    assert rep["African-American"]["fpr_pct"] == 0.0 and rep["Caucasian"]["fnr_pct"] == 0.0
    cm = cf.confusion_matrix_pct(cf.confusion_counts(co.audit_view(df), ["race"]), "race").collect()
    assert len(cm) == 8
    assert all(r.pct is None for r in cm if r.race == "African-American" and r.actual == 0)


def test_missing_and_nan_scores_are_low_risk(spark):
    # Made-up rows with a NULL and a NaN score.
    rows = [("African-American", 1, None), ("African-American", 0, float("nan")), ("Caucasian", 1, 9.0),
            ("Caucasian", 0, 2.0)]
    df = spark.createDataFrame(rows, "race string, two_year_recid int, decile_score double")
    counts = by_group(cf.confusion_counts(co.audit_view(df), ["race"]))
    assert counts["African-American"]["fn"] == 1 and counts["African-American"]["tn"] == 1
    assert counts["African-American"]["n"] == 2 and counts["African-American"]["mean_score"] is None


def test_validation_counts(spark):
    # Made-up rows breaking one rule each, plus one valid row and one outside the cohort.
    rows = [
        ("Male", 30, "Caucasian", 0, 0, 0, 1, 0, 5),
        ("Unknown", 30, "Caucasian", 0, 0, 0, 1, 0, 5),
        ("Male", None, "Caucasian", 0, 0, 0, 1, 1, 5),
        ("Male", 30, "African-American", 0, 0, 0, 1, None, 5),
        ("Male", 30, "African-American", 0, 0, 0, 1, 2, 5),
        ("Male", 30, "African-American", 0, 0, 0, 1, 1, -1),
        ("Male", 30, "African-American", 0, 0, 0, 1, 1, None),
        ("Male", 30, "caucasian", 0, 0, 0, 1, 1, 5),
    ]
    df = spark.createDataFrame(rows, "sex string, age int, race string, juv_fel_count int, juv_misd_count int, "
                                     "juv_other_count int, priors_count int, two_year_recid int, decile_score int")
    v = co.validate_dataset(df).first().asDict()
    assert v == {"rows": 7, "label_null": 1, "label_invalid": 1, "sex_unmapped": 1, "feature_null": 1,
                 "score_null": 1, "score_out_of_range": 1, "valid_rows": 1}


def test_weighted_summary_equals_rows(table):
    """The weighted cohort summary gives every count-based table the rows give."""
    summary = co.cohort_summary(table)
    a = mt.fairness_metrics(table).first().asDict()
    b = mt.fairness_metrics(summary).first().asDict()
    for name, value in a.items():
        assert b[name] == pytest.approx(value)
    assert co.validate_dataset(summary).first() == co.validate_dataset(table).first()
    assert math.isclose(co.overall_selection_rate(summary).first()[0], co.overall_selection_rate(table).first()[0])

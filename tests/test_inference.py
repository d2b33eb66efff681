"""Intervals, tests, resampling and the logistic model against direct computations."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fairscope.operators import cohort as co
from fairscope.operators import confusion as cf
from fairscope.operators import inference as inf
from fairscope.operators import metrics as mt
from fairscope.sources.tables import read_assessments


def counts_of(spark, base):
    view = co.audit_view(read_assessments(spark, base))
    return cf.confusion_counts(view, ["race"]), mt.side_counts(view)


def test_wilson_matches_formula(spark, sf001):
    counts, _ = counts_of(spark, sf001)
    rows = inf.wilson_intervals(inf.rate_counts(counts, "race")).collect()
    assert len(rows) == 8
    z = inf.Z_95
    for r in rows:
        k, m = r.k, r.m
        centre = (k + z * z / 2) / (m + z * z)
        half = z * math.sqrt(k * (m - k) / m + z * z / 4) / (m + z * z)
        assert r.lower_pct == pytest.approx(100 * (centre - half))
        assert r.upper_pct == pytest.approx(100 * (centre + half))
        assert r.lower_pct <= r.estimate_pct <= r.upper_pct


def test_bootstrap_brackets_estimate(spark, sf001):
    _, sides = counts_of(spark, sf001)
    rows = {r.metric: r for r in inf.bootstrap_intervals(sides, replicates=400).collect()}
    assert set(rows) == set(inf.RESAMPLED_METRICS)
    for r in rows.values():
        assert r.replicates == 400
        assert r.lower <= r.estimate <= r.upper
    observed = mt.fairness_metrics(read_assessments(spark, sf001), names=["fpr_gap_pp"]).first()[0]
    assert rows["fpr_gap_pp"].estimate == pytest.approx(observed)


def test_bootstrap_is_reproducible(spark, sf001):
    _, sides = counts_of(spark, sf001)
    a = inf.bootstrap_intervals(sides, replicates=200, partitions=2).toPandas().sort_values("metric")
    b = inf.bootstrap_intervals(sides, replicates=200, partitions=5).toPandas().sort_values("metric")
    assert np.allclose(a[["lower", "upper"]].to_numpy(), b[["lower", "upper"]].to_numpy())


def test_permutation_null_and_strong_effect(spark):
    # Made-up side counts: identical groups (no effect) and a large FPR gap.
    same = spark.createDataFrame([(50, 50, 40, 60, 200, 50, 50, 40, 60, 200)],
                                 "tn_u long, fp_u long, fn_u long, tp_u long, n_u long, "
                                 "tn_p long, fp_p long, fn_p long, tp_p long, n_p long")
    r = inf.permutation_test_fpr_gap(same).first()
    assert r.fpr_gap_pp == pytest.approx(0) and r.p_value == pytest.approx(1)
    strong = spark.createDataFrame([(20, 80, 40, 60, 200, 80, 20, 40, 60, 200)], same.schema)
    r = inf.permutation_test_fpr_gap(strong).first()
    assert r.fpr_gap_pp == pytest.approx(60) and r.p_value < 0.01
    none = spark.createDataFrame([(0, 0, 4, 6, 10, 80, 20, 40, 60, 200)], same.schema)
    r = inf.permutation_test_fpr_gap(none).first()
    assert r.fpr_gap_pp is None and r.p_value is None


@pytest.mark.parametrize("fp_u,fp_p,neg_u,neg_p", [(3, 1, 4, 5), (0, 2, 3, 7), (5, 5, 5, 5), (0, 0, 2, 3), (2, 9, 9, 12)])
def test_shuffled_gap_p_value_matches_enumeration(fp_u, fp_p, neg_u, neg_p):
    n, fp = neg_u + neg_p, fp_u + fp_p
    gap = abs(fp_u * neg_p - fp_p * neg_u)
    ways = sum(math.comb(fp, k) * math.comb(n - fp, neg_u - k) for k in range(max(0, fp - neg_p), min(fp, neg_u) + 1)
               if abs(k * neg_p - (fp - k) * neg_u) >= gap)
    assert inf.shuffled_gap_p_value(fp_u, fp_p, neg_u, neg_p) == pytest.approx(ways / math.comb(n, neg_u))


def test_shuffled_gap_p_value_of_billions_follows_the_normal_law():
    neg = 3_000_000_000
    fp_u, fp_p = 900_060_000, 900_000_000
    share = (fp_u + fp_p) / (2 * neg)
    z = (fp_u - fp_p) / neg / math.sqrt(share * (1 - share) * 2 / neg)
    assert inf.shuffled_gap_p_value(fp_u, fp_p, neg, neg) == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-3)


def test_z_tests_of_an_empty_table(spark, sf001):
    counts = cf.confusion_counts(co.audit_view(read_assessments(spark, sf001).limit(0)), ["race"])
    out = inf.two_proportion_tests(inf.rate_counts(counts, "race"), "race", "African-American", "Caucasian").collect()
    assert {r.rate for r in out} == set(inf.RATE_DEFINITIONS)
    assert all(r.gap_pp is None and r.z is None and r.p_value is None for r in out)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    import bisect

    from fairscope.plans.score_jobs import approx_raw_score_quantiles
    t = pq.read_table(f"{sf001}/assessments.parquet").to_pandas()
    t = t[t.race.isin(["African-American", "Caucasian"]) & t.two_year_recid.isin([0, 1])]
    t = t[t.raw_score.notna()]
    cells = {k: sorted(g.raw_score) for k, g in t.groupby(["race", "two_year_recid"])}
    rows = approx_raw_score_quantiles(spark, sf001).collect()
    assert len(rows) == 9 * len(cells)
    for r in rows:
        values = cells[(r.race, r.two_year_recid)]
        n = len(values)
        assert r.n == n
        lo, hi = bisect.bisect_left(values, r.value) + 1, bisect.bisect_right(values, r.value)
        assert lo <= hi, "value must be one of the cell's values"
        target = math.ceil(r.quantile * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_z_test_with_an_empty_denominator(spark):
    # Made-up rows: the unprivileged group has no negative rows, so its FPR is undefined.
    rows = [("African-American", 1, 7), ("African-American", 1, 2), ("Caucasian", 0, 6), ("Caucasian", 1, 3)]
    df = spark.createDataFrame(rows, "race string, two_year_recid int, decile_score int")
    counts = cf.confusion_counts(co.audit_view(df), ["race"])
    out = {r.rate: r for r in inf.two_proportion_tests(inf.rate_counts(counts, "race"), "race",
                                                        "African-American", "Caucasian").collect()}
    assert out["fpr"].gap_pp is None and out["fpr"].z is None and out["fpr"].p_value is None
    assert out["base"].gap_pp == pytest.approx(50.0)

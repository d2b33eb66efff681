"""The subgroup search against full enumeration, and parity of predictions by hand, on made-up rows."""

import itertools
import random
from fractions import Fraction
from math import log as ln

import pytest
from pyspark.sql import functions as F

from fairscope.operators.metrics import prediction_parity
from fairscope.operators.subgroups import worst_subgroups
from fairscope.plans import comparison_jobs as cj
from fairscope.sources.tables import read_assessments


def enumerated(rows, names, share):
    """Every subgroup counted, then those that no smaller set of conditions matches."""
    counts = {}
    for *values, flagged in rows:
        have = [(n, v) for n, v in zip(names, values, strict=True) if v is not None]
        for size in range(1, len(have) + 1):
            for group in itertools.combinations(have, size):
                n, k = counts.get(group, (0, 0))
                counts[group] = (n + 1, k + flagged)
    rate = {g: Fraction(k, n) for g, (n, k) in counts.items() if n >= share * len(rows)}
    kept = {g: r for g, r in rate.items()
            if all(rate[p] < r for size in range(1, len(g)) for p in itertools.combinations(g, size))}
    last = sorted(kept.values(), reverse=True)[:10][-1]
    overall = sum(r[-1] for r in rows) / len(rows)
    return {", ".join(f"{n}={v}" for n, v in g): (counts[g][0], pytest.approx(float(100 * r)), pytest.approx(float(100 * (r - Fraction(overall)))))
            for g, r in kept.items() if r >= last}


@pytest.mark.parametrize("seed", range(3))
def test_search_equals_full_enumeration(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "c", "d", "e"]
    rows = []
    for _ in range(1500):
        values = [rng.choice([None, "x", "y", "z, w"]) if rng.random() < 0.9 else f"rare{rng.randrange(99)}" for _ in names]
        rows.append((*values, int(rng.random() < 0.2 + 0.3 * (values[0] == "x" and values[2] == "y") + 0.2 * (values[1] == "z, w"))))
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, flagged int")
    got = worst_subgroups(df, {n: F.col(n) for n in names}, F.col("flagged") == 1, share=0.02).collect()
    assert {r.subgroup: (r.n, r.fpr_pct, r.gap_pp) for r in got} == enumerated(rows, names, 0.02)


def test_search_on_screenings(spark, data_root):
    base = f"{data_root}/sf0.01"
    names = cj.SUBGROUP_ATTRIBUTES
    table = read_assessments(spark, base).where("race in ('African-American', 'Caucasian') and two_year_recid = 0").select(*names, "decile_score").collect()
    rows = [(*(None if v is None else str(v // 10 * 10 if n == "age" else v) for n, v in zip(names, r, strict=False)), int((r.decile_score or 0) >= 5)) for r in table]
    assert {r.subgroup: (r.n, r.fpr_pct, r.gap_pp) for r in cj.worst_off_subgroups(spark, base).collect()} == enumerated(rows, names, 0.01)


def test_search_without_rows(spark):
    df = spark.createDataFrame([], "a string, flagged int")
    assert worst_subgroups(df, {"a": F.col("a")}, F.col("flagged") == 1).count() == 0


def test_prediction_parity_by_hand(spark):
    # Unprivileged: one wrongly flagged, one rightly; privileged: one missed, one right.
    rows = [("African-American", 0, 9), ("African-American", 1, 9), ("Caucasian", 1, 1), ("Caucasian", 0, 1)]
    df = spark.createDataFrame(rows, "race string, two_year_recid int, decile_score int")
    got = {r.metric: r.value for r in prediction_parity(df).collect()}
    assert got == {"statistical_parity_difference_predictions": 1.0, "error_rate_difference": 0.0,
                   "false_discovery_rate_difference": None, "false_omission_rate_difference": None,
                   "theil_index": pytest.approx(2 * ln(2) / 4), "between_group_theil_index": pytest.approx((1.5 * ln(1.5) + 0.5 * ln(0.5)) / 2)}
    assert [r.value for r in prediction_parity(df.limit(0)).collect()] == [None] * 6

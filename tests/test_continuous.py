"""Exact statistics of a continuous score, against NumPy and exhaustive search on made-up scores."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairscope.operators import continuous as ct
from fairscope.operators import equal_errors as ee
from fairscope.operators.running import PART, in_parts, running_totals, split_points
from fairscope.plans import continuous_jobs as cj
from fairscope.sources.tables import read_assessments


@pytest.fixture(scope="module")
def scores(spark):
    """Groups of differing size and shape, with ties, extremes, and values that don't count."""
    rng = np.random.default_rng(4)
    values = {"a": rng.standard_normal(3000), "b": np.round(rng.standard_normal(2001), 1), "c": np.array([5.0]),
              None: np.exp(rng.standard_normal(500) * 20), "d": np.array([1e308, -1e308, 0.0, 5e-324, 1.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("a", math.nan), ("b", math.inf), ("e", None)]
    return values, spark.createDataFrame(rows, "g string, score double").repartition(5)


def test_quantiles_equal_numpy(scores, monkeypatch):
    monkeypatch.setattr(ct, "SLICES", 16)
    values, df = scores
    probs = (0, 0.1, 0.25, 0.5, 0.75, 1)
    got = {r.g: r for r in ct.exact_quantiles(df.where("g is null or g <> 'd'"), ["g"], "score", probs).collect()}
    assert set(got) == set(values) - {"d"}
    for g, r in got.items():
        assert r.quantiles == pytest.approx(np.quantile(values[g], probs).tolist(), rel=1e-12) and r.n == len(values[g])
    extremes = ct.exact_quantiles(df.where("g = 'd'"), ["g"], "score", (0, 0.25, 0.5, 1)).first()
    assert extremes.quantiles == [-1e308, 0.0, 5e-324, 1e308]
    assert ct.exact_quantiles(df.limit(0), [], "score").count() == 0


def test_violins_equal_direct_sum(scores):
    values, df = scores
    rows = ct.violins(df.where("g in ('a', 'b', 'c')"), ["g"], "score").collect()
    assert len(rows) == 200  # no spread in c
    for g in "ab":
        v = values[g]
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        want = np.exp(-(((grid[:, None] - v) / h) ** 2) / 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = sorted((r for r in rows if r.g == g), key=lambda r: r.grid_index)
        assert np.allclose([r.score for r in mine], grid) and np.abs([r.density for r in mine] - want).max() < 1e-8 * want.max()


def test_running_totals_are_carried_between_parts(spark):
    rng = np.random.default_rng(6)
    rows = [(g, float(v), int(w)) for g in ("x", None) for v, w in zip(rng.permutation(300) / 7, rng.integers(0, 9, 300), strict=True)]
    rows += [("x", math.inf, 1), ("x", -math.inf, 2)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    splits = split_points(df, "v", part_rows=40)
    parts = in_parts(df, "v", splits)
    assert parts.select(PART).distinct().count() > 10
    for down in (False, True):
        for r in running_totals(parts, ["g"], "v", ["w"], descending=down).collect():
            assert r.running_w == sum(w for g, v, w in rows if g == r.g and (v >= r.v if down else v <= r.v))


def outcomes(spark, seed, n):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    group = np.where(rng.random(n) < 0.5, "African-American", "Caucasian")
    score = np.round(y * rng.choice([-0.4, 0.6]) + rng.standard_normal(n), 1)
    rows = list(zip(group.tolist(), y.tolist(), score.tolist(), strict=True))
    return rows, spark.createDataFrame(rows, "race string, y int, s double")


def test_area_is_the_share_of_ordered_pairs(spark):
    rows, view = outcomes(spark, 1, 900)
    curve = ct.roc_curve(view, "race", "s", part_rows=50).collect()
    for race in ("African-American", "Caucasian"):
        pos, neg = (np.array([s for g, y, s in rows if g == race and y == k]) for k in (1, 0))
        last = min((r for r in curve if r.race == race), key=lambda r: r.threshold)
        wins = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
        assert (last.tpr, last.fpr) == (1, 1) and last.area == pytest.approx(wins)


def test_curve_without_one_outcome(spark):
    view = spark.createDataFrame([("x", 1, 2.0), ("x", 1, math.nan), ("x", 1, 1.0)], "race string, y int, s double")
    assert sorted(map(tuple, ct.roc_curve(view, "race", "s").collect())) == [("x", 1.0, 2, 0, 1.0, None, None), ("x", 2.0, 1, 0, 0.5, None, None)]


def fewest_errors(rows):
    """Fewest errors at equal rates: the straight lines between all pairs of a group's points, and where they cross."""
    reach, totals = [], [0, 0]
    for race in ("African-American", "Caucasian"):
        mine = [(y, s) for g, y, s in rows if g == race]
        neg, pos = sum(y == 0 for y, _ in mine), sum(y == 1 for y, _ in mine)
        totals = [totals[0] + neg, totals[1] + pos]
        cuts = [math.inf, *{s for _, s in mine}]
        reach.append([(sum(y == 0 and s >= t for y, s in mine) / neg, sum(y == 1 and s >= t for y, s in mine) / pos) for t in cuts])

    def top(points, x):
        exact = [y for px, y in points if abs(px - x) < 1e-12]
        lines = [a[1] + (x - a[0]) / (b[0] - a[0]) * (b[1] - a[1]) for a, b in itertools.permutations(points, 2) if a[0] < x < b[0]]
        return max(exact + lines)

    xs = {p[0] for points in reach for p in points}
    lines = [[(a, b) for a, b in itertools.combinations(sorted(set(points)), 2) if a[0] < b[0]] for points in reach]
    for (a, b), (c, d) in itertools.product(*lines):
        m, k = (b[1] - a[1]) / (b[0] - a[0]), (d[1] - c[1]) / (d[0] - c[0])
        if abs(m - k) > 1e-12 and 0 <= (x := (c[1] - k * c[0] - a[1] + m * a[0]) / (m - k)) <= 1:
            xs.add(x)
    return min(x * totals[0] + (1 - min(top(points, x) for points in reach)) * totals[1] for x in xs)


@pytest.mark.parametrize("seed", range(4))
def test_equal_error_policies_equal_exhaustive_search(spark, seed):
    rows, view = outcomes(spark, seed, 26)
    got = ee.equal_error_policies(view, part_rows=5).collect()
    assert [r.race for r in sorted(got)] == ["African-American", "Caucasian"]
    check_policies(got, rows)
    assert got[0].error_pct * len(rows) / 100 == pytest.approx(fewest_errors(rows))


def check_policies(got, rows):
    """Each policy's own rates, worked out from the rows, are those that it claims, and equal in both groups."""
    for r in got:
        assert sum(w.weight for w in r.policy) == pytest.approx(1) and all(w.weight > 0 for w in r.policy)
        mine = np.array([(y, s) for g, y, s in rows if g == r.race])
        flagged = sum(w.weight * (mine[:, 1] >= (math.inf if w.threshold is None else w.threshold)) for w in r.policy)
        assert 100 * flagged[mine[:, 0] == 0].mean() == pytest.approx(r.fpr_pct, abs=1e-9)
        assert 100 * (1 - flagged[mine[:, 0] == 1].mean()) == pytest.approx(r.fnr_pct, abs=1e-9)
    assert got[0].fpr_pct == got[1].fpr_pct and got[0].fnr_pct == got[1].fnr_pct


def test_equal_error_thresholds_on_the_screenings(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in read_assessments(spark, base).where("race in ('African-American', 'Caucasian') and two_year_recid in (0, 1)")
            .where(F.col("raw_score").isNotNull() & ~F.isnan("raw_score")).select("race", "two_year_recid", "raw_score").collect()]
    got = cj.equal_error_thresholds(spark, base).collect()
    check_policies(got, rows)
    assert sum(r.n for r in got) == len(rows)


def test_no_policy_without_both_outcomes(spark):
    view = spark.createDataFrame([("African-American", 1, 2.0), ("Caucasian", 1, 1.0), ("Caucasian", 0, 1.0)], "race string, y int, s double")
    assert ee.equal_error_policies(view).count() == 0
    assert ee.equal_error_policies(view.limit(0)).count() == 0

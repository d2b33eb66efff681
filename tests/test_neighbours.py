"""Agreement with the nearest people, against all distances."""

import numpy as np
import pytest

from fairscope.operators import neighbours as nb
from fairscope.plans import comparison_jobs as cj
from fairscope.sources.tables import read_assessments


def by_all_distances(groups, features, p):
    """Per group: n, share flagged, that of the neighbours, and consistency."""
    around = np.empty(len(p))
    for i in range(len(p)):
        square = ((features - features[i]) ** 2).sum(1)
        square[i] = np.iinfo(np.int64).max
        around[i] = p[square <= np.partition(square, 4)[4]].mean()
    return {g: pytest.approx((sum(m), 100 * p[m].mean(), 100 * around[m].mean(), 1 - np.abs(p - around)[m].mean()))
            for g in sorted(set(groups)) for m in [groups == g]}


def test_scattered_points_equal_all_distances(spark, tmp_path):
    rng = np.random.default_rng(5)
    features = np.rint(np.exp(rng.standard_normal((400, 3)) * 2)).astype(int) * rng.choice([1, -1], (400, 3))
    features[:30] = 7  # a dense point
    features[50] = (10**6, -(10**6), 3)  # far from everybody
    groups, p = rng.choice(["a", "b"], 400), rng.integers(0, 2, 400)
    rows = [(g, *map(int, f), int(x)) for g, f, x in zip(groups.tolist(), features, p, strict=True)]
    df = spark.createDataFrame(rows, "g string, x int, y int, z int, p int")
    got = nb.neighbour_consistency(df, "g", ["x", "y", "z"], ("x", "y"), f"{tmp_path}/all").collect()
    assert {r.g: tuple(r)[1:] for r in got} == by_all_distances(groups, features, p)
    assert nb.neighbour_consistency(df.limit(5), "g", ["x", "y", "z"], ("x", "y"), f"{tmp_path}/few").count() == 0


def test_consistency_of_screenings(spark, data_root):
    base = f"{data_root}/sf0.01"
    table = read_assessments(spark, base).toPandas().sort_values("extracted_at").drop_duplicates("assessment_id", keep="last")
    names = ["age", "juv_fel_count", "juv_misd_count", "juv_other_count", "priors_count"]
    table = table[table.race.isin(["African-American", "Caucasian"]) & table.sex.isin(["Male", "Female"])].dropna(subset=names)
    features = np.column_stack([table[names].to_numpy().astype(int), (table.sex == "Male").astype(int)])
    want = by_all_distances(table.race.to_numpy(), features, (table.decile_score >= 5).to_numpy().astype(int))
    assert {r.race: tuple(r)[1:] for r in cj.neighbour_consistency(spark, base).collect()} == want

"""Risks that hold in overlapping subgroups, on made-up rows with planted differences."""

import random

import numpy as np
from pyspark.sql import functions as F

from fairscope.operators import group_calibration as gc
from fairscope.plans import comparison_jobs as cj

NAMES = ["a", "b"]
SCHEMA = "a string, b string, s int, y int, test boolean"


def test_planted_gaps_vanish_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60_000):
        a, b, s = rng.choice("pq"), rng.choice("uvw"), rng.randint(1, 8)
        chance = s / 10 + 0.1 * (a == "p") - 0.08 * (b == "u") + 0.1 * (a == "q" and b == "w")
        rows.append((a, b, s, int(rng.random() < chance), i % 2 == 0))
    rows += [("rare", None, 3, 1, False), ("p", "u", None, 1, False), ("p", "u", 3, None, True)]
    cells = gc.calibrated_cells(spark.createDataFrame(rows, SCHEMA), {n: F.col(n) for n in NAMES}, "s", "y", F.col("test"))
    got = gc.calibration_gaps(cells, NAMES, 0.03).collect()
    worst = {stage: max(abs(r.gap_pp) for r in got if r.stage == stage) for stage in ("before", "after")}
    assert worst["before"] > 8 and worst["after"] < 5
    assert {r.subgroup for r in got} == {"all", *(f"a={a}" for a in "pq"), *(f"b={b}" for b in "uvw"), *(f"a={a}, b={b}" for a in "pq" for b in "uvw")}
    # The counts of a range equal those of the rows in it.
    risk = {(*c.cell_values, c.score): c.risk for c in cells.collect()}
    mine = [r for r in rows if r[4] and r[3] is not None and r[0] == "q" and int(risk[r[:3]] * 10) == 4]
    told = next(r for r in got if (r.subgroup, r.stage, r.risk_range) == ("a=q", "after", 4))
    assert told.n == len(mine) and abs(told.observed - np.mean([r[3] for r in mine])) < 1e-9


def test_no_large_subgroup_is_off_by_more_than_the_limit():
    rng = np.random.default_rng(2)
    codes, n = rng.integers(-1, 3, (3, 400)), rng.integers(0, 90, 400).astype(float)
    positives = np.floor(n * rng.random(400))
    risk = gc.correct_risks(codes, np.full(400, 0.5), n, positives, 0.02 * n.sum(), 0.01)
    for a in range(3):
        for value in range(3):
            for k in range(gc.RANGES):
                inside = (codes[a] == value) & (np.minimum((risk * 10).astype(int), 9) == k)
                if n[inside].sum() >= 0.02 * n.sum():
                    assert abs(positives[inside].sum() - (n * risk)[inside].sum()) <= 0.0101 * n[inside].sum()


def test_no_rows_give_no_cells(spark):
    cells = gc.calibrated_cells(spark.createDataFrame([], SCHEMA), {n: F.col(n) for n in NAMES}, "s", "y", F.col("test"))
    assert cells.count() == 0 and gc.calibration_gaps(cells, NAMES).count() == 0


def test_job_gives_rates_before_and_after(spark, sf001):
    got = cj.subgroup_calibration(spark, sf001).collect()
    assert {r.stage for r in got} == {"before", "after"} and all(0 <= r.predicted <= 1 and 0 <= r.observed <= 1 for r in got)

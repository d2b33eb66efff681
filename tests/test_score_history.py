"""Monthly score summaries and repaired scores on made-up rows."""

import datetime as dt

import numpy as np
import pytest

from fairscope.operators import score_summaries as sm
from fairscope.operators.repair import repair_scores
from fairscope.plans import continuous_jobs as cj
from fairscope.sources.tables import read_assessments


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_every_span_is_within_a_hundredth_of_the_ranks(spark, data_root, which):
    base = f"{data_root}/{which}"
    table = read_assessments(spark, base).where("race in ('African-American', 'Caucasian') and screened_at is not null and not isnan(raw_score) and raw_score is not null")
    rows = table.selectExpr("race", "trunc(screened_at, 'month') as month", "raw_score").toPandas()
    got = cj.score_history_quantiles(spark, base).collect()
    assert len(got) == 3 * len(rows.groupby(["race", "month"]))
    for r in got:
        back = {"month": 0, "year": 11, "all": 10**4}[r.span]
        months = rows.month.map(lambda m: (r.month.year - m.year) * 12 + r.month.month - m.month)
        scores = rows.raw_score[(rows.race == r.race) & months.between(0, back)]
        assert r.n == len(scores)
        for q, v in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
            assert (scores < v).mean() <= q + 0.01 and (scores <= v).mean() >= q - 0.01


def test_summaries_answer_without_screenings(spark, tmp_path):
    days = [dt.datetime(2014, m, 5) for m in (1, 2, 2)]
    df = spark.createDataFrame([("Caucasian", d, float(i)) for i, d in enumerate(days)], "race string, screened_at timestamp, raw_score double")
    sm.monthly_summaries(df, "raw_score").write.parquet(f"{tmp_path}/s")
    got = {(r.month.month, r.span): (r.n, r.median) for r in sm.span_quantiles(spark.read.parquet(f"{tmp_path}/s")).collect()}
    assert got == {(1, "month"): (1, 0), (1, "year"): (1, 0), (1, "all"): (1, 0), (2, "month"): (2, 1), (2, "year"): (3, 1), (2, "all"): (3, 1)}


def test_repair_equals_quantiles_at_mid_ranks(spark):
    rng = np.random.default_rng(8)
    groups = {"African-American": np.round(rng.standard_normal(700), 1), "Caucasian": np.round(rng.exponential(size=333) * 3, 2)}
    groups["Caucasian"][:150] = 1.5  # a heavy tie
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    got = repair_scores(spark.createDataFrame(rows, "race string, s double"), "s", part_rows=60).collect()
    assert len(got) == len(rows)
    for r in got:
        own, other = groups[r.race], next(v for g, v in groups.items() if g != r.race)
        u = ((own < r.s).sum() + ((own == r.s).sum() - 1) / 2) / (len(own) - 1)
        assert r.repaired_score == pytest.approx((r.s + np.quantile(other, u)) / 2)


def test_repair_of_one_row_and_of_one_group(spark):
    df = spark.createDataFrame([("African-American", 1.0), ("Caucasian", 2.0), ("Caucasian", 6.0)], "race string, s double")
    assert sorted(tuple(r) for r in repair_scores(df, "s").collect()) == [("African-American", 1.0, 2.5), ("Caucasian", 2.0, 1.5), ("Caucasian", 6.0, 3.5)]
    assert repair_scores(df.where("s > 1"), "s").count() == 0

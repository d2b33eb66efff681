"""Jobs on the continuous raw score: violins, ROC curves, equal error rates, repaired scores and monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.operators import continuous as ct
from fairscope.operators import equal_errors as ee
from fairscope.operators import score_summaries as sm
from fairscope.operators.cohort import filter_cohort, in_groups, outcome_expr
from fairscope.operators.deliveries import dedupe_deliveries
from fairscope.operators.repair import repair_scores
from fairscope.plans.sql_cohort import COHORT_CTE, with_ctes
from fairscope.session import job_path
from fairscope.sources.reports import write_and_reload
from fairscope.sources.tables import read_assessments
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC
SCORE = "raw_score"


def _view(spark, base_dir):
    """Cohort rows with the outcome ``y`` and the raw score."""
    return filter_cohort(read_assessments(spark, base_dir)).select(SPEC.group, SPEC.label, outcome_expr().alias("y"), SCORE)


def raw_score_violins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles and density outline of the raw score per (race, outcome) cell."""
    return ct.violins(_view(spark, base_dir), [SPEC.group, SPEC.label], SCORE)


RAW_SCORE_VIOLINS_SQL = with_ctes(COHORT_CTE) + """,
s AS (SELECT race, two_year_recid, raw_score AS v FROM cohort WHERE isfinite(raw_score)),
c AS (SELECT race, two_year_recid, count(*) AS n, min(v) AS least, max(v) AS greatest,
             stddev_samp(v) * pow(count(*), -0.2) AS h, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM s GROUP BY ALL HAVING min(v) < max(v)),
g AS (SELECT c.*, i::INT AS grid_index, least - 2 * h + i * (greatest - least + 4 * h) / 99 AS score
      FROM c, range(100) AS r(i))
SELECT g.race, g.two_year_recid, grid_index, score,
       sum(exp(-pow((score - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density, n, q1, median, q3
FROM g JOIN s USING (race, two_year_recid)
GROUP BY race, two_year_recid, grid_index, score, n, h, q1, median, q3"""


def raw_score_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the raw score's ROC curve per race group, with the area under it."""
    return ct.roc_curve(_view(spark, base_dir), SPEC.group, SCORE)


RAW_SCORE_ROC_CURVES_SQL = with_ctes(COHORT_CTE) + """,
v AS (SELECT race, raw_score AS threshold, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM cohort WHERE NOT isnan(raw_score) GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY race) AS all_pos,
             sum(neg) OVER (PARTITION BY race) AS all_neg
      FROM v WINDOW w AS (PARTITION BY race ORDER BY threshold DESC))
SELECT race, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr,
       sum(neg * (tp - pos / 2)) OVER (PARTITION BY race ORDER BY threshold DESC) / nullif(all_pos * all_neg, 0) AS area
FROM r"""


def equal_error_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-score thresholds per race group that give both groups the same error rates with the fewest errors."""
    return ee.equal_error_policies(_view(spark, base_dir), SPEC, SCORE)


def repaired_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw scores repaired to one distribution for both race groups, written as a table, with everyone's rank kept."""
    current = dedupe_deliveries(read_assessments(spark, base_dir).select("assessment_id", "extracted_at", SPEC.group, SCORE))
    rows = current.where(in_groups(SPEC) & ~F.isnan(SCORE) & (F.abs(SCORE) < float("inf"))).select("assessment_id", SPEC.group, SCORE)
    return write_and_reload(repair_scores(rows, SCORE, SPEC), job_path(spark, "repaired_scores", base_dir), replace=True)


REPAIRED_SCORES_SQL = """
WITH cur AS (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1),
s AS (SELECT assessment_id, race, raw_score FROM cur WHERE race IN ('African-American', 'Caucasian') AND isfinite(raw_score)),
r AS (SELECT *, rank() OVER w - 1 AS less, count(*) OVER (PARTITION BY race, raw_score) AS own,
             count(*) OVER (PARTITION BY race) AS size, row_number() OVER w - 1 AS place FROM s WINDOW w AS (PARTITION BY race ORDER BY raw_score)),
u AS (SELECT DISTINCT race, raw_score, CASE WHEN size = 1 THEN 0.5 ELSE (less + (own - 1) / 2) / (size - 1) END AS u FROM r),
q AS (SELECT u.race, u.raw_score, (o.size - 1) * u AS spot FROM u JOIN (SELECT DISTINCT race, size FROM r) o ON o.race <> u.race),
v AS (SELECT q.race, q.raw_score, a.raw_score + (b.raw_score - a.raw_score) * (spot - floor(spot)) AS other
      FROM q JOIN r a ON a.race <> q.race AND a.place = floor(spot)::BIGINT JOIN r b ON b.race <> q.race AND b.place = ceil(spot)::BIGINT)
SELECT assessment_id, race, raw_score, (raw_score + other) / 2 AS repaired_score FROM s JOIN v USING (race, raw_score)"""


def score_history_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of the raw score per race group over each month, year and all time up to it, from monthly summaries."""
    summaries = sm.monthly_summaries(read_assessments(spark, base_dir), SCORE, SPEC)
    return sm.span_quantiles(write_and_reload(summaries, job_path(spark, "score_history", base_dir), replace=True), SPEC)

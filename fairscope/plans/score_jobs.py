"""Jobs on the score's distribution and ranking quality per race group and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.operators import distribution as ds
from fairscope.operators import ranking as rk
from fairscope.operators.cohort import audit_view
from fairscope.plans.sql_cohort import COHORT_CTE, with_ctes
from fairscope.sources.tables import read_assessments
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC
CELL = [SPEC.group, SPEC.label]

# Width of the raw-score histogram bins.
RAW_SCORE_BIN_WIDTH = 0.25


def _view(spark, base_dir, keep=()):
    """Audit view with the outcome under its own name, so cells read (race, two_year_recid)."""
    view = audit_view(read_assessments(spark, base_dir), SPEC, keep=keep)
    return view.withColumn(SPEC.label, F.col("y"))


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("s", SPEC.score)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored decile score within each (race, outcome) cell."""
    return _named(ds.score_histogram(_view(spark, base_dir), CELL)).select(*CELL, SPEC.score, "n")


SCORE_HISTOGRAM_SQL = with_ctes(COHORT_CTE) + """
SELECT race, two_year_recid, decile_score, count(*) AS n
FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL"""


def score_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of the stored decile score per (race, outcome) cell."""
    return ds.quartiles(ds.score_histogram(_view(spark, base_dir), CELL), CELL)


SCORE_QUARTILES_SQL = with_ctes(COHORT_CTE) + """
SELECT race, two_year_recid, count(decile_score) AS n,
       quantile_cont(decile_score, 0.25) AS q1, quantile_cont(decile_score, 0.5) AS median,
       quantile_cont(decile_score, 0.75) AS q3
FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL"""


def score_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of the decile score per (race, outcome) cell."""
    return ds.box_summary(ds.score_histogram(_view(spark, base_dir), CELL), CELL)


SCORE_BOX_SUMMARY_SQL = with_ctes(COHORT_CTE) + """,
q AS (
  SELECT race, two_year_recid, count(*) AS n,
         quantile_cont(decile_score, 0.25) AS q1, quantile_cont(decile_score, 0.5) AS median,
         quantile_cont(decile_score, 0.75) AS q3
  FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL),
b AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.race, b.two_year_recid, b.n, b.q1, b.median, b.q3, b.iqr,
       min(c.decile_score) FILTER (WHERE c.decile_score >= b.lo)::DOUBLE AS lower_whisker,
       max(c.decile_score) FILTER (WHERE c.decile_score <= b.hi)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE c.decile_score < b.lo OR c.decile_score > b.hi) AS outliers
FROM b JOIN cohort c ON c.race = b.race AND c.two_year_recid = b.two_year_recid
WHERE c.decile_score IS NOT NULL
GROUP BY b.race, b.two_year_recid, b.n, b.q1, b.median, b.q3, b.iqr"""


def score_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of the decile score per cell on a 100-point grid."""
    return ds.kde(ds.score_histogram(_view(spark, base_dir), CELL), CELL, gridsize=100, cut=2.0)


SCORE_DENSITY_SQL = with_ctes(COHORT_CTE) + """,
st AS (
  SELECT race, two_year_recid, count(*) AS cnt, stddev_samp(decile_score) AS sd,
         min(decile_score)::DOUBLE AS lo_s, max(decile_score)::DOUBLE AS hi_s
  FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL
  HAVING count(*) >= 2 AND stddev_samp(decile_score) > 0),
bw AS (SELECT *, sd * pow(cnt::DOUBLE, -0.2) AS h FROM st),
lim AS (SELECT *, lo_s - 2 * h AS lo, hi_s + 2 * h AS hi FROM bw),
grid AS (SELECT lim.*, i AS grid_index, lo + i * (hi - lo) / 99 AS x FROM lim, range(0, 100) r(i)),
hist AS (SELECT race, two_year_recid, decile_score::DOUBLE AS v, count(*) AS w
         FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL)
SELECT g.race, g.two_year_recid, g.grid_index::INTEGER AS grid_index, g.x AS score,
       sum(w * exp(-(((g.x - v) / g.h) * ((g.x - v) / g.h)) / 2)) / (g.cnt * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN hist USING (race, two_year_recid)
GROUP BY g.race, g.two_year_recid, g.grid_index, g.x, g.h, g.cnt"""


def raw_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the continuous raw score (bins of 0.25) per (race, outcome) cell."""
    view = _view(spark, base_dir, keep=["raw_score"])
    return ds.binned_histogram(view, CELL, "raw_score", RAW_SCORE_BIN_WIDTH)


RAW_SCORE_HISTOGRAM_SQL = with_ctes(COHORT_CTE) + """
SELECT race, two_year_recid, floor(raw_score / 0.25)::BIGINT AS bin_index,
       floor(raw_score / 0.25)::BIGINT * 0.25 AS bin_start, count(*) AS n
FROM cohort WHERE raw_score IS NOT NULL AND NOT isnan(raw_score)
GROUP BY race, two_year_recid, floor(raw_score / 0.25)::BIGINT"""


def approx_raw_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of the raw score per (race, outcome) cell, rank error below 1%."""
    return ds.approx_quantiles(_view(spark, base_dir, keep=["raw_score"]), CELL, "raw_score")


def calibration_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed reoffence rate at each decile score value per race group."""
    return _named(rk.calibration(_view(spark, base_dir), SPEC.group))


CALIBRATION_BY_SCORE_SQL = with_ctes(COHORT_CTE) + """
SELECT race, decile_score, count(*) AS n, (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) * 100 AS recid_pct
FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL"""


def roc_auc_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the decile score per race group."""
    return rk.roc_auc(_view(spark, base_dir), SPEC.group)


ROC_AUC_BY_GROUP_SQL = with_ctes(COHORT_CTE) + """,
c AS (SELECT race, decile_score AS s, count(*) FILTER (WHERE y = 0) AS neg, count(*) FILTER (WHERE y = 1) AS pos
      FROM cohort WHERE decile_score IS NOT NULL GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY race ORDER BY s
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c)
SELECT race, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       sum(pos::DOUBLE * (neg_below + neg / 2.0)) / NULLIF(sum(pos)::DOUBLE * sum(neg), 0) AS auc
FROM r GROUP BY race"""


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and error rates per race group for every threshold 1..10."""
    grid = rk.with_threshold_rates(rk.threshold_grid(_view(spark, base_dir), SPEC.group, range(1, 11)))
    return grid.select("threshold", SPEC.group, "tn", "fp", "fn", "tp", "selection_pct", "fpr_pct", "fnr_pct")


THRESHOLD_SWEEP_SQL = with_ctes(COHORT_CTE) + """,
k AS (
  SELECT t AS threshold, race,
         count(*) FILTER (WHERE y = 0 AND NOT coalesce(decile_score >= t, false)) AS tn,
         count(*) FILTER (WHERE y = 0 AND coalesce(decile_score >= t, false)) AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT coalesce(decile_score >= t, false)) AS fn,
         count(*) FILTER (WHERE y = 1 AND coalesce(decile_score >= t, false)) AS tp
  FROM cohort, range(1, 11) r(t) GROUP BY t, race)
SELECT threshold::INTEGER AS threshold, race, tn, fp, fn, tp,
       (fp + tp)::DOUBLE / NULLIF(tn + fp + fn + tp, 0) * 100 AS selection_pct,
       fp::DOUBLE / NULLIF(fp + tn, 0) * 100 AS fpr_pct,
       fn::DOUBLE / NULLIF(fn + tp, 0) * 100 AS fnr_pct
FROM k"""


def group_threshold_equal_fpr(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unprivileged threshold whose FPR best matches the privileged FPR at threshold 5."""
    return rk.equal_fpr_threshold(_view(spark, base_dir), SPEC.group, SPEC.unprivileged, SPEC.privileged,
                                  audit_threshold=int(SPEC.threshold), candidates=range(1, 12))


GROUP_THRESHOLD_EQUAL_FPR_SQL = with_ctes(COHORT_CTE) + """,
k AS (
  SELECT t AS threshold, race,
         count(*) FILTER (WHERE y = 0 AND NOT coalesce(decile_score >= t, false)) AS tn,
         count(*) FILTER (WHERE y = 0 AND coalesce(decile_score >= t, false)) AS fp,
         count(*) FILTER (WHERE y = 1 AND NOT coalesce(decile_score >= t, false)) AS fn,
         count(*) FILTER (WHERE y = 1 AND coalesce(decile_score >= t, false)) AS tp
  FROM cohort, range(1, 12) r(t) GROUP BY t, race),
rates AS (
  SELECT threshold::INTEGER AS threshold, race, fp::DOUBLE / NULLIF(fp + tn, 0) AS fpr,
         fp::DOUBLE / NULLIF(fp + tn, 0) * 100 AS fpr_pct,
         fn::DOUBLE / NULLIF(fn + tp, 0) * 100 AS fnr_pct,
         (fp + tp)::DOUBLE / NULLIF(tn + fp + fn + tp, 0) * 100 AS selection_pct
  FROM k),
target AS (SELECT fpr AS target FROM rates WHERE race = 'Caucasian' AND threshold = 5 AND fpr IS NOT NULL),
best AS (
  SELECT r.* FROM rates r, target
  WHERE r.race = 'African-American' AND r.fpr IS NOT NULL
  ORDER BY abs(r.fpr - target.target), r.threshold DESC LIMIT 1)
SELECT race, threshold, fpr_pct, fnr_pct, selection_pct FROM best
UNION ALL
SELECT race, threshold, fpr_pct, fnr_pct, selection_pct FROM rates
WHERE race = 'Caucasian' AND threshold = 5 AND fpr IS NOT NULL AND EXISTS (SELECT 1 FROM best)"""


def feature_profile_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each numeric feature and the female share per (race, outcome) cell."""
    view = _view(spark, base_dir, keep=["age", "priors_count", "juv_fel_count", "juv_misd_count",
                                        "juv_other_count", "sex"])
    return view.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("mean_age"), F.avg("priors_count").alias("mean_priors"),
        F.avg("juv_fel_count").alias("mean_juv_fel"), F.avg("juv_misd_count").alias("mean_juv_misd"),
        F.avg("juv_other_count").alias("mean_juv_other"),
        (F.count_if(F.col("sex") == "Female") / F.count(F.lit(1)) * 100.0).alias("female_pct"))


FEATURE_PROFILE_BY_GROUP_SQL = with_ctes(COHORT_CTE) + """
SELECT race, two_year_recid, count(*) AS n, avg(age) AS mean_age, avg(priors_count) AS mean_priors,
       avg(juv_fel_count) AS mean_juv_fel, avg(juv_misd_count) AS mean_juv_misd,
       avg(juv_other_count) AS mean_juv_other,
       (count(*) FILTER (WHERE sex = 'Female'))::DOUBLE / count(*) * 100 AS female_pct
FROM cohort GROUP BY ALL"""


def calibration_gap_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored decile score: each group's observed reoffence rate and their gap (U - P, points).

    Equal rates at equal scores (calibration within groups) and equal error
    rates cannot both hold when base rates differ; this table shows the
    calibration side next to the error-rate reports.
    """
    view = _view(spark, base_dir).where(F.col("s").isNotNull())
    g = F.col(SPEC.group)
    u, p = g == SPEC.unprivileged, g == SPEC.privileged
    counts = view.groupBy(F.col("s").alias(SPEC.score)).agg(
        F.count_if(u).alias("n_u"), F.count_if(p).alias("n_p"),
        F.count_if(u & (F.col("y") == 1)).alias("pos_u"), F.count_if(p & (F.col("y") == 1)).alias("pos_p"))
    rate_u = F.try_divide(F.col("pos_u").cast("double"), F.col("n_u")) * 100.0
    rate_p = F.try_divide(F.col("pos_p").cast("double"), F.col("n_p")) * 100.0
    return counts.select(SPEC.score, "n_u", "n_p", rate_u.alias("recid_u_pct"), rate_p.alias("recid_p_pct"),
                         (rate_u - rate_p).alias("gap_pp"))


CALIBRATION_GAP_BY_SCORE_SQL = with_ctes(COHORT_CTE) + """,
k AS (SELECT decile_score, count(*) FILTER (WHERE race = 'African-American') AS n_u,
             count(*) FILTER (WHERE race = 'Caucasian') AS n_p,
             count(*) FILTER (WHERE race = 'African-American' AND y = 1) AS pos_u,
             count(*) FILTER (WHERE race = 'Caucasian' AND y = 1) AS pos_p
      FROM cohort WHERE decile_score IS NOT NULL GROUP BY decile_score)
SELECT decile_score, n_u, n_p, pos_u::DOUBLE / NULLIF(n_u, 0) * 100 AS recid_u_pct,
       pos_p::DOUBLE / NULLIF(n_p, 0) * 100 AS recid_p_pct,
       pos_u::DOUBLE / NULLIF(n_u, 0) * 100 - pos_p::DOUBLE / NULLIF(n_p, 0) * 100 AS gap_pp
FROM k"""

# Risk labels of the decile bands: Low 1-4, Medium 5-7, High 8-10.
SCORE_TEXT_BANDS = {"Low": (1, 4), "Medium": (5, 7), "High": (8, 10)}


def score_text_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agency: delivered rows whose risk label can be checked, and how many disagree with the decile band.

    A row is checked when its decile is 1-10 and its label is one of the three
    band names; it disagrees when the decile falls outside the label's band.
    """
    df = read_assessments(spark, base_dir)
    decile, text = F.col("decile_score"), F.col("score_text")
    band_ok = F.lit(False)
    for label, (lo, hi) in SCORE_TEXT_BANDS.items():
        band_ok = band_ok | ((text == label) & decile.between(lo, hi))
    checked = decile.between(1, 10) & text.isin(*SCORE_TEXT_BANDS)
    return (df.groupBy("agency_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(checked).alias("checked_rows"),
                 F.count_if(checked & ~band_ok).alias("mismatched_rows"))
            .withColumn("mismatch_pct", F.try_divide(F.col("mismatched_rows").cast("double"),
                                                      F.col("checked_rows")) * 100.0))


SCORE_TEXT_CONSISTENCY_SQL = """
WITH c AS (
  SELECT agency_id, decile_score BETWEEN 1 AND 10 AND score_text IN ('Low', 'Medium', 'High') AS checked,
         (score_text = 'Low' AND decile_score BETWEEN 1 AND 4) OR (score_text = 'Medium' AND decile_score BETWEEN 5 AND 7)
           OR (score_text = 'High' AND decile_score BETWEEN 8 AND 10) AS band_ok
  FROM assessments)
SELECT agency_id, count(*) AS rows, count(*) FILTER (WHERE checked) AS checked_rows,
       count(*) FILTER (WHERE checked AND NOT band_ok) AS mismatched_rows,
       (count(*) FILTER (WHERE checked AND NOT band_ok))::DOUBLE
         / NULLIF(count(*) FILTER (WHERE checked), 0) * 100 AS mismatch_pct
FROM c GROUP BY agency_id"""

"""The audit's core jobs over the ``assessments`` table.

Each job reads only the columns it needs (Parquet pruning), filters to the
cohort at the scan, and finishes with one aggregation.  Reference SQL for a
job sits beside it as ``<NAME>_SQL`` and states the same result over a table
registered as ``assessments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import confusion as cf
from fairscope.operators import metrics as mt
from fairscope.plans.sql_cohort import COHORT_CTE, COUNTS_CTE, METRICS_PREFIX, WIDE_COHORT_CTE, with_ctes
from fairscope.sources.tables import read_assessments
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC


def _metric(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return mt.fairness_metrics(read_assessments(spark, base_dir), SPEC, [name])
    job.__name__ = name
    job.__doc__ = f"One row with the between-group metric ``{name}`` of the audit cohort."
    return job


disparate_impact_labels = _metric("disparate_impact_labels")
statistical_parity_difference = _metric("statistical_parity_difference")
mean_difference = _metric("mean_difference")
equal_opportunity_difference = _metric("equal_opportunity_difference")
average_odds_difference = _metric("average_odds_difference")
disparate_impact_predictions = _metric("disparate_impact_predictions")

DISPARATE_IMPACT_LABELS_SQL = METRICS_PREFIX + "SELECT base_u / NULLIF(base_p, 0) AS disparate_impact_labels FROM sides"
STATISTICAL_PARITY_DIFFERENCE_SQL = METRICS_PREFIX + "SELECT base_u - base_p AS statistical_parity_difference FROM sides"
MEAN_DIFFERENCE_SQL = METRICS_PREFIX + "SELECT base_u - base_p AS mean_difference FROM sides"
EQUAL_OPPORTUNITY_DIFFERENCE_SQL = METRICS_PREFIX + "SELECT tpr_u - tpr_p AS equal_opportunity_difference FROM sides"
AVERAGE_ODDS_DIFFERENCE_SQL = METRICS_PREFIX + (
    "SELECT ((fpr_u - fpr_p) + (tpr_u - tpr_p)) / 2 AS average_odds_difference FROM sides")
DISPARATE_IMPACT_PREDICTIONS_SQL = METRICS_PREFIX + (
    "SELECT sel_u / NULLIF(sel_p, 0) AS disparate_impact_predictions FROM sides")


def fpr_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both groups' false positive rates (percent) and their gap in points."""
    return mt.fairness_metrics(read_assessments(spark, base_dir), SPEC, ["fpr_u_pct", "fpr_p_pct", "fpr_gap_pp"])


def fnr_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both groups' false negative rates (percent) and their gap in points."""
    return mt.fairness_metrics(read_assessments(spark, base_dir), SPEC, ["fnr_u_pct", "fnr_p_pct", "fnr_gap_pp"])


FPR_GAP_SQL = METRICS_PREFIX + (
    "SELECT fpr_u * 100 AS fpr_u_pct, fpr_p * 100 AS fpr_p_pct, (fpr_u - fpr_p) * 100 AS fpr_gap_pp FROM sides")
FNR_GAP_SQL = METRICS_PREFIX + (
    "SELECT fnr_u * 100 AS fnr_u_pct, fnr_p * 100 AS fnr_p_pct, (fnr_u - fnr_p) * 100 AS fnr_gap_pp FROM sides")


def fairness_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome disparate impact and parity difference with their acceptance flags."""
    return mt.fairness_bands(read_assessments(spark, base_dir), SPEC)


FAIRNESS_BANDS_SQL = METRICS_PREFIX + """
SELECT di, spd, di > 0.8 AS di_above_0_8, di > 0.8 AND di < 1.25 AS di_two_sided,
       spd BETWEEN -0.1 AND 0.1 AS spd_within_0_1
FROM (SELECT base_u / NULLIF(base_p, 0) AS di, base_u - base_p AS spd FROM sides) m"""


def fairness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight between-group metrics as (metric, value) rows."""
    return mt.fairness_report(read_assessments(spark, base_dir), SPEC)


FAIRNESS_REPORT_SQL = METRICS_PREFIX + """
SELECT metric, value FROM (
  SELECT 1 AS o, 'disparate_impact_labels' AS metric, base_u / NULLIF(base_p, 0) AS value FROM sides
  UNION ALL SELECT 2, 'statistical_parity_difference', base_u - base_p FROM sides
  UNION ALL SELECT 3, 'mean_difference', base_u - base_p FROM sides
  UNION ALL SELECT 4, 'equal_opportunity_difference', tpr_u - tpr_p FROM sides
  UNION ALL SELECT 5, 'average_odds_difference', ((fpr_u - fpr_p) + (tpr_u - tpr_p)) / 2 FROM sides
  UNION ALL SELECT 6, 'disparate_impact_predictions', sel_u / NULLIF(sel_p, 0) FROM sides
  UNION ALL SELECT 7, 'fpr_gap_pp', (fpr_u - fpr_p) * 100 FROM sides
  UNION ALL SELECT 8, 'fnr_gap_pp', (fnr_u - fnr_p) * 100 FROM sides
) r ORDER BY o"""


def fairness_metrics_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six library metrics (three on outcomes, three on predictions) as one row."""
    return mt.fairness_metrics(read_assessments(spark, base_dir), SPEC, mt.REPORT_METRICS[:6])


FAIRNESS_METRICS_ROW_SQL = METRICS_PREFIX + """
SELECT base_u / NULLIF(base_p, 0) AS disparate_impact_labels,
       base_u - base_p AS statistical_parity_difference,
       base_u - base_p AS mean_difference,
       tpr_u - tpr_p AS equal_opportunity_difference,
       ((fpr_u - fpr_p) + (tpr_u - tpr_p)) / 2 AS average_odds_difference,
       sel_u / NULLIF(sel_p, 0) AS disparate_impact_predictions
FROM sides"""


def predictive_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """PPV and NPV per group with the PPV gap between the groups."""
    return mt.predictive_parity(read_assessments(spark, base_dir), SPEC)


PREDICTIVE_PARITY_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + """,
pp AS (SELECT race, tp::DOUBLE / NULLIF(tp + fp, 0) * 100 AS ppv_pct,
              tn::DOUBLE / NULLIF(tn + fn, 0) * 100 AS npv_pct FROM counts)
SELECT race, ppv_pct, npv_pct,
       (SELECT max(ppv_pct) FILTER (WHERE race = 'African-American')
             - max(ppv_pct) FILTER (WHERE race = 'Caucasian') FROM pp) AS ppv_gap_pp
FROM pp"""


# ---------------------------------------------------------------- cohort profile

def prepare_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled audit view: encodings, features, outcome, label text and prediction."""
    return co.prepare_cohort(read_assessments(spark, base_dir), SPEC)


PREPARE_COHORT_SQL = with_ctes(WIDE_COHORT_CTE) + """
SELECT assessment_id, race,
       CASE race WHEN 'Caucasian' THEN 1 WHEN 'African-American' THEN 0 END AS race_binary,
       CASE WHEN sex IN ('Male', 'Female') THEN sex END AS sex,
       CASE sex WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS sex_binary,
       age, juv_fel_count, juv_misd_count, juv_other_count, priors_count, two_year_recid,
       CASE two_year_recid WHEN 1 THEN 'Reincidió' WHEN 0 THEN 'No Reincidió' END AS two_year_recid_label,
       decile_score, p AS predicted_high_risk
FROM wide"""


def validate_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of cohort rows breaking the labelled dataset's rules."""
    return co.validate_dataset(read_assessments(spark, base_dir), SPEC)


VALIDATE_DATASET_SQL = with_ctes(WIDE_COHORT_CTE) + """,
f AS (
  SELECT two_year_recid IS NULL AS label_null,
         two_year_recid IS NOT NULL AND two_year_recid NOT IN (0, 1) AS label_invalid,
         sex IS NULL OR sex NOT IN ('Male', 'Female') AS sex_unmapped,
         age IS NULL OR juv_fel_count IS NULL OR juv_misd_count IS NULL
           OR juv_other_count IS NULL OR priors_count IS NULL AS feature_null,
         decile_score IS NULL AS score_null,
         decile_score IS NOT NULL AND (decile_score < 1 OR decile_score > 10) AS score_out_of_range
  FROM wide)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE label_null) AS label_null,
       count(*) FILTER (WHERE label_invalid) AS label_invalid,
       count(*) FILTER (WHERE sex_unmapped) AS sex_unmapped,
       count(*) FILTER (WHERE feature_null) AS feature_null,
       count(*) FILTER (WHERE score_null) AS score_null,
       count(*) FILTER (WHERE score_out_of_range) AS score_out_of_range,
       count(*) FILTER (WHERE NOT (label_null OR label_invalid OR sex_unmapped OR feature_null
                                   OR score_null OR score_out_of_range)) AS valid_rows
FROM f"""


def column_type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, position and type, as stored in the files, of each column of the numeric audit view."""
    stored = spark.read.parquet(f"{base_dir}/assessments.parquet")
    return co.column_types(co.numeric_view(co.prepare_cohort(stored, SPEC)))


def dataset_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the prepared cohort."""
    return co.dataset_shape(read_assessments(spark, base_dir), SPEC)


DATASET_SHAPE_SQL = with_ctes(WIDE_COHORT_CTE) + "SELECT count(*) AS rows, 15 AS columns FROM wide"


def distinct_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audited race values present in the cohort."""
    return co.distinct_groups(read_assessments(spark, base_dir), SPEC)


DISTINCT_GROUPS_SQL = with_ctes(WIDE_COHORT_CTE) + "SELECT DISTINCT race FROM wide"


def score_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest stored decile score in the cohort."""
    return co.score_range(read_assessments(spark, base_dir), SPEC)


SCORE_RANGE_SQL = with_ctes(WIDE_COHORT_CTE) + (
    "SELECT min(decile_score) AS min_score, max(decile_score) AS max_score FROM wide")


def overall_selection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of all cohort rows predicted high risk."""
    return co.overall_selection_rate(read_assessments(spark, base_dir), SPEC)


OVERALL_SELECTION_RATE_SQL = with_ctes(WIDE_COHORT_CTE) + (
    "SELECT sum(p)::DOUBLE / NULLIF(count(*), 0) * 100 AS selection_rate_pct FROM wide")


def outcome_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: rows with known, missing or invalid outcomes."""
    return co.outcome_coverage(read_assessments(spark, base_dir), SPEC)


OUTCOME_COVERAGE_SQL = with_ctes(WIDE_COHORT_CTE) + """
SELECT race, count(*) AS rows,
       count(*) FILTER (WHERE two_year_recid IN (0, 1)) AS known,
       count(*) FILTER (WHERE two_year_recid IS NULL) AS missing,
       count(*) FILTER (WHERE two_year_recid NOT IN (0, 1)) AS invalid,
       (count(*) FILTER (WHERE two_year_recid IN (0, 1)))::DOUBLE / count(*) * 100 AS known_pct
FROM wide GROUP BY race"""


# ---------------------------------------------------------------- per-group tables

def _view(spark, base_dir, keep=()):
    return co.audit_view(read_assessments(spark, base_dir), SPEC, keep=keep)


def outcome_crosstab_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each observed outcome within each race group, in percent."""
    return cf.outcome_crosstab(_view(spark, base_dir), SPEC.group)


def outcome_crosstab_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each observed outcome within each sex (exact Male/Female) of the cohort."""
    view = _view(spark, base_dir, keep=["sex"]).where(F.col("sex").isin("Male", "Female"))
    return cf.outcome_crosstab(view, "sex")


def _crosstab_sql(key: str, extra: str = "") -> str:
    return with_ctes(COHORT_CTE) + f""",
k AS (SELECT {key} AS key, count(*) FILTER (WHERE y = 0) AS n0, count(*) FILTER (WHERE y = 1) AS n1,
             count(*) AS n FROM cohort WHERE {key} IS NOT NULL {extra} GROUP BY {key})
SELECT key AS {key}, 'No Reincidió' AS outcome_label, n0::DOUBLE / n * 100 AS pct FROM k
UNION ALL
SELECT key, 'Reincidió', n1::DOUBLE / n * 100 FROM k"""


OUTCOME_CROSSTAB_RACE_SQL = _crosstab_sql("race")
OUTCOME_CROSSTAB_SEX_SQL = _crosstab_sql("sex", "AND sex IN ('Male', 'Female')")


def base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed reoffence rate per race group, in percent."""
    return cf.base_and_selection(_view(spark, base_dir), SPEC.group).select(SPEC.group, "base_rate_pct")


def selection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of each race group predicted high risk."""
    return cf.base_and_selection(_view(spark, base_dir), SPEC.group).select(SPEC.group, "selection_rate_pct")


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed reoffence rate beside the predicted high-risk rate per race group."""
    return cf.base_and_selection(_view(spark, base_dir), SPEC.group)


_RATES_SQL = with_ctes(COHORT_CTE) + """
SELECT race, sum(y)::DOUBLE / count(*) * 100 AS base_rate_pct,
       sum(p)::DOUBLE / count(*) * 100 AS selection_rate_pct
FROM cohort GROUP BY race"""
BASE_RATE_SQL = f"SELECT race, base_rate_pct FROM ({_RATES_SQL}) r"
SELECTION_RATE_SQL = f"SELECT race, selection_rate_pct FROM ({_RATES_SQL}) r"
ACTUAL_VS_PREDICTED_SQL = _RATES_SQL


def _counts(spark, base_dir, by=()):
    return cf.confusion_counts(_view(spark, base_dir, keep=by), [*by, SPEC.group])


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tn, fp, fn, tp and n per race group."""
    return _counts(spark, base_dir).select(SPEC.group, "tn", "fp", "fn", "tp", "n")


CONFUSION_COUNTS_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + "SELECT race, tn, fp, fn, tp, n FROM counts"


def confusion_matrix_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four cells per race group, each as a percent of its actual-outcome row."""
    return cf.confusion_matrix_pct(_counts(spark, base_dir), SPEC.group)


CONFUSION_MATRIX_PCT_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + """
SELECT race, 0 AS actual, 0 AS predicted, tn AS n, tn::DOUBLE / NULLIF(tn + fp, 0) * 100 AS pct FROM counts
UNION ALL SELECT race, 0, 1, fp, fp::DOUBLE / NULLIF(tn + fp, 0) * 100 FROM counts
UNION ALL SELECT race, 1, 0, fn, fn::DOUBLE / NULLIF(fn + tp, 0) * 100 FROM counts
UNION ALL SELECT race, 1, 1, tp, tp::DOUBLE / NULLIF(fn + tp, 0) * 100 FROM counts"""


def _report(spark, base_dir, by=()):
    return cf.with_error_rates(_counts(spark, base_dir, by))


def false_positive_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """False positive rate per race group, in percent (0 without negatives)."""
    return _report(spark, base_dir).select(SPEC.group, "fpr_pct")


def false_negative_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """False negative rate per race group, in percent (0 without positives)."""
    return _report(spark, base_dir).select(SPEC.group, "fnr_pct")


def mean_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stored decile score per race group (NULL scores skipped)."""
    return _counts(spark, base_dir).select(SPEC.group, "mean_score")


def group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cohort rows per race group."""
    return _counts(spark, base_dir).select(SPEC.group, "n")


def group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """FPR, FNR, positive prediction rate, mean score and size per race group."""
    return cf.group_report(_view(spark, base_dir), SPEC.group)


_GROUP_REPORT_COLUMNS = """
       coalesce(fp::DOUBLE / NULLIF(fp + tn, 0) * 100, 0.0) AS fpr_pct,
       coalesce(fn::DOUBLE / NULLIF(fn + tp, 0) * 100, 0.0) AS fnr_pct,
       (fp + tp)::DOUBLE / n * 100 AS ppr_pct, mean_score, n"""
FALSE_POSITIVE_RATE_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + (
    "SELECT race, coalesce(fp::DOUBLE / NULLIF(fp + tn, 0) * 100, 0.0) AS fpr_pct FROM counts")
FALSE_NEGATIVE_RATE_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + (
    "SELECT race, coalesce(fn::DOUBLE / NULLIF(fn + tp, 0) * 100, 0.0) AS fnr_pct FROM counts")
MEAN_SCORE_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + "SELECT race, mean_score FROM counts"
GROUP_SIZE_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + "SELECT race, n FROM counts"
GROUP_REPORT_SQL = with_ctes(COHORT_CTE, COUNTS_CTE) + f"SELECT race, {_GROUP_REPORT_COLUMNS} FROM counts"


def intersectional_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report for every race and sex (exact Male/Female) combination."""
    view = _view(spark, base_dir, keep=["sex"]).where(F.col("sex").isin("Male", "Female"))
    return cf.group_report(view, [SPEC.group, "sex"])


INTERSECTIONAL_GROUP_REPORT_SQL = with_ctes(COHORT_CTE) + f""",
counts AS (
  SELECT race, sex,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n, avg(decile_score) AS mean_score
  FROM cohort WHERE sex IN ('Male', 'Female') GROUP BY race, sex)
SELECT race, sex, {_GROUP_REPORT_COLUMNS} FROM counts"""


def agency_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report per agency and race group."""
    return cf.group_report(_view(spark, base_dir, keep=["agency_id"]), ["agency_id", SPEC.group])


AGENCY_GROUP_REPORT_SQL = with_ctes(COHORT_CTE) + f""",
counts AS (
  SELECT agency_id, race,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n, avg(decile_score) AS mean_score
  FROM cohort GROUP BY agency_id, race)
SELECT agency_id, race, {_GROUP_REPORT_COLUMNS} FROM counts"""


def error_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report with the between-group FPR and FNR gaps on every row."""
    return cf.error_rate_report(_view(spark, base_dir), SPEC.group, SPEC.unprivileged, SPEC.privileged)


ERROR_RATE_REPORT_SQL = METRICS_PREFIX + f"""
SELECT race, {_GROUP_REPORT_COLUMNS},
       (SELECT (fpr_u - fpr_p) * 100 FROM sides) AS fpr_gap_pp,
       (SELECT (fnr_u - fnr_p) * 100 FROM sides) AS fnr_gap_pp
FROM counts"""

"""Streaming jobs over the screening tables read as streams of arriving files.

Each job runs its stream until everything available is processed
(``availableNow``) and returns its current result table.  Progress and state
live under the session's shared folder, keyed by job and source, so running
the job again resumes where it stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairscope.plans.sql_cohort import COHORT_CTE, with_ctes
from fairscope.streaming import alarms as sa
from fairscope.streaming import extracts as sx
from fairscope.streaming import outcomes as so
from fairscope.streaming import screenings as ss
from fairscope.streaming import uploads as su
from fairscope.streaming.runner import stream_root, table_stream


def stream_confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-group confusion counts over streamed deliveries, latest delivery per screening."""
    root = stream_root(spark, "latest_confusion_counts", base_dir, "assessments")
    return ss.confusion_counts(table_stream(spark, base_dir, "assessments"), root)


_LATEST_DELIVERY = """
latest AS (SELECT * FROM assessments
           QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1)"""
STREAM_CONFUSION_COUNTS_SQL = with_ctes(_LATEST_DELIVERY, COHORT_CTE.replace("FROM assessments", "FROM latest")) + """
SELECT race, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
       count(*) AS n
FROM cohort GROUP BY race"""


def stream_monthly_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (month, race) error rates over streamed deliveries, late deliveries counted apart."""
    root = stream_root(spark, "monthly_error_rates", base_dir, "assessments")
    out = ss.monthly_error_rates(table_stream(spark, base_dir, "assessments"), root)
    return out.drop("finalized")


STREAM_MONTHLY_ERROR_RATES_SQL = with_ctes(COHORT_CTE) + """,
r AS (SELECT date_trunc('month', screened_at AT TIME ZONE 'UTC')::DATE AS month, race, y, p,
             (extracted_at AT TIME ZONE 'UTC') >
               (date_trunc('month', screened_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL 90 DAY) AS late
      FROM cohort WHERE screened_at IS NOT NULL),
k AS (SELECT month, race,
             count(*) FILTER (WHERE NOT late AND y = 0 AND p = 0) AS tn,
             count(*) FILTER (WHERE NOT late AND y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE NOT late AND y = 1 AND p = 0) AS fn,
             count(*) FILTER (WHERE NOT late AND y = 1 AND p = 1) AS tp,
             count(*) FILTER (WHERE NOT late) AS n, count(*) FILTER (WHERE late) AS late_rows
      FROM r GROUP BY month, race)
SELECT month, race, n, fp::DOUBLE / NULLIF(fp + tn, 0) * 100 AS fpr_pct,
       fn::DOUBLE / NULLIF(fn + tp, 0) * 100 AS fnr_pct, (fp + tp)::DOUBLE / NULLIF(n, 0) * 100 AS selection_pct,
       late_rows
FROM k"""


def stream_outcome_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current observed outcome per screening over streamed outcome observations."""
    root = stream_root(spark, "outcome_upsert", base_dir, "outcome_updates")
    return so.outcome_upsert(table_stream(spark, base_dir, "outcome_updates"), root)


STREAM_OUTCOME_UPSERT_SQL = """
WITH best AS (
  SELECT assessment_id, two_year_recid, observed_at, update_id FROM outcome_updates
  WHERE two_year_recid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY observed_at DESC, update_id DESC) = 1),
agg AS (
  SELECT assessment_id, count(DISTINCT update_id) AS observations,
         coalesce(min(two_year_recid) <> max(two_year_recid), false) AS conflicting
  FROM outcome_updates GROUP BY assessment_id)
SELECT a.assessment_id, b.two_year_recid, b.observed_at, b.update_id, a.observations, a.conflicting
FROM agg a LEFT JOIN best b USING (assessment_id)"""


def stream_fairness_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-agency selection-rate DI and FPR gap over streamed deliveries, with an alert flag."""
    root = stream_root(spark, "fairness_monitor", base_dir, "assessments")
    return ss.fairness_monitor(table_stream(spark, base_dir, "assessments"), root)


STREAM_FAIRNESS_MONITOR_SQL = with_ctes(COHORT_CTE) + """,
s AS (
  SELECT agency_id,
    count(*) FILTER (WHERE race = 'African-American') AS n_u, count(*) FILTER (WHERE race = 'Caucasian') AS n_p,
    count(*) FILTER (WHERE race = 'African-American' AND p = 1) AS sel_u_n,
    count(*) FILTER (WHERE race = 'Caucasian' AND p = 1) AS sel_p_n,
    count(*) FILTER (WHERE race = 'African-American' AND y = 0 AND p = 1) AS fp_u,
    count(*) FILTER (WHERE race = 'African-American' AND y = 0) AS neg_u,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 0 AND p = 1) AS fp_p,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 0) AS neg_p
  FROM cohort GROUP BY agency_id),
m AS (
  SELECT agency_id, n_u, n_p,
         (sel_u_n::DOUBLE / NULLIF(n_u, 0)) / NULLIF(sel_p_n::DOUBLE / NULLIF(n_p, 0), 0) AS di_predictions,
         (fp_u::DOUBLE / NULLIF(neg_u, 0) - fp_p::DOUBLE / NULLIF(neg_p, 0)) * 100 AS fpr_gap_pp
  FROM s)
SELECT agency_id, n_u, n_p, di_predictions, fpr_gap_pp,
       NOT (di_predictions > 0.8 AND di_predictions < 1.25) AS alert
FROM m"""


def incremental_extract_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of extract files ingested as they arrive, each file once.

    The lines of an extract may be spread over part files, so all that are there are taken in one batch.
    """
    root = stream_root(spark, "extract_ingest", base_dir, "score_extracts")
    typed, _ = sx.incremental_ingest(table_stream(spark, base_dir, "score_extracts", one_batch=True), root)
    return typed


def stream_gap_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for agencies whose false positive gap stays beyond a tenth, over streamed deliveries."""
    root = stream_root(spark, "gap_alarms", base_dir, "assessments")
    return sa.gap_alarms(table_stream(spark, base_dir, "assessments"), root)


def audit_after_each_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit after each uploaded score file, which replaces its agency's earlier one; every file is read once."""
    root = stream_root(spark, "uploads", base_dir, "score_extracts")
    return su.audit_uploads(table_stream(spark, base_dir, "score_extracts", one_batch=True), root)

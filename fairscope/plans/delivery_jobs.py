"""Jobs on delivery quality and on the current version of each screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.operators import deliveries as dv
from fairscope.operators.metrics import fairness_report
from fairscope.plans import audit_jobs
from fairscope.session import job_path
from fairscope.sources.reports import FORMATS, publish_version, read_written, write_and_reload, write_table
from fairscope.sources.tables import ASSESSMENTS_SCHEMA, read_assessments, read_table
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC
LATE_AFTER_DAYS = 365.0


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, blank-text and NaN counts for every column of the screening table."""
    return dv.null_profile(read_assessments(spark, base_dir))


def _null_profile_sql() -> str:
    parts = []
    for f in ASSESSMENTS_SCHEMA.fields:
        empty = (f"count(*) FILTER (WHERE regexp_full_match({f.name}, '\\s*'))"
                 if isinstance(f.dataType, T.StringType) else "0::BIGINT")
        nan = f"count(*) FILTER (WHERE isnan({f.name}))" if isinstance(f.dataType, T.DoubleType) else "0::BIGINT"
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) AS total_rows, "
                     f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {empty} AS empty_count, "
                     f"{nan} AS nan_count FROM assessments")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agency: exact repeat rows and screenings redelivered with corrections."""
    return dv.duplicate_delivery_report(read_assessments(spark, base_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH s AS (SELECT agency_id, assessment_id, count(*) AS rows, count(DISTINCT extracted_at) AS versions
           FROM assessments GROUP BY agency_id, assessment_id)
SELECT agency_id, sum(rows)::BIGINT AS rows, count(*) AS screenings,
       (sum(rows) - sum(versions))::BIGINT AS exact_repeat_rows,
       count(*) FILTER (WHERE versions > 1) AS corrected_screenings
FROM s GROUP BY agency_id"""


def late_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agency: delivery delay after screening and rows more than a year late."""
    return dv.late_delivery_report(read_assessments(spark, base_dir), LATE_AFTER_DAYS)


LATE_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT agency_id, screened_at IS NOT NULL AS timed,
                  (epoch_us(extracted_at) - epoch_us(screened_at)) / 86400000000.0 AS delay_days
           FROM assessments)
SELECT agency_id, count(*) FILTER (WHERE timed) AS rows,
       avg(delay_days) FILTER (WHERE timed) AS mean_delay_days,
       max(delay_days) FILTER (WHERE timed) AS max_delay_days,
       count(*) FILTER (WHERE timed AND delay_days > 365) AS late_rows,
       (count(*) FILTER (WHERE timed AND delay_days > 365))::DOUBLE
         / NULLIF(count(*) FILTER (WHERE timed), 0) * 100 AS late_pct,
       count(*) FILTER (WHERE NOT timed) AS no_screen_time_rows
FROM d GROUP BY agency_id"""


def dedupe_assessment_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivered version of each screening, written as a table and read back."""
    latest = dv.dedupe_deliveries(read_assessments(spark, base_dir))
    return write_and_reload(latest, job_path(spark, "deliveries", base_dir, "current_assessments"), replace=True)


DEDUPE_ASSESSMENT_DELIVERIES_SQL = """
SELECT * FROM assessments
QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1"""


def current_screenings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per screening, its latest delivery with the latest observed outcome merged in."""
    assessments = read_assessments(spark, base_dir)
    updates = read_table(spark, base_dir, "outcome_updates")
    return dv.merge_outcomes(dv.dedupe_deliveries(assessments), updates)


def upsert_outcome_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge late outcome observations into the screening table and write the new version.

    Observations naming an unknown screening are set aside in their own
    folder.  The merged table becomes the current version once it is complete
    (``reports.read_current``); a rerun on the same inputs yields the same table.
    """
    assessments = read_assessments(spark, base_dir)
    updates = read_table(spark, base_dir, "outcome_updates")
    merged = publish_version(dv.merge_outcomes(dv.dedupe_deliveries(assessments), updates),
                             job_path(spark, "outcomes", base_dir, "screenings"))
    write_table(dv.orphan_updates(merged, updates),
                job_path(spark, "outcomes", base_dir, "unknown_screening_updates"), replace=True)
    return merged


UPSERT_OUTCOME_UPDATES_SQL = """
WITH cur AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1),
upd AS (
  SELECT assessment_id, two_year_recid AS recid, observed_at, update_id FROM outcome_updates
  WHERE two_year_recid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY observed_at DESC, update_id DESC) = 1)
SELECT c.assessment_id, c.person_id, c.agency_id, c.screened_at, c.extracted_at, c.sex, c.age, c.race,
       c.juv_fel_count, c.juv_misd_count, c.juv_other_count, c.priors_count, c.c_charge_degree, c.c_charge_desc,
       coalesce(u.recid, c.two_year_recid) AS two_year_recid, c.decile_score, c.score_text, c.raw_score,
       u.observed_at AS outcome_observed_at, u.update_id AS outcome_update_id
FROM cur c LEFT JOIN upd u USING (assessment_id)"""


def audit_latest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fairness report over the current version of each screening."""
    return fairness_report(current_screenings(spark, base_dir), SPEC)


def report_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fairness report as Parquet, CSV and JSON and read each folder back."""
    report = fairness_report(read_assessments(spark, base_dir), SPEC)
    return round_trip(report, job_path(spark, "report_round_trip", base_dir), replace=True)


def round_trip(report: DataFrame, root: str, replace: bool = False) -> DataFrame:
    """Persist ``report`` once per format under ``root`` and union what is read back.

    The report is computed for the first format only; the others copy what was written.
    """
    spark = report.sparkSession
    parts = []
    for fmt in FORMATS:
        path = f"{root}/{fmt}"
        write_table(report.coalesce(1), path, fmt, replace)
        back = read_written(spark, path, report.schema, fmt)
        report = back if fmt == FORMATS[0] else report
        parts.append(back.select(F.lit(fmt).alias("format"), *report.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _over_current(sql: str) -> str:
    """Rewrite a cohort query so it reads the merged current screenings instead of raw deliveries."""
    body = sql.strip()
    assert body.startswith("WITH ")
    return "WITH current_rows AS (" + UPSERT_OUTCOME_UPDATES_SQL + "),\n" + body[len("WITH "):].replace(
        "FROM assessments", "FROM current_rows")


def _fairness_report_sql() -> str:
    return audit_jobs.FAIRNESS_REPORT_SQL


AUDIT_LATEST_DELIVERIES_SQL = _over_current(_fairness_report_sql())

REPORT_ROUND_TRIP_SQL = (
    "SELECT f.format, r.metric, r.value FROM (" + _fairness_report_sql() + ") r, "
    "(VALUES ('parquet'), ('csv'), ('json')) f(format)")

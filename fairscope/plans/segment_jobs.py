"""Jobs that break the audit down by agency, month, sex, person or every race spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairscope.operators import segments as sg
from fairscope.operators.cohort import audit_view, outcome_expr, prediction_expr
from fairscope.operators.confusion import group_report
from fairscope.operators.metrics import side_counts
from fairscope.plans.sql_cohort import COHORT_CTE, WIDE_COHORT_CTE, with_ctes
from fairscope.sources.tables import read_assessments, read_table
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC
TOP_AGENCIES = 10


def _view(spark, base_dir, keep=()):
    return audit_view(read_assessments(spark, base_dir), SPEC, keep=keep)


# Side counts and segment metrics in SQL, keyed by a segment expression.
def _segment_sql(key: str, source: str = "cohort") -> str:
    return f"""
seg AS (
  SELECT {key} AS key,
    count(*) FILTER (WHERE race = 'African-American' AND y = 0 AND p = 0) AS tn_u,
    count(*) FILTER (WHERE race = 'African-American' AND y = 0 AND p = 1) AS fp_u,
    count(*) FILTER (WHERE race = 'African-American' AND y = 1 AND p = 0) AS fn_u,
    count(*) FILTER (WHERE race = 'African-American' AND y = 1 AND p = 1) AS tp_u,
    count(*) FILTER (WHERE race = 'African-American') AS n_u,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 0 AND p = 0) AS tn_p,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 0 AND p = 1) AS fp_p,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 1 AND p = 0) AS fn_p,
    count(*) FILTER (WHERE race = 'Caucasian' AND y = 1 AND p = 1) AS tp_p,
    count(*) FILTER (WHERE race = 'Caucasian') AS n_p
  FROM {source} GROUP BY {key})"""


_SEGMENT_METRICS_SQL = """
  n_u, n_p,
  ((tp_u + fn_u)::DOUBLE / NULLIF(n_u, 0)) / NULLIF((tp_p + fn_p)::DOUBLE / NULLIF(n_p, 0), 0) AS di_labels,
  ((tp_u + fp_u)::DOUBLE / NULLIF(n_u, 0)) / NULLIF((tp_p + fp_p)::DOUBLE / NULLIF(n_p, 0), 0) AS di_predictions,
  tp_u::DOUBLE / NULLIF(tp_u + fn_u, 0) - tp_p::DOUBLE / NULLIF(tp_p + fn_p, 0) AS equal_opportunity_difference,
  (fp_u::DOUBLE / NULLIF(fp_u + tn_u, 0) - fp_p::DOUBLE / NULLIF(fp_p + tn_p, 0)) * 100 AS fpr_gap_pp,
  (fn_u::DOUBLE / NULLIF(fn_u + tp_u, 0) - fn_p::DOUBLE / NULLIF(fn_p + tp_p, 0)) * 100 AS fnr_gap_pp"""


def agency_fairness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Between-group metrics computed separately for each agency."""
    return sg.segment_metrics(_view(spark, base_dir, keep=["agency_id"]), SPEC, ["agency_id"])


AGENCY_FAIRNESS_REPORT_SQL = with_ctes(COHORT_CTE, _segment_sql("agency_id")) + (
    f"SELECT key AS agency_id, {_SEGMENT_METRICS_SQL} FROM seg")


def top_disparity_agencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten agencies with the largest absolute FPR gap, with their names.

    Ranking runs on one row per agency; only the ten chosen rows meet the
    agency dimension, so that join is tiny whatever the table size.
    """
    metrics = sg.segment_metrics(_view(spark, base_dir, keep=["agency_id"]), SPEC, ["agency_id"])
    order = Window.orderBy(F.abs(F.col("fpr_gap_pp")).desc(), F.col("agency_id").asc())
    top = (metrics.where(F.col("fpr_gap_pp").isNotNull())
           .withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= TOP_AGENCIES))
    names = read_table(spark, base_dir, "agencies").select("agency_id", "agency_name")
    return (top.join(names, "agency_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "agency_id", "agency_name", "fpr_gap_pp", "n_u", "n_p"))


TOP_DISPARITY_AGENCIES_SQL = with_ctes(COHORT_CTE, _segment_sql("agency_id")) + f""",
m AS (SELECT key AS agency_id, {_SEGMENT_METRICS_SQL} FROM seg),
r AS (SELECT row_number() OVER (ORDER BY abs(fpr_gap_pp) DESC, agency_id) AS rank, *
      FROM m WHERE fpr_gap_pp IS NOT NULL)
SELECT r.rank::INTEGER AS rank, r.agency_id, a.agency_name, r.fpr_gap_pp, r.n_u, r.n_p
FROM r LEFT JOIN agencies a USING (agency_id) WHERE r.rank <= 10"""


def monthly_fairness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Between-group metrics per UTC calendar month of screening."""
    view = sg.with_month(_view(spark, base_dir, keep=["screened_at"]))
    return sg.segment_metrics(view, SPEC, ["month"])


_MONTH = "date_trunc('month', screened_at AT TIME ZONE 'UTC')::DATE"
MONTHLY_FAIRNESS_TREND_SQL = with_ctes(
    COHORT_CTE, _segment_sql(_MONTH, "(SELECT * FROM cohort WHERE screened_at IS NOT NULL)")) + (
    f"SELECT key AS month, {_SEGMENT_METRICS_SQL} FROM seg")


def rolling_year_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Between-group metrics over each month and the eleven before it."""
    view = sg.with_month(_view(spark, base_dir, keep=["screened_at"]))
    return sg.rolling_metrics(side_counts(view, SPEC, ["month"]), months=12)


ROLLING_YEAR_FAIRNESS_SQL = with_ctes(
    COHORT_CTE, _segment_sql(_MONTH, "(SELECT * FROM cohort WHERE screened_at IS NOT NULL)")) + f""",
cal AS (SELECT unnest(generate_series(min(key), max(key), INTERVAL 1 MONTH))::DATE AS month FROM seg),
win AS (
  SELECT cal.month, sum(tn_u) AS tn_u, sum(fp_u) AS fp_u, sum(fn_u) AS fn_u, sum(tp_u) AS tp_u, sum(n_u) AS n_u,
         sum(tn_p) AS tn_p, sum(fp_p) AS fp_p, sum(fn_p) AS fn_p, sum(tp_p) AS tp_p, sum(n_p) AS n_p
  FROM cal LEFT JOIN seg ON seg.key > cal.month - INTERVAL 12 MONTH AND seg.key <= cal.month
  GROUP BY cal.month),
w2 AS (SELECT month, coalesce(tn_u, 0) AS tn_u, coalesce(fp_u, 0) AS fp_u, coalesce(fn_u, 0) AS fn_u,
              coalesce(tp_u, 0) AS tp_u, coalesce(n_u, 0)::BIGINT AS n_u, coalesce(tn_p, 0) AS tn_p,
              coalesce(fp_p, 0) AS fp_p, coalesce(fn_p, 0) AS fn_p, coalesce(tp_p, 0) AS tp_p,
              coalesce(n_p, 0)::BIGINT AS n_p FROM win)
SELECT month, {_SEGMENT_METRICS_SQL} FROM w2"""


# Grouping levels of the confusion-count rollup, finest first.
ROLLUP_LEVELS = {
    "agency_race_sex": ["agency_id", "race", "sex"],
    "agency_race": ["agency_id", "race"],
    "race": ["race"],
    "all": [],
}


def confusion_counts_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts by agency x race x sex, agency x race, race, and overall, in one pass."""
    view = _view(spark, base_dir, keep=["agency_id", "sex"])
    return sg.rollup_counts(view, ROLLUP_LEVELS, ["agency_id", "race", "sex"])


_CELLS_SQL = """count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
  count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) AS n"""
CONFUSION_COUNTS_ROLLUP_SQL = with_ctes(COHORT_CTE) + f"""
SELECT 'agency_race_sex' AS level, agency_id, race, sex, {_CELLS_SQL} FROM cohort GROUP BY agency_id, race, sex
UNION ALL
SELECT 'agency_race', agency_id, race, NULL, {_CELLS_SQL} FROM cohort GROUP BY agency_id, race
UNION ALL
SELECT 'race', NULL, race, NULL, {_CELLS_SQL} FROM cohort GROUP BY race
UNION ALL
SELECT 'all', NULL, NULL, NULL, {_CELLS_SQL} FROM cohort"""


def _every_race_view(spark, base_dir):
    """Rows with any non-null race spelling and a 0/1 outcome, each spelling its own group."""
    df = read_assessments(spark, base_dir).where(F.col("race").isNotNull() & F.col(SPEC.label).isin(0, 1))
    return df.select("race", outcome_expr(SPEC).alias("y"), F.col(SPEC.score).alias("s"),
                     prediction_expr(SPEC).alias("p"))


_ALL_RACES_CTE = """
allr AS (
  SELECT race, two_year_recid AS y, decile_score, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
  FROM assessments WHERE race IS NOT NULL AND two_year_recid IN (0, 1)),
rates AS (
  SELECT race, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n, avg(decile_score) AS mean_score,
         sum(y)::DOUBLE / count(*) AS base, sum(p)::DOUBLE / count(*) AS sel,
         (count(*) FILTER (WHERE y = 0 AND p = 1))::DOUBLE
           / NULLIF(count(*) FILTER (WHERE y = 0), 0) AS fpr
  FROM allr GROUP BY race)"""


def all_pairs_disparate_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selection ratio, outcome gap and FPR gap for every ordered pair of race spellings."""
    return sg.all_pairs(sg.group_rates(_every_race_view(spark, base_dir), "race"), "race")


ALL_PAIRS_DISPARATE_IMPACT_SQL = with_ctes(_ALL_RACES_CTE) + """
SELECT a.race AS race_a, b.race AS race_b, a.sel / NULLIF(b.sel, 0) AS di_predictions,
       a.base - b.base AS spd_labels, a.fpr - b.fpr AS fpr_diff
FROM rates a JOIN rates b ON a.race <> b.race"""


def multi_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report for every race spelling with its selection ratio to 'Caucasian'."""
    return sg.multi_group_report(_every_race_view(spark, base_dir), "race", SPEC.privileged)


MULTI_GROUP_REPORT_SQL = with_ctes(_ALL_RACES_CTE) + """
SELECT race, coalesce(fp::DOUBLE / NULLIF(fp + tn, 0) * 100, 0.0) AS fpr_pct,
       coalesce(fn::DOUBLE / NULLIF(fn + tp, 0) * 100, 0.0) AS fnr_pct,
       (fp + tp)::DOUBLE / n * 100 AS ppr_pct, mean_score, n,
       sel / NULLIF((SELECT max(sel) FROM rates WHERE race = 'Caucasian'), 0) AS di_vs_caucasian
FROM rates"""


def person_first_assessment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report counting each person once, by their first screening.

    First = smallest screening time, then smaller assessment_id, then the
    later delivery; found by one aggregation per person (no sort of all rows).
    """
    df = read_assessments(spark, base_dir).where(F.col("screened_at").isNotNull())
    order = [F.col("screened_at"), F.col("assessment_id"), -F.unix_micros("extracted_at")]
    first = sg.first_per_key(df, "person_id", order, ["race", SPEC.label, SPEC.score])
    return group_report(audit_view(first, SPEC), SPEC.group)


PERSON_FIRST_ASSESSMENT_REPORT_SQL = """
WITH firsts AS (
  SELECT * FROM assessments WHERE person_id IS NOT NULL AND screened_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY screened_at, assessment_id, extracted_at DESC) = 1),
cohort AS (
  SELECT *, two_year_recid AS y, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
  FROM firsts WHERE race IN ('African-American', 'Caucasian') AND two_year_recid IN (0, 1)),
counts AS (
  SELECT race, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n, avg(decile_score) AS mean_score
  FROM cohort GROUP BY race)
SELECT race, coalesce(fp::DOUBLE / NULLIF(fp + tn, 0) * 100, 0.0) AS fpr_pct,
       coalesce(fn::DOUBLE / NULLIF(fn + tp, 0) * 100, 0.0) AS fnr_pct,
       (fp + tp)::DOUBLE / n * 100 AS ppr_pct, mean_score, n
FROM counts"""


def approx_distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows and approximate distinct people per race group."""
    view = audit_view(read_assessments(spark, base_dir), SPEC, keep=["person_id"], require_outcome=False)
    return sg.approx_distinct(view, SPEC.group, "person_id", "persons_approx")


EXACT_DISTINCT_PERSONS_SQL = with_ctes(WIDE_COHORT_CTE) + (
    "SELECT race, count(*) AS rows, count(DISTINCT person_id) AS persons_approx FROM wide GROUP BY race")


def local_monthly_fairness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Between-group metrics per calendar month of screening in the screening agency's own time zone.

    Agencies sit in several zones; a screening late on the last evening of a
    month belongs to that month locally even when it is already the next
    month in UTC.  The agency dimension (one row per agency) is joined on
    ``agency_id``; adaptive execution broadcasts it when it is small.
    Agencies without a zone fall back to UTC.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    zones = read_table(spark, base_dir, "agencies").select("agency_id", "timezone")
    view = (_view(spark, base_dir, keep=["agency_id", "screened_at"])
            .where(F.col("screened_at").isNotNull())
            .join(zones, "agency_id", "left"))
    local = F.convert_timezone(F.lit(zone), F.coalesce(F.col("timezone"), F.lit("UTC")),
                               F.col("screened_at").cast("timestamp_ntz"))
    view = view.withColumn("month", F.trunc(F.to_date(local), "month"))
    return sg.segment_metrics(view, SPEC, ["month"])


LOCAL_MONTHLY_FAIRNESS_TREND_SQL = with_ctes(COHORT_CTE, _segment_sql(
    "date_trunc('month', c.screened_at AT TIME ZONE coalesce(a.timezone, 'UTC'))::DATE",
    "(SELECT c.*, a.timezone FROM cohort c LEFT JOIN agencies a USING (agency_id) "
    "WHERE c.screened_at IS NOT NULL) c LEFT JOIN agencies a USING (agency_id)")) + (
    f"SELECT key AS month, {_SEGMENT_METRICS_SQL} FROM seg")


def charge_degree(col):
    """'F' (felony) or 'M' (misdemeanour) from the delivered degree text, whatever its case,
    spacing or class suffix ('f', ' M', '(F3)', '(M1)'); NULL for anything else."""
    letter = F.regexp_extract(F.upper(col), r"^\s*\(?([FM])[0-9]*\)?\s*$", 1)
    return F.when(letter != "", letter)


def charge_degree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group report per race group and charge degree (felony, misdemeanour, other as NULL)."""
    view = _view(spark, base_dir, keep=["c_charge_degree"]).withColumn(
        "charge_degree", charge_degree(F.col("c_charge_degree")))
    return group_report(view, [SPEC.group, "charge_degree"])


CHARGE_DEGREE_REPORT_SQL = with_ctes(COHORT_CTE) + """,
d AS (SELECT *, NULLIF(regexp_extract(upper(c_charge_degree), '^\\s*\\(?([FM])[0-9]*\\)?\\s*$', 1), '') AS charge_degree FROM cohort),
counts AS (
  SELECT race, charge_degree,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n, avg(decile_score) AS mean_score
  FROM d GROUP BY race, charge_degree)
SELECT race, charge_degree,
       coalesce(fp::DOUBLE / NULLIF(fp + tn, 0) * 100, 0.0) AS fpr_pct,
       coalesce(fn::DOUBLE / NULLIF(fn + tp, 0) * 100, 0.0) AS fnr_pct,
       (fp + tp)::DOUBLE / n * 100 AS ppr_pct, mean_score, n
FROM counts"""

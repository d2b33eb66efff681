"""Jobs that follow the audit over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairscope.operators import history as hs
from fairscope.operators.deliveries import dedupe_deliveries
from fairscope.plans.delivery_jobs import UPSERT_OUTCOME_UPDATES_SQL, current_screenings
from fairscope.session import job_path
from fairscope.sources.reports import write_and_reload
from fairscope.sources.tables import read_assessments, read_table
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC


def agency_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly scorecard of each agency on current records, written with one folder per state."""
    cards = hs.agency_scorecards(current_screenings(spark, base_dir), read_table(spark, base_dir, "agencies"), SPEC)
    return write_and_reload(cards, job_path(spark, "scorecards", base_dir), replace=True, partition_by=["state"])


AGENCY_SCORECARDS_SQL = "WITH now_ AS (" + UPSERT_OUTCOME_UPDATES_SQL + """),
c AS (SELECT agency_id, year(screened_at) AS year, state, agency_name, race = 'African-American' AS u, two_year_recid AS y,
             CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
      FROM now_ LEFT JOIN agencies USING (agency_id)
      WHERE race IN ('African-American', 'Caucasian') AND two_year_recid IN (0, 1) AND screened_at IS NOT NULL),
a AS (SELECT agency_id, year, any_value(agency_name) AS agency_name, any_value(state) AS state, count(*) FILTER (WHERE u) AS n_u,
             count(*) FILTER (WHERE NOT u) AS n_p, avg(p) FILTER (WHERE u) / NULLIF(avg(p) FILTER (WHERE NOT u), 0) AS di_predictions,
             (avg(p) FILTER (WHERE u AND y = 0) - avg(p) FILTER (WHERE NOT u AND y = 0)) * 100 AS fpr_gap_pp
      FROM c GROUP BY agency_id, year),
s AS (SELECT state, year, (avg(p) FILTER (WHERE u AND y = 0) - avg(p) FILTER (WHERE NOT u AND y = 0)) * 100 AS state_fpr_gap_pp
      FROM c WHERE state IS NOT NULL GROUP BY state, year)
SELECT a.agency_id, a.year::INT AS year, a.agency_name, a.state, a.n_u, a.n_p, a.di_predictions, a.fpr_gap_pp, s.state_fpr_gap_pp,
       b.fpr_gap_pp AS previous_fpr_gap_pp
FROM a LEFT JOIN s ON s.state = a.state AND s.year = a.year LEFT JOIN a b ON b.agency_id = a.agency_id AND b.year = a.year - 1"""


def audit_restatement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit as it would have read at the end of each quarter."""
    return hs.restated_quarters(read_assessments(spark, base_dir), read_table(spark, base_dir, "outcome_updates"), SPEC)


AUDIT_RESTATEMENT_HISTORY_SQL = """
WITH q AS (SELECT DISTINCT date_trunc('quarter', extracted_at)::DATE AS quarter FROM assessments),
d AS (SELECT q.quarter, a.assessment_id, a.race, a.decile_score, a.two_year_recid
      FROM q JOIN assessments a ON a.extracted_at < q.quarter + INTERVAL 3 MONTH
      QUALIFY row_number() OVER (PARTITION BY q.quarter, a.assessment_id ORDER BY a.extracted_at DESC) = 1),
o AS (SELECT q.quarter, u.assessment_id, u.two_year_recid AS seen
      FROM q JOIN outcome_updates u ON u.observed_at < q.quarter + INTERVAL 3 MONTH AND u.two_year_recid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY q.quarter, u.assessment_id ORDER BY u.observed_at DESC, u.update_id DESC) = 1),
c AS (SELECT quarter, race = 'African-American' AS u, coalesce(seen, two_year_recid) AS y, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
      FROM d LEFT JOIN o USING (quarter, assessment_id)
      WHERE race IN ('African-American', 'Caucasian') AND coalesce(seen, two_year_recid) IN (0, 1))
SELECT q.quarter, count(*) FILTER (WHERE u) AS n_u, count(*) FILTER (WHERE NOT u) AS n_p,
       avg(y) FILTER (WHERE u) / NULLIF(avg(y) FILTER (WHERE NOT u), 0) AS di_labels,
       avg(p) FILTER (WHERE u) / NULLIF(avg(p) FILTER (WHERE NOT u), 0) AS di_predictions,
       (avg(p) FILTER (WHERE u AND y = 0) - avg(p) FILTER (WHERE NOT u AND y = 0)) * 100 AS fpr_gap_pp,
       (avg(1 - p) FILTER (WHERE u AND y = 1) - avg(1 - p) FILTER (WHERE NOT u AND y = 1)) * 100 AS fnr_gap_pp
FROM q LEFT JOIN c USING (quarter) GROUP BY q.quarter"""


def rescreening_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of people not yet screened again, by race, predicted risk and days since the screening."""
    return hs.rescreening_survival(dedupe_deliveries(read_assessments(spark, base_dir)), SPEC)


RESCREENING_SURVIVAL_SQL = """
WITH kept AS (SELECT * FROM (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1)
              WHERE person_id IS NOT NULL AND screened_at IS NOT NULL),
nxt AS (SELECT k.assessment_id, min(l.screened_at) AS next_at FROM kept k JOIN kept l ON l.person_id = k.person_id AND l.screened_at > k.screened_at
        GROUP BY k.assessment_id),
t AS (SELECT race, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS risk, next_at IS NOT NULL AS event,
             (epoch_us(coalesce(next_at, (SELECT max(screened_at) FROM kept))) - epoch_us(screened_at)) // 86400000000 AS day
      FROM kept LEFT JOIN nxt USING (assessment_id) WHERE race IN ('African-American', 'Caucasian')),
e AS (SELECT race, risk, day, count(*) AS events FROM t WHERE event GROUP BY race, risk, day),
r AS (SELECT e.race, e.risk, e.day, e.events, count(*) AS at_risk FROM e JOIN t ON t.race = e.race AND t.risk = e.risk AND t.day >= e.day GROUP BY ALL)
SELECT race, risk AS predicted_high_risk, day::INT AS day, at_risk, events,
       product(1 - events::DOUBLE / at_risk) OVER (PARTITION BY race, risk ORDER BY day) AS survival FROM r"""

"""Jobs that compare other groups than the two stored races, or question the data behind the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.functions import high_risk
from fairscope.operators import comparisons as cp
from fairscope.operators import metrics as mt
from fairscope.operators import neighbours as nb
from fairscope.operators.cohort import FEATURE_COLUMNS, audit_view, encode_binary, filter_cohort, in_groups, outcome_expr
from fairscope.operators.deliveries import dedupe_deliveries
from fairscope.operators.group_calibration import calibrated_cells, calibration_gaps
from fairscope.operators.subgroups import worst_subgroups
from fairscope.plans.delivery_jobs import UPSERT_OUTCOME_UPDATES_SQL, current_screenings
from fairscope.plans.sql_cohort import COHORT_CTE, with_ctes
from fairscope.session import job_path
from fairscope.sources.tables import read_assessments, read_table
from fairscope.spec import COMPAS_SPEC

SPEC = COMPAS_SPEC
# Comparison: unprivileged selector, privileged selector.
COMPARISONS = {
    "race": ({"race": "African-American"}, {"race": "Caucasian"}),
    "sex": ({"sex": "Female"}, {"sex": "Male"}),
    "race_and_sex": ({"race": "African-American", "sex": "Female"}, {"race": "Caucasian", "sex": "Male"}),
    "race_among_men": ({"race": "African-American", "sex": "Male"}, {"race": "Caucasian", "sex": "Male"}),
    "race_among_women": ({"race": "African-American", "sex": "Female"}, {"race": "Caucasian", "sex": "Female"}),
}
SUBGROUP_ATTRIBUTES = ["race", "sex", "age", "juv_fel_count", "juv_misd_count", "juv_other_count", "priors_count", "c_charge_degree"]
ALIKE = ["sex", "age", "priors_count", "c_charge_degree"]


def _report_sql(counts: str) -> str:
    """(key, metric, value) of the eight metrics from one row of counts per key and side."""
    return f"""
rates AS (SELECT key, side, n, (tp + fn)::DOUBLE / NULLIF(n, 0) AS base, (tp + fp)::DOUBLE / NULLIF(n, 0) AS sel,
                 tp::DOUBLE / NULLIF(tp + fn, 0) AS tpr, fp::DOUBLE / NULLIF(fp + tn, 0) AS fpr, fn::DOUBLE / NULLIF(tp + fn, 0) AS fnr
          FROM {counts}),
both_sides AS (SELECT key, u.n AS n_u, p.n AS n_p, u.base / NULLIF(p.base, 0) AS di, u.base - p.base AS spd, u.tpr - p.tpr AS eod,
                      ((u.fpr - p.fpr) + (u.tpr - p.tpr)) / 2 AS aod, u.sel / NULLIF(p.sel, 0) AS dip,
                      (u.fpr - p.fpr) * 100 AS fpr_gap, (u.fnr - p.fnr) * 100 AS fnr_gap
               FROM (SELECT * FROM rates WHERE side = 'u') u JOIN (SELECT * FROM rates WHERE side = 'p') p USING (key)),
report AS (SELECT key, n_u, n_p, unnest(['disparate_impact_labels', 'statistical_parity_difference', 'mean_difference',
                                         'equal_opportunity_difference', 'average_odds_difference', 'disparate_impact_predictions',
                                         'fpr_gap_pp', 'fnr_gap_pp']) AS metric,
                  unnest([di, spd, spd, eod, aod, dip, fpr_gap, fnr_gap]) AS value FROM both_sides)"""


_COUNT_SQL = """count(*) FILTER (WHERE {on} AND y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE {on} AND y = 0 AND p = 1) AS fp,
  count(*) FILTER (WHERE {on} AND y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE {on} AND y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE {on}) AS n"""


def group_selector_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The between-group metrics for several pairs of selectors, such as women against men."""
    return cp.selector_report(audit_view(read_assessments(spark, base_dir), SPEC, keep=["sex"]), COMPARISONS)


GROUP_SELECTOR_AUDIT_SQL = with_ctes(COHORT_CTE) + ", counts AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS key, '{side}' AS side, " + _COUNT_SQL.format(on=" AND ".join(f"{c} = '{v}'" for c, v in selector.items())) + " FROM cohort"
    for name, pair in COMPARISONS.items() for side, selector in zip("up", pair)
) + ")," + _report_sql("counts") + "\nSELECT key AS comparison, metric, n_u, n_p, value FROM report"


def prediction_parity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How predictions treat the groups: parity, gaps in wrong predictions and inequality between people."""
    return mt.prediction_parity(read_assessments(spark, base_dir), SPEC)


PREDICTION_PARITY_REPORT_SQL = with_ctes(COHORT_CTE) + """,
k AS (SELECT race, count(*) AS n, avg(p) AS sel, avg((p <> y)::INT) AS err, avg(p - y + 1) AS benefit,
             avg(1 - y) FILTER (WHERE p = 1) AS fdr, avg(y) FILTER (WHERE p = 0) AS fom FROM cohort GROUP BY race),
m AS (SELECT avg(p - y + 1) AS mean FROM cohort),
d AS (SELECT max(CASE race WHEN 'African-American' THEN sel END) - max(CASE race WHEN 'Caucasian' THEN sel END) AS a,
             max(CASE race WHEN 'African-American' THEN err END) - max(CASE race WHEN 'Caucasian' THEN err END) AS b,
             max(CASE race WHEN 'African-American' THEN fdr END) - max(CASE race WHEN 'Caucasian' THEN fdr END) AS c,
             max(CASE race WHEN 'African-American' THEN fom END) - max(CASE race WHEN 'Caucasian' THEN fom END) AS d FROM k),
t AS (SELECT avg(CASE WHEN p - y + 1 = 0 THEN 0 ELSE (p - y + 1) / mean * ln((p - y + 1) / mean) END) AS e FROM cohort, m),
g AS (SELECT sum(n * CASE WHEN benefit = 0 THEN 0 ELSE benefit / mean * ln(benefit / mean) END) / sum(n) AS f FROM k, m)
SELECT unnest(['statistical_parity_difference_predictions', 'error_rate_difference', 'false_discovery_rate_difference',
               'false_omission_rate_difference', 'theil_index', 'between_group_theil_index']) AS metric,
       unnest([a, b, c, d.d, e, f]) AS value
FROM d, t, g"""


def worst_off_subgroups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten subgroups, by any combination of attributes, that are wrongly flagged high risk most often."""
    negatives = filter_cohort(read_assessments(spark, base_dir), SPEC).where(F.col(SPEC.label) == 0)
    attributes = {name: F.col(name) for name in SUBGROUP_ATTRIBUTES}
    attributes["age"] = F.floor(F.col("age") / 10).cast("int") * 10
    return worst_subgroups(negatives, attributes, high_risk(SPEC.score, SPEC.threshold) == 1)


def subgroup_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far risks read from the score are off in overlapping subgroups, before and after correction, on a fifth of
    the people held out."""
    rows = filter_cohort(read_assessments(spark, base_dir), SPEC).withColumn("y", outcome_expr(SPEC))
    attributes = {name: F.col(name) for name in ("race", "sex", "c_charge_degree")}
    attributes["age"] = F.floor(F.col("age") / 10).cast("int") * 10
    held_out = F.pmod(F.xxhash64("person_id"), F.lit(5)) == 0
    return calibration_gaps(calibrated_cells(rows, attributes, SPEC.score, "y", held_out), list(attributes))


def like_for_like_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often one race is flagged, overall and among people alike in sex, age, record and charge."""
    return cp.like_for_like_gap(audit_view(read_assessments(spark, base_dir), SPEC, keep=ALIKE), ALIKE, SPEC)


LIKE_FOR_LIKE_GAP_SQL = with_ctes(COHORT_CTE) + """,
raw AS (SELECT y, count(*) FILTER (WHERE race = 'African-American') AS n_u,
               (avg(p) FILTER (WHERE race = 'African-American') - avg(p) FILTER (WHERE race = 'Caucasian')) * 100 AS raw_gap_pp
        FROM cohort GROUP BY y),
sets AS (SELECT y, count(*) FILTER (WHERE race = 'African-American') AS k,
                avg(p) FILTER (WHERE race = 'African-American') - avg(p) FILTER (WHERE race = 'Caucasian') AS gap
         FROM cohort WHERE sex IS NOT NULL AND age IS NOT NULL AND priors_count IS NOT NULL AND c_charge_degree IS NOT NULL
         GROUP BY y, sex, age, priors_count, c_charge_degree),
adjusted AS (SELECT y, sum(k)::BIGINT AS matched_u, sum(k * gap) / sum(k) * 100 AS adjusted_gap_pp FROM sets WHERE gap IS NOT NULL GROUP BY y)
SELECT v.y AS two_year_recid, coalesce(n_u, 0) AS n_u, coalesce(matched_u, 0) AS matched_u, raw_gap_pp, adjusted_gap_pp
FROM (VALUES (0), (1)) v(y) LEFT JOIN raw USING (y) LEFT JOIN adjusted USING (y)"""


def recovered_race_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit with exact race values beside the one with misspelt and missing values recovered."""
    return cp.recovered_race_report(read_assessments(spark, base_dir), SPEC)


RECOVERED_RACE_AUDIT_SQL = """
WITH plain AS (SELECT *, two_year_recid AS y, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p,
                      replace(lower(trim(race, ' ' || chr(9) || chr(10) || chr(13))), '-', ' ') AS said FROM assessments),
known AS (SELECT *, CASE said WHEN 'african american' THEN 'African-American' WHEN 'caucasian' THEN 'Caucasian' WHEN 'hispanic' THEN 'Hispanic'
                    WHEN 'other' THEN 'Other' WHEN 'asian' THEN 'Asian' WHEN 'native american' THEN 'Native American' END AS meant FROM plain),
people AS (SELECT person_id, min(meant) AS own FROM known WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT meant) = 1),
rows_ AS (SELECT k.*, coalesce(meant, own) AS grp FROM known k LEFT JOIN people USING (person_id) WHERE y IN (0, 1)),
counts AS (""" + " UNION ALL ".join(
    f"SELECT '{key}' AS key, '{side}' AS side, " + _COUNT_SQL.format(on=f"{column} = '{race}'") + " FROM rows_"
    for key, column in (("exact", "race"), ("recovered", "grp")) for side, race in (("u", "African-American"), ("p", "Caucasian"))
) + ")," + _report_sql("counts") + """,
long_ AS (SELECT key, metric, value FROM report UNION ALL SELECT key, 'rows_' || side, n::DOUBLE FROM counts)
SELECT metric, max(value) FILTER (WHERE key = 'exact') AS exact_value, max(value) FILTER (WHERE key = 'recovered') AS recovered_value
FROM long_ GROUP BY metric"""


def outcome_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of observed outcomes agree about the same screening, per race."""
    return cp.source_agreement(read_assessments(spark, base_dir), read_table(spark, base_dir, "outcome_updates"), SPEC)


OUTCOME_SOURCE_AGREEMENT_SQL = """
WITH told AS (SELECT assessment_id, source, two_year_recid AS y FROM outcome_updates WHERE source IS NOT NULL AND two_year_recid IN (0, 1)
              QUALIFY row_number() OVER (PARTITION BY assessment_id, source ORDER BY observed_at DESC, update_id DESC) = 1),
cur AS (SELECT assessment_id, race FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY extracted_at DESC) = 1),
pairs AS (SELECT race, a.source AS source_a, b.source AS source_b, count(*) AS n, avg(a.y) AS pa, avg(b.y) AS pb, avg((a.y = b.y)::INT) AS o
          FROM told a JOIN told b ON a.assessment_id = b.assessment_id AND a.source < b.source JOIN cur ON cur.assessment_id = a.assessment_id
          WHERE race IN ('African-American', 'Caucasian') GROUP BY ALL)
SELECT race, source_a, source_b, n AS screenings, pa * 100 AS a_recid_pct, pb * 100 AS b_recid_pct, o * 100 AS agree_pct,
       (o - (pa * pb + (1 - pa) * (1 - pb))) / NULLIF(1 - (pa * pb + (1 - pa) * (1 - pb)), 0) AS kappa
FROM pairs"""


def unknown_outcome_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of screenings with a known outcome beside one in which these stand for all of their kind."""
    return cp.unknown_outcome_report(current_screenings(spark, base_dir), SPEC)


UNKNOWN_OUTCOME_AUDIT_SQL = "WITH merged AS (" + UPSERT_OUTCOME_UPDATES_SQL + """),
r AS (SELECT race, two_year_recid IN (0, 1) AS known, two_year_recid AS y, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p,
             year(screened_at AT TIME ZONE 'UTC') AS year FROM merged WHERE race IN ('African-American', 'Caucasian')),
w AS (SELECT race, y, p, known, count(*) OVER k / nullif(count(*) FILTER (WHERE known) OVER k, 0) AS w
      FROM r WINDOW k AS (PARTITION BY race, p, year)),
counts AS (""" + " UNION ALL ".join(
    f"SELECT '{key}' AS key, '{side}' AS side, " + ", ".join(
        f"coalesce(sum({weight}) FILTER (WHERE race = '{race}' AND {cell}), 0) AS {name}"
        for name, cell in {"tn": "y = 0 AND p = 0", "fp": "y = 0 AND p = 1", "fn": "y = 1 AND p = 0", "tp": "y = 1 AND p = 1", "n": "true"}.items())
    + " FROM w WHERE known"
    for key, weight in (("known", "1"), ("all", "w")) for side, race in (("u", "African-American"), ("p", "Caucasian"))
) + ")," + _report_sql("counts") + """,
long_ AS (SELECT key, metric, value FROM report UNION ALL SELECT key, 'rows_' || side, n::DOUBLE FROM counts)
SELECT metric, max(value) FILTER (WHERE key = 'known') AS known_value, max(value) FILTER (WHERE key = 'all') AS all_value
FROM long_ GROUP BY metric"""


def neighbour_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each race group's high-risk flags beside those of the most similar people, whatever their race."""
    table = read_assessments(spark, base_dir).select("assessment_id", "extracted_at", SPEC.group, "sex", SPEC.score, *FEATURE_COLUMNS)
    rows = (dedupe_deliveries(table).where(in_groups(SPEC)).withColumn("male", encode_binary(F.col("sex"), "Male", "Female"))
            .withColumn("p", high_risk(SPEC.score, SPEC.threshold)).dropna(subset=["male", *FEATURE_COLUMNS]))
    return nb.neighbour_consistency(rows, SPEC.group, [*FEATURE_COLUMNS, "male"], ("age", "priors_count"),
                                    job_path(spark, "neighbours", base_dir), replace=True)

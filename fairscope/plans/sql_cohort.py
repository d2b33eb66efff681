"""Shared SQL fragments for the reference queries (DuckDB or Spark SQL dialect).

The reference queries restate, in plain SQL over the ``assessments`` table,
what each audit job returns; tests run them on DuckDB and compare.
"""

# Audit cohort: the two audited groups as stored, known outcome, threshold 5.
COHORT_CTE = """
cohort AS (
  SELECT *, two_year_recid AS y,
         CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
  FROM assessments
  WHERE race IN ('African-American', 'Caucasian') AND two_year_recid IN (0, 1)
)"""

# Cohort without the outcome filter (profile queries count unknown outcomes too).
WIDE_COHORT_CTE = """
wide AS (
  SELECT *, CASE WHEN decile_score >= 5 THEN 1 ELSE 0 END AS p
  FROM assessments
  WHERE race IN ('African-American', 'Caucasian')
)"""

# Confusion counts per race of the cohort.
COUNTS_CTE = """
counts AS (
  SELECT race,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tn,
         count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
         count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n,
         avg(decile_score) AS mean_score
  FROM cohort GROUP BY race
)"""

# Per-side rates as fractions: one row, columns <rate>_u and <rate>_p.
SIDES_CTE = """
u AS (SELECT * FROM counts WHERE race = 'African-American'),
pv AS (SELECT * FROM counts WHERE race = 'Caucasian'),
one AS (SELECT 1 AS k),
sides AS (
  SELECT
    (u.tp + u.fn)::DOUBLE / NULLIF(u.n, 0) AS base_u,
    (pv.tp + pv.fn)::DOUBLE / NULLIF(pv.n, 0) AS base_p,
    (u.tp + u.fp)::DOUBLE / NULLIF(u.n, 0) AS sel_u,
    (pv.tp + pv.fp)::DOUBLE / NULLIF(pv.n, 0) AS sel_p,
    u.tp::DOUBLE / NULLIF(u.tp + u.fn, 0) AS tpr_u,
    pv.tp::DOUBLE / NULLIF(pv.tp + pv.fn, 0) AS tpr_p,
    u.fp::DOUBLE / NULLIF(u.fp + u.tn, 0) AS fpr_u,
    pv.fp::DOUBLE / NULLIF(pv.fp + pv.tn, 0) AS fpr_p,
    u.fn::DOUBLE / NULLIF(u.tp + u.fn, 0) AS fnr_u,
    pv.fn::DOUBLE / NULLIF(pv.tp + pv.fn, 0) AS fnr_p
  FROM one LEFT JOIN u ON TRUE LEFT JOIN pv ON TRUE
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


METRICS_PREFIX = with_ctes(COHORT_CTE, COUNTS_CTE, SIDES_CTE)

"""The whole audit as runnable jobs that write every result table.

The screening table is scanned once: the cohort is collapsed to a weighted
summary (one row per distinct group, sex, outcome, score and feature-null
flag), written to the output folder, and every result table is computed
from that summary.  Each result gets its own folder under the run's root and
a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import confusion as cf
from fairscope.operators import distribution as ds
from fairscope.operators import metrics as mt
from fairscope.plans.sql_cohort import COHORT_CTE, with_ctes
from fairscope.session import job_path
from fairscope.sources.reports import read_written, write_and_reload, write_table, write_tables
from fairscope.sources.tables import read_assessments
from fairscope.spec import AuditSpec, COMPAS_SPEC


def summarize(assessments: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC, replace: bool = False) -> DataFrame:
    """Scan the screenings once into the weighted cohort summary, persisted under ``root``."""
    return write_and_reload(co.cohort_summary(assessments, spec), f"{root}/cohort_summary",
                            replace=replace)


def _outcome_view(summary: DataFrame, spec: AuditSpec) -> DataFrame:
    """Audit view of the summary with sex and the outcome under its own name."""
    return co.audit_view(summary, spec, keep=["sex"]).withColumn(spec.label, F.col("y"))


def audit_tables(summary: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> dict[str, DataFrame]:
    """Every result table of the audit, computed from the weighted cohort summary."""
    view = _outcome_view(summary, spec)
    cell = [spec.group, spec.label]
    hist = ds.score_histogram(view.withColumnRenamed("s", "score_value"), cell, "score_value")
    hist = hist.withColumnRenamed("score_value", "s")
    counts = cf.confusion_counts(view, [spec.group])
    sexes = view.where(F.col("sex").isin("Male", "Female"))
    return {
        "validate_dataset": co.validate_dataset(summary, spec),
        "dataset_shape": co.dataset_shape(summary, spec),
        "score_range": co.score_range(summary, spec),
        "overall_selection_rate": co.overall_selection_rate(summary, spec),
        "outcome_crosstab_race": cf.outcome_crosstab(view, spec.group),
        "outcome_crosstab_sex": cf.outcome_crosstab(sexes, "sex"),
        "actual_vs_predicted": cf.base_and_selection(view, spec.group),
        "confusion_matrix_pct": cf.confusion_matrix_pct(counts, spec.group),
        "score_quartiles": ds.quartiles(hist, cell),
        "score_density": ds.kde(hist, cell, gridsize=100, cut=2.0),
        "group_report": cf.group_report(view, spec.group),
        "fpr_gap": mt.fairness_metrics(summary, spec, ["fpr_u_pct", "fpr_p_pct", "fpr_gap_pp"]),
        "fnr_gap": mt.fairness_metrics(summary, spec, ["fnr_u_pct", "fnr_p_pct", "fnr_gap_pp"]),
        "error_rate_report": cf.error_rate_report(view, spec.group, spec.unprivileged, spec.privileged),
        "fairness_report": mt.as_report(mt.fairness_metrics(summary, spec, mt.REPORT_METRICS)),
    }


def run_full_audit(assessments: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC,
                   replace: bool = False) -> DataFrame:
    """Write every audit table under ``root`` and return the fairness report as written.

    With ``replace`` a rerun replaces the tables of an earlier run under the same root.
    """
    spark = assessments.sparkSession
    tables = audit_tables(summarize(assessments, root, spec, replace), spec)
    write_tables(tables, root, replace=replace)
    return read_written(spark, f"{root}/fairness_report", tables["fairness_report"].schema)


def full_audit_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole audit on the screening table, write every result table, return the fairness report."""
    return run_full_audit(read_assessments(spark, base_dir), job_path(spark, "full_audit", base_dir), replace=True)


def fairness_metrics_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the role columns (counts written), then the six library metrics as one row."""
    root = job_path(spark, "fairness_metrics_run", base_dir)
    summary = summarize(read_assessments(spark, base_dir), root, replace=True)
    write_table(co.validate_dataset(summary, COMPAS_SPEC).coalesce(1), f"{root}/validate_dataset", replace=True)
    return mt.fairness_metrics(summary, COMPAS_SPEC, mt.REPORT_METRICS[:6])


# Figure names and the labels of their categories.
OUTCOME_CATEGORY = {0: "No Reincidió", 1: "Reincidió"}


def figure_tables(summary: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> dict[str, DataFrame]:
    """Long (figure, grp, category, value) tables behind the four bar and heatmap figures."""
    view = _outcome_view(summary, spec)
    race = cf.outcome_crosstab(view, spec.group, "category")
    sex = cf.outcome_crosstab(view.where(F.col("sex").isin("Male", "Female")), "sex", "category")
    avp = cf.base_and_selection(view, spec.group)
    cm = cf.confusion_matrix_pct(cf.confusion_counts(view, [spec.group]), spec.group)

    def tagged(df, figure, grp, category, value):
        return df.select(F.lit(figure).alias("figure"), F.col(grp).alias("grp"),
                         category.alias("category"), F.col(value).cast("double").alias("value"))

    return {
        "outcome_by_race": tagged(race, "outcome_by_race", spec.group, F.col("category"), "pct"),
        "outcome_by_sex": tagged(sex, "outcome_by_sex", "sex", F.col("category"), "pct"),
        "actual_vs_predicted": (
            tagged(avp, "actual_vs_predicted", spec.group, F.lit("actual"), "base_rate_pct")
            .unionByName(tagged(avp, "actual_vs_predicted", spec.group, F.lit("predicted"), "selection_rate_pct"))),
        "confusion_pct": tagged(cm, "confusion_pct", spec.group,
                                F.format_string("actual=%d,predicted=%d", "actual", "predicted"), "pct"),
    }


def figure_tables_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data behind the audit's figures as one long table; each figure also gets its own folder."""
    root = job_path(spark, "figure_tables_run", base_dir)
    summary = summarize(read_assessments(spark, base_dir), root, replace=True)
    figures = figure_tables(summary)
    tables = audit_tables(summary)
    write_tables({**figures, "score_quartiles": tables["score_quartiles"],
                  "score_density": tables["score_density"]}, root, replace=True)
    out = None
    for name, table in figures.items():
        back = read_written(spark, f"{root}/{name}", table.schema)
        out = back if out is None else out.unionByName(back)
    return out


FIGURE_TABLES_RUN_SQL = with_ctes(COHORT_CTE) + """,
counts AS (
  SELECT race, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp,
         count(*) AS n
  FROM cohort GROUP BY race),
sx AS (
  SELECT sex, count(*) FILTER (WHERE y = 0) AS n0, count(*) FILTER (WHERE y = 1) AS n1, count(*) AS n
  FROM cohort WHERE sex IN ('Male', 'Female') GROUP BY sex)
SELECT 'outcome_by_race' AS figure, race AS grp, 'No Reincidió' AS category, (tn + fp)::DOUBLE / n * 100 AS value
FROM counts
UNION ALL SELECT 'outcome_by_race', race, 'Reincidió', (fn + tp)::DOUBLE / n * 100 FROM counts
UNION ALL SELECT 'outcome_by_sex', sex, 'No Reincidió', n0::DOUBLE / n * 100 FROM sx
UNION ALL SELECT 'outcome_by_sex', sex, 'Reincidió', n1::DOUBLE / n * 100 FROM sx
UNION ALL SELECT 'actual_vs_predicted', race, 'actual', (fn + tp)::DOUBLE / n * 100 FROM counts
UNION ALL SELECT 'actual_vs_predicted', race, 'predicted', (fp + tp)::DOUBLE / n * 100 FROM counts
UNION ALL SELECT 'confusion_pct', race, 'actual=0,predicted=0', tn::DOUBLE / NULLIF(tn + fp, 0) * 100 FROM counts
UNION ALL SELECT 'confusion_pct', race, 'actual=0,predicted=1', fp::DOUBLE / NULLIF(tn + fp, 0) * 100 FROM counts
UNION ALL SELECT 'confusion_pct', race, 'actual=1,predicted=0', fn::DOUBLE / NULLIF(fn + tp, 0) * 100 FROM counts
UNION ALL SELECT 'confusion_pct', race, 'actual=1,predicted=1', tp::DOUBLE / NULLIF(fn + tp, 0) * 100 FROM counts"""


def error_rate_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-group error rates, prediction rate, mean score and size with the FPR and FNR gaps; written."""
    root = job_path(spark, "error_rate_report_run", base_dir)
    summary = summarize(read_assessments(spark, base_dir), root, replace=True)
    view = _outcome_view(summary, COMPAS_SPEC)
    report = cf.error_rate_report(view, COMPAS_SPEC.group, COMPAS_SPEC.unprivileged, COMPAS_SPEC.privileged)
    return write_and_reload(report.coalesce(1), f"{root}/error_rate_report", replace=True)

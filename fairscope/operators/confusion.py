"""Per-group confusion counts and the rates derived from them.

Every per-group result is one ``groupBy(...).agg(...)`` over the audit view:
Spark aggregates partially inside each task and shuffles only a few rows per
task, so even a group holding most of the table never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.functions import CELLS, cell_count, pct, row_weight, weighted_count, weighted_mean
from fairscope.operators.cohort import OUTCOME_LABELS, audit_view
from fairscope.spec import AuditSpec, COMPAS_SPEC


def count_columns(w, y="y", p="p", s="s"):
    """Aggregates for the four cells, the row count and the mean score (rows weighted by ``w``)."""
    return [
        *[cell_count(a, b, y, p, w=w).alias(name) for name, (a, b) in CELLS.items()],
        weighted_count(w).alias("n"),
        weighted_mean(s, w).alias("mean_score"),
    ]


def confusion_counts(view: DataFrame, by) -> DataFrame:
    """tn, fp, fn, tp, n and mean_score per key of an audit view."""
    by = [by] if isinstance(by, str) else list(by)
    return view.groupBy(*by).agg(*count_columns(row_weight(view)))


def with_error_rates(counts: DataFrame) -> DataFrame:
    """Adds the group-report rates: FPR and FNR are 0 when their denominator is 0."""
    return counts.select(
        "*",
        F.coalesce(pct("fp", F.col("fp") + F.col("tn")), F.lit(0.0)).alias("fpr_pct"),
        F.coalesce(pct("fn", F.col("fn") + F.col("tp")), F.lit(0.0)).alias("fnr_pct"),
        pct(F.col("fp") + F.col("tp"), "n").alias("ppr_pct"),
    )


def group_report(view: DataFrame, by) -> DataFrame:
    """FPR, FNR, positive prediction rate, mean score and size per key."""
    by = [by] if isinstance(by, str) else list(by)
    return with_error_rates(confusion_counts(view, by)).select(
        *by, "fpr_pct", "fnr_pct", "ppr_pct", "mean_score", "n")


def base_and_selection(view: DataFrame, group: str) -> DataFrame:
    """Observed positive rate and predicted positive rate per group, in percent."""
    w = row_weight(view)
    return view.groupBy(group).agg(
        pct(weighted_count(w, F.col("y") == 1), weighted_count(w)).alias("base_rate_pct"),
        pct(weighted_count(w, F.col("p") == 1), weighted_count(w)).alias("selection_rate_pct"),
    )


def confusion_matrix_pct(counts: DataFrame, group: str) -> DataFrame:
    """Four (actual, predicted) rows per group; pct is of the group's actual-outcome row."""
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(name).alias("n"))
        for name, (a, b) in CELLS.items()
    ])
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("fn") + F.col("tp")
    return (counts.select(group, "tn", "fp", "fn", "tp", F.inline(cells))
            .select(group, "actual", "predicted", "n",
                    pct("n", F.when(F.col("actual") == 0, negatives).otherwise(positives)).alias("pct")))


def outcome_crosstab(view: DataFrame, key: str, label_col: str = "outcome_label") -> DataFrame:
    """Share of each outcome (both labels, absent cells 0) within each key value, in percent.

    Rows with a NULL key are left out.  Counts come from one aggregation; the
    two labels are laid out from its row, so no window over raw rows is needed.
    """
    w = row_weight(view)
    counts = (view.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(weighted_count(w, F.col("y") == 0).alias("n0"), weighted_count(w, F.col("y") == 1).alias("n1"),
                   weighted_count(w).alias("n")))
    labels = F.array(
        F.struct(F.lit(OUTCOME_LABELS[0]).alias(label_col), pct("n0", "n").alias("pct")),
        F.struct(F.lit(OUTCOME_LABELS[1]).alias(label_col), pct("n1", "n").alias("pct")),
    )
    return counts.select(key, F.inline(labels))


def error_rate_report(view: DataFrame, group: str, unprivileged: str, privileged: str) -> DataFrame:
    """Group report with the FPR and FNR gaps (U - P, in points) on every row.

    The gaps come from the per-group counts, so the input is aggregated once;
    a gap is NULL when either group lacks the rows its rate needs.
    """
    report = with_error_rates(confusion_counts(view, [group]))
    g = F.col(group)
    fpr = F.try_divide(F.col("fp").cast("double"), F.col("fp") + F.col("tn"))
    fnr = F.try_divide(F.col("fn").cast("double"), F.col("fn") + F.col("tp"))
    fpr_gap = report.select(
        (F.max(F.when(g == unprivileged, fpr)) - F.max(F.when(g == privileged, fpr))) * 100.0).scalar()
    fnr_gap = report.select(
        (F.max(F.when(g == unprivileged, fnr)) - F.max(F.when(g == privileged, fnr))) * 100.0).scalar()
    return report.select(group, "fpr_pct", "fnr_pct", "ppr_pct", "mean_score", "n",
                         fpr_gap.alias("fpr_gap_pp"), fnr_gap.alias("fnr_gap_pp"))


def group_report_for(df: DataFrame, spec: AuditSpec = COMPAS_SPEC, extra_keys=()) -> DataFrame:
    """Group report of a screening table by the audit group and ``extra_keys``."""
    view = audit_view(df, spec, keep=extra_keys)
    return group_report(view, [*extra_keys, spec.group])

"""How well the score ranks and how its threshold trades errors, per group.

All of these start from counts per (group, score value, outcome): one
aggregation with map-side combining, as small as the number of distinct
scores.  Cumulative sums and threshold grids then run on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairscope.functions import pct, ratio, row_weight, weighted_count


def score_outcome_counts(view: DataFrame, group: str, score: str = "s") -> DataFrame:
    """Per (group, score value incl. NULL): rows with y = 0 (neg) and y = 1 (pos)."""
    w = row_weight(view)
    return view.groupBy(group, score).agg(
        weighted_count(w, F.col("y") == 0).alias("neg"), weighted_count(w, F.col("y") == 1).alias("pos"))


def calibration(view: DataFrame, group: str, score: str = "s") -> DataFrame:
    """Observed positive rate at each stored score value, per group."""
    return (score_outcome_counts(view.where(F.col(score).isNotNull()), group, score)
            .select(group, score, (F.col("neg") + F.col("pos")).alias("n"),
                    pct("pos", F.col("neg") + F.col("pos")).alias("recid_pct")))


def roc_auc(view: DataFrame, group: str, score: str = "s") -> DataFrame:
    """Area under the ROC curve per group by the rank-sum identity.

    AUC = sum over score values of pos(v) x (neg below v + neg(v) / 2),
    divided by n_pos x n_neg; ties count half.  The running count of negatives
    is a window over the per-value counts of one group, never over raw rows.
    """
    counts = score_outcome_counts(view.where(F.col(score).isNotNull()), group, score)
    below = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return (ranked.groupBy(group)
            .agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                 F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"))
            .select(group, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
                    F.try_divide(F.col("wins"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc")))


def threshold_grid(view: DataFrame, group: str, thresholds, score: str = "s") -> DataFrame:
    """Confusion counts per (threshold, group) for ``p = score >= t``; NULL scores are never flagged."""
    counts = score_outcome_counts(view, group, score)
    t = F.col("threshold")
    flagged = F.col(score).isNotNull() & (F.col(score).cast("double") >= t.cast("double"))
    with_t = counts.select("*", F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("threshold"))
    return (with_t.groupBy("threshold", group)
            .agg(F.sum(F.when(~flagged, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
                 F.sum(F.when(flagged, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
                 F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
                 F.sum(F.when(flagged, F.col("pos")).otherwise(0)).cast("long").alias("tp"))
            .withColumn("threshold", t.cast("int")))


def with_threshold_rates(grid: DataFrame) -> DataFrame:
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return grid.select("*",
                       pct(F.col("fp") + F.col("tp"), n).alias("selection_pct"),
                       pct("fp", F.col("fp") + F.col("tn")).alias("fpr_pct"),
                       pct("fn", F.col("fn") + F.col("tp")).alias("fnr_pct"))


def equal_fpr_threshold(view: DataFrame, group: str, unprivileged: str, privileged: str,
                        audit_threshold: int = 5, candidates=range(1, 12)) -> DataFrame:
    """The unprivileged group's threshold whose FPR is closest to the privileged FPR at the audit threshold.

    Ties go to the larger threshold.  Returns the privileged row at the audit
    threshold and the unprivileged row at the chosen one; no rows when either
    group is absent or has no negatives.
    """
    grid = with_threshold_rates(threshold_grid(view, group, sorted(set(candidates) | {audit_threshold})))
    g = F.col(group)
    fpr = ratio("fp", F.col("fp") + F.col("tn"))
    audited = (g == privileged) & (F.col("threshold") == audit_threshold)
    candidate = (g == unprivileged) & F.col("threshold").isin(*list(candidates))
    # A row per group and threshold: windows over all of them are small, and the table is read once.
    everything = Window.partitionBy()
    rows = (grid.where(fpr.isNotNull() & (audited | candidate))
            .withColumn("target", F.max(F.when(audited, fpr)).over(everything))
            .withColumn("both", F.col("target").isNotNull() & F.max(candidate).over(everything)).where("both"))
    best = Window.partitionBy(group).orderBy(F.abs(fpr - F.col("target")), F.col("threshold").desc())
    return (rows.withColumn("rk", F.row_number().over(best)).where("rk = 1")
            .select(group, "threshold", "fpr_pct", "fnr_pct", "selection_pct"))

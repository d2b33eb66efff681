"""Between-group fairness metrics (unprivileged U versus privileged P).

All metrics come from one aggregation that counts, for each side, the four
confusion cells.  Differences are U - P and ratios U / P; a zero denominator
or an absent group gives NULL instead of NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairscope.functions import CELLS, cell_count, ratio, row_weight, weighted_count
from fairscope.operators.cohort import audit_view
from fairscope.spec import AuditSpec, COMPAS_SPEC

SIDES = ("u", "p")

# Metric names of the between-group report, in report order.
REPORT_METRICS = [
    "disparate_impact_labels",
    "statistical_parity_difference",
    "mean_difference",
    "equal_opportunity_difference",
    "average_odds_difference",
    "disparate_impact_predictions",
    "fpr_gap_pp",
    "fnr_gap_pp",
]


def side_counts(view: DataFrame, spec: AuditSpec = COMPAS_SPEC, by=()) -> DataFrame:
    """Per key of ``by`` (or one row): the four cells and size of each side."""
    g = F.col(spec.group)
    w = row_weight(view)
    sides = {"u": g == spec.unprivileged, "p": g == spec.privileged}
    aggs = []
    for side, cond in sides.items():
        aggs += [cell_count(a, b, where=cond, w=w).alias(f"{name}_{side}") for name, (a, b) in CELLS.items()]
        aggs.append(weighted_count(w, cond).alias(f"n_{side}"))
    by = list(by)
    return view.groupBy(*by).agg(*aggs) if by else view.agg(*aggs)


def _c(name: str, side: str) -> Column:
    return F.col(f"{name}_{side}")


def side_rates(side: str) -> dict[str, Column]:
    """Rates of one side as fractions (NULL on a zero denominator), such as base, sel, tpr, fpr and fnr."""
    positives = _c("tp", side) + _c("fn", side)
    negatives = _c("fp", side) + _c("tn", side)
    return {
        "base": ratio(positives, _c("n", side)),
        "sel": ratio(_c("tp", side) + _c("fp", side), _c("n", side)),
        "tpr": ratio(_c("tp", side), positives),
        "fpr": ratio(_c("fp", side), negatives),
        "fnr": ratio(_c("fn", side), positives),
        "ppv": ratio(_c("tp", side), _c("tp", side) + _c("fp", side)),
        "npv": ratio(_c("tn", side), _c("tn", side) + _c("fn", side)),
        "err": ratio(_c("fp", side) + _c("fn", side), _c("n", side)),
        "fdr": ratio(_c("fp", side), _c("tp", side) + _c("fp", side)),
        "for": ratio(_c("fn", side), _c("tn", side) + _c("fn", side)),
    }


def metric_columns() -> dict[str, Column]:
    """Every between-group metric as an expression over ``side_counts`` columns."""
    u, p = side_rates("u"), side_rates("p")
    spd = u["base"] - p["base"]
    return {
        "disparate_impact_labels": F.try_divide(u["base"], p["base"]),
        "statistical_parity_difference": spd,
        "mean_difference": spd,
        "equal_opportunity_difference": u["tpr"] - p["tpr"],
        "average_odds_difference": ((u["fpr"] - p["fpr"]) + (u["tpr"] - p["tpr"])) / F.lit(2.0),
        "disparate_impact_predictions": F.try_divide(u["sel"], p["sel"]),
        "statistical_parity_difference_predictions": u["sel"] - p["sel"],
        "error_rate_difference": u["err"] - p["err"],
        "false_discovery_rate_difference": u["fdr"] - p["fdr"],
        "false_omission_rate_difference": u["for"] - p["for"],
        "fpr_gap_pp": (u["fpr"] - p["fpr"]) * F.lit(100.0),
        "fnr_gap_pp": (u["fnr"] - p["fnr"]) * F.lit(100.0),
        "fpr_u_pct": u["fpr"] * F.lit(100.0),
        "fpr_p_pct": p["fpr"] * F.lit(100.0),
        "fnr_u_pct": u["fnr"] * F.lit(100.0),
        "fnr_p_pct": p["fnr"] * F.lit(100.0),
        "ppv_u_pct": u["ppv"] * F.lit(100.0),
        "ppv_p_pct": p["ppv"] * F.lit(100.0),
        "npv_u_pct": u["npv"] * F.lit(100.0),
        "npv_p_pct": p["npv"] * F.lit(100.0),
    }


def between_group_metrics(counts: DataFrame, names, by=()) -> DataFrame:
    """Select metrics by name from a ``side_counts`` result, keeping ``by`` keys."""
    cols = metric_columns()
    return counts.select(*by, *[cols[n].alias(n) for n in names])


def fairness_metrics(df: DataFrame, spec: AuditSpec = COMPAS_SPEC, names=None, by=()) -> DataFrame:
    """Metrics of a screening table, one row (or one per ``by`` key)."""
    view = audit_view(df, spec, keep=by)
    return between_group_metrics(side_counts(view, spec, by), names or REPORT_METRICS, by)


def as_report(metrics_row: DataFrame, names=REPORT_METRICS) -> DataFrame:
    """Turn a one-row metrics frame into ``(metric, value)`` rows in report order."""
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return metrics_row.select(F.inline(rows))


def fairness_report(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """The eight between-group metrics of the audit as metric-value rows."""
    return as_report(fairness_metrics(df, spec, REPORT_METRICS))


def fairness_bands(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """DI and SPD on outcomes with the audit's acceptance flags (NULL metric, NULL flag)."""
    m = fairness_metrics(df, spec, ["disparate_impact_labels", "statistical_parity_difference"])
    di, spd = F.col("di"), F.col("spd")
    return (m.select(F.col("disparate_impact_labels").alias("di"), F.col("statistical_parity_difference").alias("spd"))
            .select("di", "spd",
                    (di > 0.8).alias("di_above_0_8"),
                    ((di > 0.8) & (di < 1.25)).alias("di_two_sided"),
                    spd.between(-0.1, 0.1).alias("spd_within_0_1")))


def predictive_parity(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """PPV and NPV per audited group present, with the PPV gap (U - P) on both rows."""
    cols = metric_columns()
    both = side_counts(audit_view(df, spec), spec).select(
        "n_u", "n_p", *[cols[n].alias(n) for n in ["ppv_u_pct", "ppv_p_pct", "npv_u_pct", "npv_p_pct"]])
    rows = F.array(
        F.struct(F.lit(spec.unprivileged).alias(spec.group), F.col("n_u").alias("n"),
                 F.col("ppv_u_pct").alias("ppv_pct"), F.col("npv_u_pct").alias("npv_pct")),
        F.struct(F.lit(spec.privileged).alias(spec.group), F.col("n_p").alias("n"),
                 F.col("ppv_p_pct").alias("ppv_pct"), F.col("npv_p_pct").alias("npv_pct")),
    )
    gap = F.col("ppv_u_pct") - F.col("ppv_p_pct")
    return (both.select(gap.alias("ppv_gap_pp"), F.inline(rows))
            .where(F.col("n") > 0)
            .select(spec.group, "ppv_pct", "npv_pct", "ppv_gap_pp"))


PREDICTION_PARITY_METRICS = ["statistical_parity_difference_predictions", "error_rate_difference",
                             "false_discovery_rate_difference", "false_omission_rate_difference"]


def theil_index(sizes_and_benefits: list[tuple[Column, Column]]) -> Column:
    """Inequality of benefits over people: mean of ``(b / m) ln(b / m)`` with ``m`` the mean benefit.

    Each pair gives a number of people and the benefit of each.  Zero when all are equal, NULL without benefits.
    """
    people, benefits = F.lit(0.0), F.lit(0.0)
    for n, b in sizes_and_benefits:
        people, benefits = people + n, benefits + n * F.coalesce(b, F.lit(0.0))
    mean, total = F.try_divide(benefits, people), F.lit(0.0)
    for n, b in sizes_and_benefits:
        share = F.try_divide(b, mean)
        total = total + F.when((n == 0) | (b == 0), 0.0).otherwise(n * share * F.log(share))
    return F.when(mean > 0, total / people)


def prediction_parity(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """How predictions treat the groups, as metric-value rows, with the inequality of benefits between people.

    A person's benefit is 1 when the prediction is right, 2 when it wrongly says positive and 0 when it wrongly
    says negative.  The second index counts only what differs between the groups' means.
    """
    counts = side_counts(audit_view(df, spec), spec)
    both = lambda name: (_c(name, "u") + _c(name, "p")).cast("double")
    persons = [(both("tn") + both("tp"), F.lit(1.0)), (both("fp"), F.lit(2.0)), (both("fn"), F.lit(0.0))]
    groups = [(_c("n", s).cast("double"), ratio(_c("n", s) + _c("fp", s) - _c("fn", s), _c("n", s))) for s in SIDES]
    cols = metric_columns()
    indices = {"theil_index": theil_index(persons), "between_group_theil_index": theil_index(groups)}
    row = counts.select(*[cols[n].alias(n) for n in PREDICTION_PARITY_METRICS], *[c.alias(n) for n, c in indices.items()])
    return as_report(row, [*PREDICTION_PARITY_METRICS, *indices])

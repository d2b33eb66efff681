"""The audit over time: yearly agency scorecards, restated quarters, time to the next screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairscope.functions import CELLS, high_risk, ratio, utc_date
from fairscope.functions.expressions import MICROS_PER_DAY
from fairscope.operators.cohort import audit_view, in_groups, prediction_expr
from fairscope.operators.metrics import SIDES, side_counts
from fairscope.operators.segments import segment_metrics_from_counts
from fairscope.spec import AuditSpec, COMPAS_SPEC


def agency_scorecards(current: DataFrame, agencies: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per agency and UTC year: its metrics beside its state's gap and its own gap of the year before.

    Everything after the first aggregation works on one row per agency and year.
    """
    view = audit_view(current.where(F.col("screened_at").isNotNull()), spec, keep=["agency_id", "screened_at"])
    counts = (side_counts(view.withColumn("year", F.year(utc_date("screened_at"))), spec, ["agency_id", "year"])
              .join(agencies.select("agency_id", "agency_name", "state"), "agency_id", "left"))

    def fpr_gap(cell):
        fpr = {s: ratio(cell(f"fp_{s}"), cell(f"fp_{s}") + cell(f"tn_{s}")) for s in SIDES}
        return (fpr["u"] - fpr["p"]) * 100.0

    selected = {s: ratio(F.col(f"tp_{s}") + F.col(f"fp_{s}"), f"n_{s}") for s in SIDES}
    state_year = Window.partitionBy("state", "year")
    year_before = Window.partitionBy("agency_id").orderBy("year").rangeBetween(-1, -1)
    cards = counts.select(
        "agency_id", "year", "agency_name", "state", "n_u", "n_p",
        F.try_divide(selected["u"], selected["p"]).alias("di_predictions"), fpr_gap(F.col).alias("fpr_gap_pp"),
        F.when(F.col("state").isNotNull(), fpr_gap(lambda c: F.sum(c).over(state_year))).alias("state_fpr_gap_pp"))
    return cards.withColumn("previous_fpr_gap_pp", F.max("fpr_gap_pp").over(year_before))


def restated_quarters(assessments: DataFrame, updates: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """The audit as known at the end of each UTC quarter with a delivery.

    A screening changes its confusion cell only in quarters that bring news
    of it.  Those changes are counted per quarter and summed up over the
    quarters, so no row is copied into every later quarter.
    """
    quarter = lambda ts: F.trunc(utc_date(ts), "quarter").alias("quarter")
    deliveries = assessments.select("assessment_id", quarter("extracted_at"),
                                    F.struct("extracted_at", spec.group, spec.score, spec.label).alias("delivery"))
    outcomes = updates.where(F.col("two_year_recid").isNotNull()).select(
        "assessment_id", quarter("observed_at"), F.struct("observed_at", "update_id", "two_year_recid").alias("outcome"))
    # Dealt by screening once: the aggregation and the window both keep that partitioning.
    news = (deliveries.unionByName(outcomes, allowMissingColumns=True).repartition("assessment_id")
            .groupBy("assessment_id", "quarter").agg(F.max("delivery").alias("delivery"), F.max("outcome").alias("outcome")))
    so_far = Window.partitionBy("assessment_id").orderBy("quarter")
    known = news.select("assessment_id", "quarter", F.col("delivery").isNotNull().alias("delivered"),
                        F.max("delivery").over(so_far).alias("delivery"), F.max("outcome").over(so_far).alias("outcome"))
    group = F.col("delivery")[spec.group]
    y = F.coalesce(F.col("outcome.two_year_recid"), F.col("delivery")[spec.label])
    p = high_risk(F.col("delivery")[spec.score], spec.threshold)
    cells = {f"{cell}_{side}": (group == value) & (y == actual) & (p == predicted)
             for side, value in zip(SIDES, spec.groups, strict=True) for cell, (actual, predicted) in CELLS.items()}
    placed = known.withColumn("cell", F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in cells.items()]))
    moved = placed.withColumn("before", F.lag("cell").over(so_far))
    changes = moved.groupBy("quarter").agg(
        F.max("delivered").alias("delivered"),
        *[(F.count_if(F.col("cell") == c) - F.count_if(F.col("before") == c)).alias(c) for c in cells])
    until = Window.orderBy("quarter")  # one row per quarter
    totals = changes.select("quarter", "delivered", *[F.sum(c).over(until).alias(c) for c in cells]).where("delivered")
    for side in SIDES:
        totals = totals.withColumn(f"n_{side}", sum(F.col(f"{c}_{side}") for c in CELLS))
    return segment_metrics_from_counts(totals, ["quarter"]).drop("equal_opportunity_difference")


def rescreening_survival(current: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Kaplan-Meier share of screenings not yet followed by another, per group and predicted risk.

    ``current`` has one row per screening.  Only the next-screening lookup
    works on rows (a person has few); the estimate works on counts per day.
    """
    rows = current.where(F.col("person_id").isNotNull() & F.col("screened_at").isNotNull()).select(
        "person_id", spec.group, prediction_expr(spec).alias("predicted_high_risk"), F.unix_micros("screened_at").alias("at"))
    last = rows.agg(F.max("at")).scalar()
    later = Window.partitionBy("person_id").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    followed = rows.withColumn("next", F.min("at").over(later)).where(in_groups(spec))
    day = F.floor((F.coalesce("next", last) - F.col("at")) / F.lit(MICROS_PER_DAY)).cast("int")
    by = [spec.group, "predicted_high_risk"]
    days = followed.groupBy(*by, day.alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col("next").isNotNull()).alias("events"))
    at_risk = days.withColumn("at_risk", F.sum("ended").over(Window.partitionBy(*by).orderBy(F.desc("day"))))
    # The day on which everybody left has an event ends the curve at 0, whose logarithm doesn't exist.
    kept = F.when(F.col("events") < F.col("at_risk"), F.log1p(-ratio("events", "at_risk")))
    logs = F.coalesce(F.sum(kept).over(Window.partitionBy(*by).orderBy("day")), F.lit(0.0))
    return at_risk.where("events > 0").select(
        *by, "day", "at_risk", "events", F.when(F.col("events") == F.col("at_risk"), 0.0).otherwise(F.exp(logs)).alias("survival"))

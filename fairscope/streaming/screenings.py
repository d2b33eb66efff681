"""Streaming audits of screening deliveries.

* ``confusion_counts``: per-group confusion counts where a later delivery of a
  screening replaces its earlier one.  A streaming aggregation keeps each
  screening's few versions, with the time of the batch that brought them.  So
  every touched screening tells by itself which version it had before the
  batch: a replacement takes 1 from the old cell and adds 1 to the new one, and
  a batch costs the same however long the stream has run.
* ``fairness_monitor``: per-agency selection-rate disparate impact and FPR gap
  from a streaming aggregation, with alert records when an agency leaves the
  fairness band.
* ``monthly_error_rates``: per (month, group) error rates, rows delivered more
  than an allowance after the month's end counted apart as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.functions import CELLS, month_start, pct, ratio, utc_midnight_micros
from fairscope.operators.cohort import known_outcome, in_groups, outcome_expr, prediction_expr
from fairscope.operators.metrics import side_counts
from fairscope.spec import AuditSpec, COMPAS_SPEC
from fairscope.streaming.runner import (
    BATCH, ensure_table, last_batch, latest_by_key, read_batches, run_available, write_batch,
)

COUNTS_SCHEMA = T.StructType(
    [T.StructField("race", T.StringType())] + [T.StructField(c, T.LongType()) for c in [*CELLS, "n"]])


def cell_label(spec: AuditSpec = COMPAS_SPEC):
    """Name of the confusion cell of a row, NULL when the row is outside the audit cohort."""
    y, p = outcome_expr(spec), prediction_expr(spec)
    expr = None
    for name, (a, b) in CELLS.items():
        cond = in_groups(spec) & known_outcome(spec) & (y == a) & (p == b)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def cell_changes(touched: DataFrame) -> DataFrame:
    """``race``, ``cell``, ``delta``: what a batch changes, given the versions (``seen``) of each screening it touched.

    A version that arrived at ``now`` is new.  The latest delivery counts; of several with one delivery time, the
    greatest.
    """
    def latest(versions):
        return F.array_max(F.transform(versions, lambda v: F.struct(v["extracted_us"], v["race"], v["cell"])))

    old, new = latest(F.filter("seen", lambda v: v["arrived"] != F.col("now"))), latest(F.col("seen"))
    moved = touched.select(old.alias("old"), new.alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = lambda c, by: F.struct(F.col(c)["race"].alias("race"), F.col(c)["cell"].alias("cell"), F.lit(by).cast("long").alias("delta"))
    return (moved.select(F.explode(F.array(change("old", -1), change("new", 1))).alias("c")).select("c.*")
            .where(F.col("cell").isNotNull()).groupBy("race", "cell").agg(F.sum("delta").alias("delta")))


def confusion_counts(deliveries: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Run the latest-delivery confusion counts over a delivery stream; return the final counts.

    Running totals after every batch are written under ``root/counts``.
    """
    spark, counts_path = deliveries.sparkSession, f"{root}/counts"
    ensure_table(spark, counts_path, COUNTS_SCHEMA)
    # In a stream the current time is that of the batch, also when the batch is run again after a failure.
    version = F.struct(F.current_timestamp().alias("arrived"), F.unix_micros("extracted_at").alias("extracted_us"),
                       F.col(spec.group).alias("race"), cell_label(spec).alias("cell"))
    versions = (deliveries.select("assessment_id", version.alias("v")).groupBy("assessment_id")
                .agg(F.collect_set("v").alias("seen")).withColumn("now", F.current_timestamp()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = cell_changes(batch).groupBy("race").agg(
            *[F.coalesce(F.sum(F.when(F.col("cell") == c, F.col("delta"))), F.lit(0)).alias(c) for c in CELLS])
        before = read_batches(spark, counts_path, COUNTS_SCHEMA).where((F.col(BATCH) == batch_id - 1) & (F.col(BATCH) >= 0))
        totals = before.select("race", *CELLS).unionByName(changes).groupBy("race").agg(*[F.sum(c).alias(c) for c in CELLS])
        # Groups that emptied are written as zeros, so that every batch has the totals of all groups.
        write_batch(totals.withColumn("n", sum((F.col(c) for c in CELLS), F.lit(0))).select(*COUNTS_SCHEMA.names), counts_path, batch_id)

    run_available(versions.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    counts = read_batches(spark, counts_path, COUNTS_SCHEMA).where(F.col(BATCH) >= 0)
    return last_batch(counts).where(F.col("n") > 0)


MONITOR_SCHEMA = T.StructType([
    T.StructField("agency_id", T.IntegerType()), T.StructField("n_u", T.LongType()),
    T.StructField("n_p", T.LongType()), T.StructField("di_predictions", T.DoubleType()),
    T.StructField("fpr_gap_pp", T.DoubleType()), T.StructField("alert", T.BooleanType()),
])


def monitor_status(counts: DataFrame, low: float = 0.8, high: float = 1.25) -> DataFrame:
    """Per agency: sizes, selection-rate DI, FPR gap and the alert flag, from side counts."""
    sel_u = ratio(F.col("tp_u") + F.col("fp_u"), "n_u")
    sel_p = ratio(F.col("tp_p") + F.col("fp_p"), "n_p")
    fpr_u = ratio("fp_u", F.col("fp_u") + F.col("tn_u"))
    fpr_p = ratio("fp_p", F.col("fp_p") + F.col("tn_p"))
    di = F.try_divide(sel_u, sel_p)
    return counts.select(
        "agency_id", F.col("n_u").cast("long").alias("n_u"), F.col("n_p").cast("long").alias("n_p"),
        di.alias("di_predictions"), ((fpr_u - fpr_p) * 100.0).alias("fpr_gap_pp"),
    ).withColumn("alert", ~((F.col("di_predictions") > low) & (F.col("di_predictions") < high)))


def fairness_monitor(deliveries: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per-agency fairness status kept current over a delivery stream; alert records on entering alert."""
    spark = deliveries.sparkSession
    status_path, alerts_path = f"{root}/status", f"{root}/alerts"
    ensure_table(spark, status_path, MONITOR_SCHEMA)
    ensure_table(spark, alerts_path, MONITOR_SCHEMA)
    cohort = deliveries.where(in_groups(spec) & known_outcome(spec)).select(
        "agency_id", F.col(spec.group), outcome_expr(spec).alias("y"), prediction_expr(spec).alias("p"))
    counts = side_counts(cohort, spec, ["agency_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        status = monitor_status(batch)
        before = latest_by_key(read_batches(spark, status_path, MONITOR_SCHEMA)
                               .where(F.col(BATCH).between(0, batch_id - 1)), ["agency_id"])
        turned = (status.join(before.select("agency_id", F.col("alert").alias("was")), "agency_id", "left")
                  .where(F.col("alert") & ~F.coalesce(F.col("was"), F.lit(False)))
                  .select(*MONITOR_SCHEMA.names))
        write_batch(turned, alerts_path, batch_id)
        write_batch(status, status_path, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    return latest_by_key(read_batches(spark, status_path, MONITOR_SCHEMA).where(F.col(BATCH) >= 0), ["agency_id"])


MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("race", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in [*CELLS, "n", "late_rows"]],
    T.StructField("seen_until", T.TimestampType()),
])


FINAL_SCHEMA = T.StructType([T.StructField("month", T.DateType())])


def monthly_error_rates(deliveries: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC,
                        allowance_days: int = 90) -> DataFrame:
    """Per (screening month, group) error rates over a delivery stream, late rows counted apart.

    A row is late when it was delivered more than ``allowance_days`` after
    the end of its month.  The streaming aggregation keeps one state row per
    (month, group); a month is final once the stream has moved past its
    deadline, and is then recorded once under ``root/final_months``.
    """
    spark = deliveries.sparkSession
    updates_path = f"{root}/updates"
    final_path = f"{root}/final_months"
    ensure_table(spark, updates_path, MONTHLY_SCHEMA)
    ensure_table(spark, final_path, FINAL_SCHEMA)
    allowance = F.lit(allowance_days * 86_400_000_000)
    month = month_start("screened_at")
    deadline_us = utc_midnight_micros(F.add_months(month, 1)) + allowance
    rows = (deliveries.where(in_groups(spec) & known_outcome(spec) & F.col("screened_at").isNotNull())
            .select(month.alias("month"), F.col(spec.group).alias("race"), outcome_expr(spec).alias("y"),
                    prediction_expr(spec).alias("p"), (F.unix_micros("extracted_at") > deadline_us).alias("late"),
                    "extracted_at"))
    on_time = ~F.col("late")
    agg = rows.groupBy("month", "race").agg(
        *[F.count_if(on_time & (F.col("y") == a) & (F.col("p") == b)).alias(name) for name, (a, b) in CELLS.items()],
        F.count_if(on_time).alias("n"), F.count_if(F.col("late")).alias("late_rows"),
        F.max("extracted_at").alias("seen_until"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*MONTHLY_SCHEMA.names), updates_path, batch_id)
        upto = read_batches(spark, updates_path, MONTHLY_SCHEMA).where(F.col(BATCH).between(0, batch_id))
        now = upto.select(F.unix_micros(F.max("seen_until"))).scalar()
        earlier = read_batches(spark, final_path, FINAL_SCHEMA).where(F.col(BATCH).between(0, batch_id - 1))
        final = upto.where(now > utc_midnight_micros(F.add_months(F.col("month"), 1)) + allowance).select("month").distinct()
        write_batch(final.join(earlier.select("month"), "month", "left_anti"), final_path, batch_id)

    run_available(agg.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    current = latest_by_key(read_batches(spark, updates_path, MONTHLY_SCHEMA).where(F.col(BATCH) >= 0),
                            ["month", "race"])
    progress = current.select(F.unix_micros(F.max("seen_until"))).scalar()
    end = utc_midnight_micros(F.add_months(F.col("month"), 1)) + allowance
    return (current
            .select("month", "race", "n",
                    pct("fp", F.col("fp") + F.col("tn")).alias("fpr_pct"),
                    pct("fn", F.col("fn") + F.col("tp")).alias("fnr_pct"),
                    pct(F.col("fp") + F.col("tp"), "n").alias("selection_pct"),
                    "late_rows", (progress > end).alias("finalized")))

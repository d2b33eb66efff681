"""Alarms for agencies whose false positive gap stays beyond what the audit accepts.

Each batch adds a few counts per agency and month; rows may come in any order.  Alarms follow from the counts of
all batches by a cumulative-sum test: the excess of an agency grows by each month's gap beyond ``ALLOWED`` and
never falls below zero.  A replayed batch replaces its own counts, so a stop neither loses nor repeats an alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fairscope.functions import month_start
from fairscope.operators.cohort import audit_view
from fairscope.spec import AuditSpec, COMPAS_SPEC
from fairscope.streaming.runner import BATCH, ensure_table, read_batches, run_available, write_batch

ALLOWED = 0.1
ALARM_ABOVE = 0.5
#: Excess this close to a limit counts as equal to it.
CLOSE = 1e-9
COUNTS = ["neg_u", "fp_u", "neg_p", "fp_p"]
COUNTS_SCHEMA = T.StructType([T.StructField("agency_id", T.IntegerType()), T.StructField("month", T.DateType()),
                              *[T.StructField(c, T.LongType()) for c in COUNTS]])


def monthly_negatives(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per agency and UTC month of delivery: people without the outcome and those of them flagged, for both groups."""
    view = audit_view(df.withColumn("month", month_start("extracted_at")), spec, keep=["agency_id", "month"]).where("y = 0")
    sides = {"u": F.col(spec.group) == spec.unprivileged, "p": F.col(spec.group) == spec.privileged}
    return view.groupBy("agency_id", "month").agg(*[F.count_if(cond & more).alias(f"{name}_{side}") for side, cond in sides.items()
                                                    for name, more in (("neg", F.lit(True)), ("fp", F.col("p") == 1))])


def alarms(counts: DataFrame) -> DataFrame:
    """``agency_id``, ``month``, ``gap``, ``excess``, ``cleared_month`` of every alarm, from counts that add up.

    An agency alarms in the first month with an excess above ``ALARM_ABOVE``, and again only after it was back at zero.
    """
    totals = counts.groupBy("agency_id", "month").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("neg_u > 0 and neg_p > 0")
    agency = Window.partitionBy("agency_id").orderBy("month")
    until, later = agency.rowsBetween(Window.unboundedPreceding, 0), agency.rowsBetween(1, Window.unboundedFollowing)
    summed = (totals.withColumn("gap", F.col("fp_u") / F.col("neg_u") - F.col("fp_p") / F.col("neg_p"))
              .withColumn("summed", F.sum(F.col("gap") - ALLOWED).over(until)))
    # A sum that may not fall below zero is the plain sum's height above its lowest point so far.
    excess = F.col("summed") - F.least(F.lit(0.0), F.min("summed").over(until))
    judged = summed.withColumn("excess", excess).withColumn("excess", F.when(F.col("excess") > CLOSE, F.col("excess")).otherwise(0.0))
    calm = F.col("excess") == 0
    spells = (judged.withColumn("spell", F.count_if(calm).over(until)).withColumn("cleared_month", F.min(F.when(calm, F.col("month"))).over(later))
              .where(F.col("excess") > ALARM_ABOVE + CLOSE))
    first = F.row_number().over(Window.partitionBy("agency_id", "spell").orderBy("month"))
    return spells.withColumn("nth", first).where("nth = 1").select("agency_id", "month", "gap", "excess", "cleared_month")


def gap_alarms(screenings: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Run the stream of screenings through, keeping counts under ``root``, and return all alarms so far."""
    spark, path = screenings.sparkSession, f"{root}/monthly_negatives"
    ensure_table(spark, path, COUNTS_SCHEMA)
    run_available(screenings.writeStream.foreachBatch(lambda batch, batch_id: write_batch(monthly_negatives(batch, spec), path, batch_id)),
                  f"{root}/checkpoint")
    return alarms(read_batches(spark, path, COUNTS_SCHEMA).drop(BATCH))

"""Delivery quality and current-version tables for screenings.

Agencies deliver screenings more than once: exact repeats, and corrections
with a later ``extracted_at``.  Outcomes arrive later still, from several
sources, out of order.  These operators profile that dirt and build one
current row per screening.  Every step is an aggregation keyed by
``assessment_id`` (near-unique, so no hot key) or a join of two such
aggregations, which Spark plans on the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.functions import pct

MICROS_PER_DAY = 86_400_000_000.0


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, NULLs, empty-or-blank strings and NaNs, in one scan.

    Blank means only whitespace.  NaN is counted apart from NULL and only for
    floating-point columns.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(r"^\s*$")).alias(f"{f.name}__empty"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__empty"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nan"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{f.name}__nan"))
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("total_rows"),
                 F.col(f"{f.name}__null").alias("null_count"), F.col(f"{f.name}__empty").alias("empty_count"),
                 F.col(f"{f.name}__nan").alias("nan_count"))
        for f in df.schema.fields
    ])
    return df.agg(*aggs).select(F.inline(rows))


def duplicate_delivery_report(df: DataFrame) -> DataFrame:
    """Per agency: rows, screenings, exact repeat rows and screenings redelivered with corrections.

    Rows are first counted per (agency, screening, delivery time), which
    collapses repeats inside each task; the per-agency totals then come from
    one row per screening.
    """
    versions = (df.groupBy("agency_id", "assessment_id", "extracted_at")
                .agg(F.count(F.lit(1)).alias("copies")))
    per_screening = (versions.groupBy("agency_id", "assessment_id")
                     .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")))
    return (per_screening.groupBy("agency_id")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("screenings"),
                 (F.sum("rows") - F.sum("versions")).cast("long").alias("exact_repeat_rows"),
                 F.count_if(F.col("versions") > 1).alias("corrected_screenings")))


def late_delivery_report(df: DataFrame, late_after_days: float = 365.0) -> DataFrame:
    """Per agency: delay from screening to delivery, rows over ``late_after_days``, rows without a time."""
    delay = (F.unix_micros("extracted_at") - F.unix_micros("screened_at")) / F.lit(MICROS_PER_DAY)
    timed = F.col("screened_at").isNotNull()
    return (df.select("agency_id", timed.alias("timed"), delay.alias("delay_days"))
            .groupBy("agency_id")
            .agg(F.count_if(F.col("timed")).alias("rows"),
                 F.avg(F.when(F.col("timed"), F.col("delay_days"))).alias("mean_delay_days"),
                 F.max(F.when(F.col("timed"), F.col("delay_days"))).alias("max_delay_days"),
                 F.count_if(F.col("timed") & (F.col("delay_days") > late_after_days)).alias("late_rows"),
                 F.count_if(~F.col("timed")).alias("no_screen_time_rows"))
            .select("agency_id", "rows", "mean_delay_days", "max_delay_days", "late_rows",
                    pct("late_rows", "rows").alias("late_pct"), "no_screen_time_rows"))


def latest_per_key(df: DataFrame, key: str, order_cols) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_cols`` tuple, all columns unchanged.

    A ``row_number`` window per key: one shuffle by the (near-unique) key
    and a sort inside each partition; Spark keeps only the first row per key
    before the shuffle as well.  Rows tied on the ordering are identical
    copies in the screening tables, so the choice among them does not matter.
    """
    w = Window.partitionBy(key).orderBy(*[c.desc() for c in order_cols])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_deliveries(assessments: DataFrame) -> DataFrame:
    """The latest delivered version (largest ``extracted_at``) of each screening."""
    return latest_per_key(assessments, "assessment_id", [F.col("extracted_at")])


def latest_outcomes(updates: DataFrame) -> DataFrame:
    """Per screening, the non-null outcome observation with the largest (observed_at, update_id)."""
    known = updates.where(F.col("two_year_recid").isNotNull())
    latest = latest_per_key(known.select("assessment_id", "observed_at", "update_id", "two_year_recid"),
                            "assessment_id", [F.col("observed_at"), F.col("update_id")])
    return latest.select("assessment_id",
                         F.col("two_year_recid").alias("observed_recid"),
                         F.col("observed_at").alias("outcome_observed_at"),
                         F.col("update_id").alias("outcome_update_id"))


def merge_outcomes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each screening's outcome by its latest non-null observation, if any.

    Both sides are aggregated by ``assessment_id``, so the left join reuses
    their hash partitioning.  Updates for unknown screenings add no row.
    """
    merged = current.join(latest_outcomes(updates), "assessment_id", "left")
    cols = [F.coalesce(F.col("observed_recid"), F.col("two_year_recid")).alias("two_year_recid")
            if c == "two_year_recid" else F.col(c) for c in current.columns]
    return merged.select(*cols, "outcome_observed_at", "outcome_update_id")


def orphan_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Outcome observations naming a screening that was never delivered."""
    return updates.join(current.select("assessment_id"), "assessment_id", "left_anti")

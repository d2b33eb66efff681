"""Keep the current observed outcome of each screening as observations stream in.

Observations arrive out of order, some repeated, some contradicting each
other.  The current one is the non-null observation with the largest
(observed_at, update_id), so arrival order never changes the result.  A
streaming aggregation keyed by ``assessment_id`` holds, in the state store,
the current choice (``max`` over a struct led by the ordering), the set of
update ids seen and the range of observed values.  Every batch appends the
screenings it changed to a change log; the current table is the latest
change per screening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.streaming.runner import BATCH, ensure_table, latest_by_key, read_batches, run_available, write_batch

CURRENT_SCHEMA = T.StructType([
    T.StructField("assessment_id", T.LongType()), T.StructField("two_year_recid", T.IntegerType()),
    T.StructField("observed_us", T.LongType()), T.StructField("update_id", T.LongType()),
    T.StructField("observations", T.LongType()), T.StructField("conflicting", T.BooleanType()),
])


def current_outcome_columns(updates: DataFrame) -> DataFrame:
    """Aggregate observations per screening into its current outcome (batch or streaming input)."""
    recid = F.col("two_year_recid")
    best = F.max(F.when(recid.isNotNull(), F.struct(
        F.unix_micros("observed_at").alias("observed_us"), F.col("update_id"), recid.alias("recid"))))
    return (updates.groupBy("assessment_id")
            .agg(best.alias("best"), F.collect_set("update_id").alias("ids"),
                 F.min(recid).alias("low"), F.max(recid).alias("high"))
            .select("assessment_id", F.col("best.recid").alias("two_year_recid"),
                    F.col("best.observed_us").alias("observed_us"), F.col("best.update_id").alias("update_id"),
                    F.size("ids").cast("long").alias("observations"),
                    F.coalesce(F.col("low") != F.col("high"), F.lit(False)).alias("conflicting")))


def outcome_upsert(updates: DataFrame, root: str) -> DataFrame:
    """Run the current-outcome upsert over an observation stream; return the current table."""
    spark = updates.sparkSession
    changes_path = f"{root}/changes"
    ensure_table(spark, changes_path, CURRENT_SCHEMA)
    current = current_outcome_columns(updates)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes_path, batch_id)

    run_available(current.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    return current_outcomes(spark, root)


def current_outcomes(spark, root: str) -> DataFrame:
    """The current outcome per screening: its latest entry in the change log."""
    log = read_batches(spark, f"{root}/changes", CURRENT_SCHEMA).where(F.col(BATCH) >= 0)
    return latest_by_key(log, ["assessment_id"]).select(
        "assessment_id", "two_year_recid", F.timestamp_micros("observed_us").alias("observed_at"),
        "update_id", "observations", "conflicting")

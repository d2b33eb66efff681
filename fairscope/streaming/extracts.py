"""Ingest uploaded extract files as they arrive, each file exactly once.

Each micro-batch holds whole files.  Files already committed by an earlier
batch are dropped (an anti-join against the committed-file log), the rest are
classified with the batch ingest rules, and their parsed rows and quarantined
lines are written together in one partitioned write; only then is the batch's
file list committed.  A replayed batch rewrites its own partitions, so a stop
at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.sources import extracts as ex
from fairscope.streaming.runner import BATCH, ensure_table, read_batches, run_available, write_batch

FILES_SCHEMA = T.StructType([T.StructField("extract_id", T.LongType())])


def incremental_ingest(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Run the incremental ingest over a stream of extract lines; return (typed rows, quarantine)."""
    spark = lines.sparkSession
    files_path, lines_path = f"{root}/committed_files", f"{root}/lines"
    ensure_table(spark, files_path, FILES_SCHEMA)
    # Create the line table (no partitions yet) so it can be read before any batch lands.
    (spark.createDataFrame([], ex.STORED_SCHEMA).withColumn(BATCH, F.lit(-1).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, "status").parquet(lines_path))

    def sink(batch: DataFrame, batch_id: int) -> None:
        committed = (read_batches(spark, files_path, FILES_SCHEMA)
                     .where(F.col(BATCH).between(0, batch_id - 1)).select("extract_id"))
        fresh = batch.join(committed, "extract_id", "left_anti")
        classified = ex.classify_lines(fresh).withColumn(BATCH, F.lit(batch_id).cast("long"))
        ex.write_classified(classified, lines_path, extra_partitions=[BATCH])
        write_batch(fresh.select("extract_id").distinct(), files_path, batch_id)

    run_available(lines.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return stored_rows(spark, root)


def stored_rows(spark, root: str) -> tuple[DataFrame, DataFrame]:
    path = f"{root}/lines"
    parsed = ex.read_stored(spark, path, "parsed", extra_partitions=[BATCH])
    quarantined = ex.read_stored(spark, path, "quarantined", extra_partitions=[BATCH])
    return ex.typed_rows(parsed), ex.quarantine_rows(quarantined)

"""The audit after each uploaded score file, where an upload replaces its agency's earlier one.

Every file is parsed once and leaves one row of counts.  The audit after an upload adds up the counts of the
files then current: an upload changes the totals by its own counts less those of the file it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fairscope.functions import CELLS
from fairscope.operators.cohort import in_groups, known_outcome, outcome_expr, prediction_expr
from fairscope.operators.metrics import SIDES, between_group_metrics, side_counts
from fairscope.operators.running import PART_ROWS, in_parts, running_totals, split_points
from fairscope.sources import extracts as ex
from fairscope.spec import AuditSpec, COMPAS_SPEC
from fairscope.streaming.runner import BATCH, ensure_table, read_batches, run_available, write_batch

COUNTS = [f"{name}_{side}" for side in SIDES for name in [*CELLS, "n"]]
UPLOADS_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()), T.StructField("agency_id", T.IntegerType()), T.StructField("received_at", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in COUNTS]])


def upload_counts(lines: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """One row per uploaded file with its cohort's confusion counts; zeros for a file without usable lines."""
    # Rows outside the cohort lose their group rather than being filtered: a filter would parse each line once more
    # for every column that it names.
    counts_in = (F.col("status") == "parsed") & in_groups(spec) & known_outcome(spec)
    view = ex.classify_lines(lines).select("extract_id", F.when(counts_in, F.col(spec.group)).alias(spec.group),
                                           outcome_expr(spec).alias("y"), prediction_expr(spec).alias("p"))
    counts = side_counts(view, spec, ["extract_id"])
    files = lines.groupBy("extract_id").agg(F.min("agency_id").alias("agency_id"), F.min("received_at").alias("received_at"))
    return files.join(counts, "extract_id", "left").na.fill(0, COUNTS).select(*UPLOADS_SCHEMA.names)


def audits_after_uploads(uploads: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Per upload, by time of receipt and then id: files current after it, cohort sizes and between-group metrics."""
    earlier = Window.partitionBy("agency_id").orderBy("received_at", "extract_id")
    change = [(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in COUNTS]
    opens = F.lag("extract_id").over(earlier).isNull().cast("long").alias("files")
    changes = uploads.select("extract_id", "agency_id", "received_at", F.unix_micros("received_at").cast("double").alias("at"), opens, *change)
    parts = in_parts(changes, "at", split_points(uploads.select(F.unix_micros("received_at").cast("double").alias("at")), "at", part_rows))
    names = ["files", *COUNTS]
    totals = running_totals(parts, [], ["at", "extract_id"], names).select(
        "extract_id", "agency_id", "received_at", *[F.col(f"running_{c}").alias(c) for c in names])
    keys = ["extract_id", "agency_id", "received_at", "files", "n_u", "n_p"]
    return (between_group_metrics(totals, ["disparate_impact_predictions", "fpr_gap_pp", "fnr_gap_pp"], keys)
            .withColumnRenamed("disparate_impact_predictions", "di_predictions"))


def audit_uploads(lines: DataFrame, root: str, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Run the stream of uploaded lines through, each file once, and return the audit after every upload.

    A batch must hold all lines of its files; lines of a file that an earlier batch has counted are left out.
    """
    spark, path = lines.sparkSession, f"{root}/uploads"
    ensure_table(spark, path, UPLOADS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = read_batches(spark, path, UPLOADS_SCHEMA).where(F.col(BATCH).between(0, batch_id - 1)).select("extract_id")
        write_batch(upload_counts(batch.join(counted, "extract_id", "left_anti"), spec), path, batch_id)

    run_available(lines.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return audits_after_uploads(read_batches(spark, path, UPLOADS_SCHEMA).drop(BATCH))

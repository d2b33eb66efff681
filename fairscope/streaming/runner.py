"""Plumbing shared by the streaming jobs: sources, per-batch tables and runs.

Sinks are ``foreachBatch`` functions that write each micro-batch's result
into a folder partitioned by ``batch_id`` with dynamic partition overwrite.
If a batch is replayed after a failure, Spark hands it the same ``batch_id``
and the same data (state stores are versioned per batch), so the rewrite
replaces exactly that batch's partition: results are exactly-once without a
transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.session import job_path
from fairscope.sources.tables import SCHEMAS

BATCH = "batch_id"
MAX_FILES = 1000
FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modified_us", T.LongType()),
])


def file_stream(spark: SparkSession, folder: str, name_glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``name_glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, one_batch: bool = False) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``, one file or a folder of part files, read as a stream.

    A backlog is taken in batches of at most ``MAX_FILES`` files, or in ``one_batch`` for jobs that need rows
    of several files together.  The path is a pattern that only the table matches: Spark takes a plain path
    as the folder of its files, which a single file isn't.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if not one_batch:
        reader = reader.option("maxFilesPerTrigger", MAX_FILES)
    return reader.parquet(f"{base_dir}/{name}.parque[t]")


def stream_root(spark: SparkSession, job: str, base_dir: str, table: str) -> str:
    """Output and checkpoint folder of a streaming job over a table, distinct per source.

    New files continue the stream.  If a file seen before was rewritten or is gone, its rows are already
    part of the old result, so the job starts over in a new folder.
    """
    root = job_path(spark, f"streams/{job}", base_dir)
    files = (spark.read.format("binaryFile").load(f"{base_dir}/{table}.parquet")
             .select("path", "length", F.unix_micros("modificationTime").alias("modified_us")))
    ensure_table(spark, f"{root}/files", FILES_SCHEMA)
    seen = read_batches(spark, f"{root}/files", FILES_SCHEMA)
    run = seen.select(F.max(BATCH)).first()[0]
    known = seen.where(F.col(BATCH) == run)
    if run is None or known.join(files, FILES_SCHEMA.names, "left_anti").limit(1).count():
        run = 0 if run is None else run + 1
    write_batch(files, f"{root}/files", run)
    return f"{root}/{run}"


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of ``path`` with ``df``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the batch table if missing; existing partitions are left as they are."""
    empty = spark.createDataFrame([], schema)
    write_batch(empty, path, -1)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(with_batch(schema)).parquet(path)


def latest_by_key(df: DataFrame, keys) -> DataFrame:
    """The row of the highest ``batch_id`` per key (one aggregation, no sort of all rows)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != BATCH]
    return (df.groupBy(*keys).agg(F.max(F.struct(BATCH, *others)).alias("r"))
            .select(*keys, *[F.col("r")[c].alias(c) for c in others]))


def last_batch(df: DataFrame) -> DataFrame:
    """Rows of the highest ``batch_id`` present."""
    top = df.agg(F.max(BATCH).alias(BATCH))
    return df.join(top, BATCH).drop(BATCH)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

"""Declared schemas of the screening tables and a reader that applies them.

Reading with a declared schema (never inference) keeps the plan stable and
lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ASSESSMENTS_SCHEMA = T.StructType([
    T.StructField("assessment_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("agency_id", T.IntegerType()),
    T.StructField("screened_at", T.TimestampType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("race", T.StringType()),
    T.StructField("juv_fel_count", T.IntegerType()),
    T.StructField("juv_misd_count", T.IntegerType()),
    T.StructField("juv_other_count", T.IntegerType()),
    T.StructField("priors_count", T.IntegerType()),
    T.StructField("c_charge_degree", T.StringType()),
    T.StructField("c_charge_desc", T.StringType()),
    T.StructField("two_year_recid", T.IntegerType()),
    T.StructField("decile_score", T.IntegerType()),
    T.StructField("score_text", T.StringType()),
    T.StructField("raw_score", T.DoubleType()),
])

OUTCOME_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("assessment_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("two_year_recid", T.IntegerType()),
    T.StructField("is_violent_recid", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

SCORE_EXTRACTS_SCHEMA = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("agency_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

AGENCIES_SCHEMA = T.StructType([
    T.StructField("agency_id", T.IntegerType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("agency_kind", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("active_since", T.TimestampType()),
])

SCHEMAS = {
    "assessments": ASSESSMENTS_SCHEMA,
    "outcome_updates": OUTCOME_UPDATES_SCHEMA,
    "score_extracts": SCORE_EXTRACTS_SCHEMA,
    "agencies": AGENCIES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "assessments")

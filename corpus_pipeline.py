"""Prepare a text corpus for training: drop toxic documents, near duplicates and benchmark leaks, mask secrets, pack.

Each stage takes the documents its predecessor kept and returns them with the same columns; the last one
returns packed training sequences.  ``run`` writes every stage's result to the shared folder.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm import decontamination, packing, secrets, similarity, toxicity
from fairscope.llm.common import written

#: Bytes of a table that Spark hands a Python worker at a time.
BATCH_BYTES = 8_000_000


def in_small_batches(stage):
    """Limit what a stage's Python workers get at a time, unless the session has a limit of its own.

    By default it is 10,000 rows, however long their texts are, and both sides hold them more than once.
    The setting stays in the session, since Spark reads it when the result is used.
    """
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        name = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, BATCH_BYTES)
        return stage(spark, docs, base_dir)

    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, grades as clean."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").withColumnRenamed("toxic", "grade")
    return toxicity.grade_texts(docs, toxicity.train(docs, labels), keep=True)


@in_small_batches
def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; rows without id stay."""
    groups = written(similarity.similar_groups(docs).where("component_id != doc_id").select("doc_id").distinct(), "similar")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark passages; rows without id stay."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    masked = secrets.redact_secrets(docs, secrets.train(docs))
    return masked.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents in windows of 4096 tokens, with their tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "stage")
    return docs

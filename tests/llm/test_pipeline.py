"""The corpus pipeline, stage by stage, on small made-up documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, rude ones, near copies, a benchmark leak, a secret, a repeated row and empty ones."""
    rng = random.Random(2)
    words = ["".join(rng.choice("aeiourstnl") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    text = lambda n=80: [rng.choice(words) for _ in range(n)]
    clean = [text() for _ in range(120)]
    rude = [[w if i % 4 else rng.choice(["vilescum", "hatefool"]) for i, w in enumerate(text())] for _ in range(60)]
    question, copy = text(30), list(clean[3])
    copy[40] = "changed"
    # The key is made up.
    special = {1000: copy, 1001: text(20) + question + text(20), 1002: [*text(20), "api_key", "=", "q8Zr2Lk9Xw4", *text(20)], 1003: None, 1004: []}
    rows = {**dict(enumerate(clean)), **{500 + i: r for i, r in enumerate(rude)}, **special}
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, None if w is None else " ".join(w), None, "s", None if w is None else len(" ".join(w))) for i, w in rows.items()]
    docs = spark.createDataFrame([*table, table[5], (None, "no id here", None, None, 10)], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(100)] + [(500 + i, 0, 1) for i in range(50)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(question))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.where("doc_id is not null").select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    kept = cp.drop_toxic(spark, corpus[1], corpus[0])
    assert kept.columns == corpus[1].columns and not [i for i in ids(kept) if 500 <= i < 560] and len(ids(kept)) == 126


def test_one_of_similar_documents_stays(spark, corpus):
    kept = cp.drop_similar(spark, corpus[1], corpus[0])
    assert set(ids(corpus[1])) - set(ids(kept)) == {1000} and kept.where("doc_id is null").count() == 1


def test_documents_with_benchmark_passages_go(spark, corpus):
    assert set(ids(corpus[1])) - set(ids(cp.drop_leaks(spark, corpus[1], corpus[0]))) == {1001}


def test_secrets_are_masked_and_all_documents_stay(spark, corpus):
    masked = cp.mask_secrets(spark, corpus[1], corpus[0])
    row = masked.where("doc_id = 1002").first()
    assert ids(masked) == ids(corpus[1]) and "q8Zr2Lk9Xw4" not in row.text and row.n_chars == len(row.text)


def test_whole_run_and_empty_table(spark, corpus, tmp_path):
    pieces = cp.run(spark, corpus[0])
    assert set(ids(pieces)) == {*range(120), 1002, 1003, 1004}
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    corpus[1].limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert cp.run(spark, str(tmp_path)).count() == 0


def test_workers_get_long_texts_in_small_batches(spark, corpus):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    long = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    cp.pack(spark, long, corpus[0])
    found = [r.bytes for r in long.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 30_000_000 and max(found) < cp.BATCH_BYTES + 100_000

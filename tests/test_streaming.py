"""Streaming jobs equal their batch definitions, across several batches and restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import confusion as cf
from fairscope.operators import deliveries as dv
from fairscope.sources.tables import ASSESSMENTS_SCHEMA, OUTCOME_UPDATES_SCHEMA, read_table
from fairscope.streaming import outcomes as so
from fairscope.streaming import screenings as ss
from fairscope.streaming.runner import file_stream
from tests.compare import assert_same_rows


def split_into_files(base, name, folder, parts, order):
    """Write a table as ``parts`` Parquet files in ``order`` (made-up arrival sequence)."""
    table = pq.read_table(f"{base}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def batch_counts(spark, base):
    latest = dv.dedupe_deliveries(read_table(spark, base, "assessments"))
    return cf.confusion_counts(co.audit_view(latest), ["race"]).select("race", "tn", "fp", "fn", "tp", "n")


def test_latest_delivery_counts_over_batches_and_restart(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    src = str(tmp_path / "src")
    paths = split_into_files(base, "assessments", src, 6, ["extracted_at"])
    held = [p + ".held" for p in paths[3:]]
    for p, h in zip(paths[3:], held):
        os.rename(p, h)  # files not yet arrived
    root = str(tmp_path / "job")
    stream = file_stream(spark, src, "*.parquet", ASSESSMENTS_SCHEMA, max_files_per_trigger=1)
    ss.confusion_counts(stream, root).collect()
    for p, h in zip(paths[3:], held):
        os.rename(h, p)  # the rest arrives; the job resumes from its checkpoint
    stream = file_stream(spark, src, "*.parquet", ASSESSMENTS_SCHEMA, max_files_per_trigger=2)
    got = ss.confusion_counts(stream, root)
    assert_same_rows(got.toPandas(), batch_counts(spark, base).toPandas())
    # Rerunning with nothing new changes nothing.
    again = ss.confusion_counts(file_stream(spark, src, "*.parquet", ASSESSMENTS_SCHEMA), root)
    assert_same_rows(again.toPandas(), batch_counts(spark, base).toPandas())


def test_latest_delivery_counts_in_reverse_order(spark, data_root, tmp_path):
    """Corrections arriving before the deliveries they replace still leave the latest one."""
    base = f"{data_root}/odd"
    src = str(tmp_path / "src")
    split_into_files(base, "assessments", src, 4, ["extracted_at"])
    for i, name in enumerate(sorted(os.listdir(src), reverse=True)):
        os.utime(os.path.join(src, name), (1_000_000 + i, 1_000_000 + i))
    stream = file_stream(spark, src, "*.parquet", ASSESSMENTS_SCHEMA, max_files_per_trigger=1)
    got = ss.confusion_counts(stream, str(tmp_path / "job"))
    assert_same_rows(got.toPandas(), batch_counts(spark, base).toPandas())


def test_changes_come_from_the_versions_of_touched_screenings(spark):
    rows = [(1, [(5, 10, "a", "tn")]), (2, [(4, 10, "a", "tn"), (5, 20, "b", "fp")]), (3, [(4, 20, "a", "tp"), (5, 10, "a", "fn")]),
            (4, [(3, 10, "a", "tp"), (5, 20, None, None)]), (5, [(4, 10, "a", "fn"), (5, 10, "a", "fn")])]
    touched = spark.createDataFrame([(i, seen, 5) for i, seen in rows],
                                    "id int, seen array<struct<arrived: int, extracted_us: long, race: string, cell: string>>, now int")
    got = {(r.race, r.cell): r.delta for r in ss.cell_changes(touched).collect()}
    assert got == {("a", "tn"): 0, ("b", "fp"): 1, ("a", "tp"): -1}


def test_outcome_upsert_any_order(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    src = str(tmp_path / "src")
    split_into_files(base, "outcome_updates", src, 5, ["update_id"])
    stream = file_stream(spark, src, "*.parquet", OUTCOME_UPDATES_SCHEMA, max_files_per_trigger=1)
    got = so.outcome_upsert(stream, str(tmp_path / "job")).toPandas()
    updates = read_table(spark, base, "outcome_updates")
    expected = so.current_outcome_columns(updates).select(
        "assessment_id", "two_year_recid", F.timestamp_micros("observed_us").alias("observed_at"),
        "update_id", "observations", "conflicting").toPandas()
    assert_same_rows(got, expected)
    latest = dv.latest_outcomes(updates).toPandas().set_index("assessment_id")
    merged = got.set_index("assessment_id").dropna(subset=["update_id"])
    assert (merged["update_id"] == latest.loc[merged.index, "outcome_update_id"]).all()


def test_monthly_error_rates_match_batch(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    src = str(tmp_path / "src")
    split_into_files(base, "assessments", src, 3, ["extracted_at"])
    stream = file_stream(spark, src, "*.parquet", ASSESSMENTS_SCHEMA, max_files_per_trigger=1)
    got = ss.monthly_error_rates(stream, str(tmp_path / "job")).drop("finalized")
    from fairscope.plans.stream_jobs import STREAM_MONTHLY_ERROR_RATES_SQL
    from tests.conftest import duck
    assert_same_rows(got.toPandas(), duck(base).execute(STREAM_MONTHLY_ERROR_RATES_SQL).df())

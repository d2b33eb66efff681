"""Streams read tables of either layout, follow rewritten files and resume in a later run."""

import datetime as dt

import pytest

from fairscope.plans import stream_jobs
from fairscope.sources.tables import SCHEMAS
from fairscope.streaming import runner, screenings


def screening(i, race="Caucasian", delivered=1, outcome=1, score=9):
    day = dt.datetime(2014, 1, 5)
    values = {"assessment_id": i, "person_id": i, "agency_id": 1, "screened_at": day, "extracted_at": day + dt.timedelta(delivered),
              "race": race, "two_year_recid": outcome, "decile_score": score}
    return tuple(values.get(c) for c in SCHEMAS["assessments"].names)


def write(spark, rows, path, parts=1, mode="overwrite"):
    spark.createDataFrame(rows, SCHEMAS["assessments"]).repartition(parts).write.mode(mode).parquet(path)


@pytest.mark.parametrize("job", ["stream_confusion_counts", "stream_fairness_monitor", "stream_monthly_error_rates"])
def test_folder_of_part_files(spark, tmp_path, job):
    write(spark, [screening(i) for i in range(9)], f"{tmp_path}/assessments.parquet", 3)
    rows = getattr(stream_jobs, job)(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and (rows[0].asDict().get("n") or rows[0].asDict().get("n_p")) == 9


def test_new_files_continue_and_rewritten_ones_start_over(spark, tmp_path):
    path = f"{tmp_path}/assessments.parquet"
    count = lambda: {r.race: r.tp for r in stream_jobs.stream_confusion_counts(spark, str(tmp_path)).collect()}
    write(spark, [screening(1), screening(2)], path)
    assert count() == {"Caucasian": 2}
    write(spark, [screening(3)], path, mode="append")
    assert count() == {"Caucasian": 3}
    write(spark, [screening(4)], path)
    assert count() == {"Caucasian": 1}


def test_last_cohort_row_leaves(spark, tmp_path):
    path = f"{tmp_path}/assessments.parquet"
    write(spark, [screening(1)], path)
    assert stream_jobs.stream_confusion_counts(spark, str(tmp_path)).count() == 1
    write(spark, [screening(1, "Other", delivered=9)], path, mode="append")
    assert stream_jobs.stream_confusion_counts(spark, str(tmp_path)).count() == 0


def test_month_is_recorded_once_final(spark, tmp_path):
    path, root = f"{tmp_path}/in", f"{tmp_path}/out"
    final = lambda: [r.month for r in spark.read.schema(screenings.FINAL_SCHEMA).parquet(f"{root}/final_months").collect()]
    run = lambda: screenings.monthly_error_rates(spark.readStream.schema(SCHEMAS["assessments"]).parquet(path), root).collect()
    write(spark, [screening(1)], path)
    run()
    assert final() == []
    write(spark, [screening(2, delivered=200)], path, mode="append")
    run()
    assert final() == [dt.date(2014, 1, 1)]
    write(spark, [screening(3, delivered=300)], path, mode="append")
    run()
    assert final() == [dt.date(2014, 1, 1)]


def test_extract_over_more_part_files_than_a_batch_takes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FILES", 2)
    day = dt.datetime(2014, 1, 5)
    for no, line in enumerate(["id,race,decile_score", "1,Other,3", "2,Other,4", "3,Other,5", "4,Other,6"], 1):
        row = (5, "a.csv", 1, no, line, day)
        spark.createDataFrame([row], SCHEMAS["score_extracts"]).write.mode("append").parquet(f"{tmp_path}/score_extracts.parquet")
    rows = stream_jobs.incremental_extract_ingest(spark, str(tmp_path)).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 4]

"""Reading score CSV exports and writing result tables."""

import pytest
from pyspark.sql import functions as F

from fairscope.operators import cohort as co
from fairscope.operators import metrics as mt
from fairscope.plans.delivery_jobs import round_trip
from fairscope.sources.tables import read_assessments


def test_round_trip_keeps_values(spark, sf001, tmp_path):
    report = mt.fairness_report(read_assessments(spark, sf001))
    back = round_trip(report, str(tmp_path / "rt")).collect()
    expected = {r.metric: r.value for r in report.collect()}
    assert len(back) == 3 * len(expected)
    for r in back:
        assert r.value == pytest.approx(expected[r.metric])


def test_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("b", 1.5)], "metric string, value double")
    back = {(r.format, r.metric): r.value for r in round_trip(df, str(tmp_path / "rt")).collect()}
    assert all(back[(f, "a")] is None for f in ("parquet", "csv", "json"))
    assert all(back[(f, "b")] == 1.5 for f in ("parquet", "csv", "json"))


def test_slice_group_selectors(spark):
    df = spark.createDataFrame([("x", 1), ("y", 0), ("x", 0)], "race string, sex_binary int")
    assert co.slice_group(df, {"race": "x", "sex_binary": 1}).count() == 1
    assert co.slice_group(df, [{"race": "y"}, {"sex_binary": 1}]).count() == 2
    enc = df.select(co.encode_binary(F.col("race"), "x", "y").alias("e")).collect()
    assert [r.e for r in enc] == [1, 0, 1]


def test_command_line_lists_jobs(capsys):
    from fairscope.__main__ import main
    assert main(["list"]) == 0
    assert "fairness_report" in capsys.readouterr().out


def test_outputs_of_different_inputs_stay_apart(spark, data_root, odd_dir):
    from fairscope.plans import delivery_jobs
    small = delivery_jobs.dedupe_assessment_deliveries(spark, f"{data_root}/sf0.001")
    other = delivery_jobs.dedupe_assessment_deliveries(spark, odd_dir)
    ids_small = {r.assessment_id for r in read_assessments(spark, f"{data_root}/sf0.001").collect()}
    assert {r.assessment_id for r in small.collect()} == ids_small
    assert other.count() == read_assessments(spark, odd_dir).select("assessment_id").distinct().count()


def test_command_line_writes_only_when_asked_to_replace(spark, data_root, tmp_path):
    from fairscope.__main__ import main
    out = str(tmp_path / "report")
    base = f"{data_root}/sf0.001"
    assert main(["run", "group_report", base, "--out", out, "--format", "csv"]) == 0
    first = spark.read.option("header", True).csv(out).count()
    with pytest.raises(Exception):
        main(["run", "group_report", base, "--out", out, "--format", "csv"])
    assert main(["run", "group_report", base, "--out", out, "--format", "csv", "--replace"]) == 0
    assert spark.read.option("header", True).csv(out).count() == first == 2

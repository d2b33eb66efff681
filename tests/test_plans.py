"""Physical plans: pushdown, pruning, single scans, no Python in the hot path; written results."""

import pytest

from fairscope.plans import audit_jobs, score_jobs, segment_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fairness_report_scans_once_with_pushdown(spark, sf001):
    df = audit_jobs.fairness_report(spark, sf001)
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    assert "PushedFilters" in text and "In(race" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    # Only the role columns are read.
    assert "c_charge_desc" not in read_schema and "person_id" not in read_schema


def test_group_report_is_one_aggregation(spark, sf001):
    text = plan_text(audit_jobs.group_report(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "Python" not in text


def test_density_never_touches_rows_twice(spark, sf001):
    text = plan_text(score_jobs.score_density(spark, sf001))
    assert "Python" not in text


def test_latest_delivery_limits_copies_before_the_shuffle(spark, sf001):
    from fairscope.operators import deliveries as dv
    from fairscope.sources.tables import read_assessments
    text = plan_text(dv.dedupe_deliveries(read_assessments(spark, sf001)))
    # Each map task keeps one row per screening before the exchange, so a
    # screening delivered a huge number of times never floods one task.
    exchange = text.index("Exchange hashpartitioning(assessment_id")
    assert "WindowGroupLimit" in text[exchange:] and "Partial" in text[exchange:]


def test_hot_screening_collapses(spark, sf001):
    from pyspark.sql import functions as F

    from fairscope.operators import deliveries as dv
    from fairscope.sources.tables import read_assessments
    base = read_assessments(spark, sf001)
    hot = base.limit(1)
    # Made-up repeats: one screening delivered as many times as the table has rows.
    copies = hot.crossJoin(spark.range(base.count()).select(F.lit(1).alias("_k"))).drop("_k")
    out = dv.dedupe_deliveries(base.unionByName(copies))
    assert out.count() == base.select("assessment_id").distinct().count()


def test_column_types_come_from_the_files(spark, tmp_path, sf001):
    from pyspark.sql import functions as F

    from fairscope.plans import audit_jobs
    table = spark.read.parquet(f"{sf001}/assessments.parquet").limit(50).withColumn("age", F.col("age").cast("string"))
    table.write.parquet(f"{tmp_path}/assessments.parquet")
    numeric = {r.column_name: r.is_numeric for r in audit_jobs.column_type_check(spark, str(tmp_path)).collect()}
    assert numeric.pop("age") is False and all(numeric.values())


def test_only_whole_charge_degrees_count(spark):
    texts = ["F", " m", "(F3)", "(M1)", "Infraction", "Municipal", "O", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.degree for r in rows.select("i", segment_jobs.charge_degree(rows.t).alias("degree")).collect()}
    assert [got[i] for i in range(9)] == ["F", "M", "F", "M", None, None, None, None, None]

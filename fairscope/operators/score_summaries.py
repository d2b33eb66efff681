"""Monthly summaries of a score from which quantiles over any span of months are answered.

A summary is a KLL sketch: a few thousand values that stand for all of the month.  Sketches merge, so a year's
quantiles need twelve small rows per group and no screening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.functions import month_start
from fairscope.operators.cohort import in_groups
from fairscope.spec import AuditSpec, COMPAS_SPEC

#: Size parameter of the sketches; ranks are off by about 0.2 percent of the rows.
SKETCH_SIZE = 2000
#: Span name -> months before the month itself (None: all of them).
SPANS = {"month": 0, "year": 11, "all": None}
QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def monthly_summaries(df: DataFrame, score: str, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per audited group and UTC month of screening: rows with a score (``n``) and their sketch."""
    v = F.col(score).cast("double")
    return (df.where(in_groups(spec) & F.col("screened_at").isNotNull() & v.isNotNull() & ~F.isnan(v))
            .groupBy(spec.group, month_start("screened_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch")))


def span_quantiles(summaries: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """``n`` and quantiles per group, month and span that ends with the month, from summaries alone."""
    first = [F.struct(F.lit(name).alias("span"), (F.lit("0001-01-01").cast("date") if back is None else F.add_months("month", -back)).alias("first"))
             for name, back in SPANS.items()]
    spans = summaries.select(F.col(spec.group), F.col("month"), F.inline(F.array(*first)))
    parts = summaries.select(F.col(spec.group).alias("part_group"), F.col("month").alias("part_month"), F.col("n").alias("part_n"), "sketch")
    inside = (F.col(spec.group) == F.col("part_group")) & F.col("part_month").between(F.col("first"), F.col("month"))
    merged = (spans.join(parts, inside).groupBy(spec.group, "month", "span")
              .agg(F.sum("part_n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select(spec.group, "month", "span", "n",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])

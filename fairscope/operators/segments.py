"""Fairness metrics per segment: agency, calendar month, trailing year, grouping levels.

Segment metrics reuse ``side_counts`` with the segment as grouping key, so a
segment costs one partial-then-final aggregation; a hot segment (one agency
holding a tenth of the rows) is pre-aggregated inside each task before the
shuffle and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairscope.functions import CELLS, cell_count, month_start, pct, ratio
from fairscope.operators.confusion import confusion_counts, with_error_rates
from fairscope.operators.metrics import SIDES, between_group_metrics, side_counts
from fairscope.spec import AuditSpec, COMPAS_SPEC

SEGMENT_METRICS = ["di_labels", "di_predictions", "equal_opportunity_difference", "fpr_gap_pp", "fnr_gap_pp"]
_RENAMES = {"disparate_impact_labels": "di_labels", "disparate_impact_predictions": "di_predictions"}
SIDE_COUNT_COLUMNS = [f"{c}_{s}" for s in SIDES for c in [*CELLS, "n"]]


def segment_metrics_from_counts(counts: DataFrame, by) -> DataFrame:
    """n_u, n_p and the segment metrics from a ``side_counts`` frame keyed by ``by``."""
    names = ["disparate_impact_labels", "disparate_impact_predictions", "equal_opportunity_difference",
             "fpr_gap_pp", "fnr_gap_pp"]
    m = between_group_metrics(counts, names, by=[*by, "n_u", "n_p"])
    for old, new in _RENAMES.items():
        m = m.withColumnRenamed(old, new)
    return m.select(*by, F.col("n_u").cast("long").alias("n_u"), F.col("n_p").cast("long").alias("n_p"),
                    *SEGMENT_METRICS)


def segment_metrics(view: DataFrame, spec: AuditSpec, by) -> DataFrame:
    """Between-group metrics per key of ``by`` (keys with at least one cohort row)."""
    return segment_metrics_from_counts(side_counts(view, spec, by), by)


def with_month(view: DataFrame, ts: str = "screened_at") -> DataFrame:
    return view.where(F.col(ts).isNotNull()).withColumn("month", month_start(ts))


def rolling_metrics(monthly_counts: DataFrame, months: int = 12) -> DataFrame:
    """Metrics over each month and the ``months - 1`` before it, for every calendar month in range.

    ``monthly_counts`` has one row per month (side counts).  Months without
    rows are filled with zero counts so every month from the first to the last
    gets a row.  The window runs over one row per calendar month, whose number
    is bounded by the time span, not by the data volume.
    """
    # Each month brings the months without rows up to the next one along, with zero counts.
    following = F.add_months(F.lead("month").over(Window.orderBy("month")), -1)
    spans = monthly_counts.withColumn("until", F.coalesce(following, "month"))
    months_of = F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("nth", "each_month")
    filled = spans.select(*SIDE_COUNT_COLUMNS, months_of).select(
        F.col("each_month").alias("month"),
        *[F.when(F.col("nth") == 0, F.col(c)).otherwise(0).alias(c) for c in SIDE_COUNT_COLUMNS])
    index = F.year("month") * 12 + F.month("month")
    trailing = Window.orderBy("month_index").rangeBetween(-(months - 1), 0)
    summed = filled.withColumn("month_index", index).select(
        "month", *[F.sum(c).over(trailing).alias(c) for c in SIDE_COUNT_COLUMNS])
    return segment_metrics_from_counts(summed, ["month"])


def rollup_counts(view: DataFrame, levels: dict[str, list[str]], columns: list[str]) -> DataFrame:
    """Confusion counts at several grouping levels in one aggregation.

    ``levels`` maps a level name to the columns it groups by (the first
    level is the finest); columns not grouped at a level are NULL.
    ``grouping_id`` tells a rolled-up NULL from a stored NULL.
    """
    # Counts at the finest level first (partial aggregation on the rows), then
    # the grouping sets over that small table, so raw rows are never copied
    # once per level.
    fine = confusion_counts(view, columns).select(*columns, *CELLS.keys(), "n")
    sets = [[F.col(c) for c in cols] for cols in levels.values()]
    agg = fine.groupingSets(sets, *columns).agg(
        *[F.sum(c).cast("long").alias(c) for c in [*CELLS, "n"]], F.grouping_id().alias("gid"))
    level = None
    width = len(columns)
    for name, cols in levels.items():
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(columns) if c not in cols)
        level = (F.when(F.col("gid") == gid, F.lit(name)) if level is None
                 else level.when(F.col("gid") == gid, F.lit(name)))
    out = agg.select(level.alias("level"), *columns, *CELLS.keys(), "n")
    overall = [name for name, cols in levels.items() if not cols]
    if not overall:
        return out
    # An empty table has an overall row too: all zeros, added to the one there is.
    zero = view.sparkSession.range(1).select(
        F.lit(overall[0]).alias("level"), *[F.lit(None).cast(view.schema[c].dataType).alias(c) for c in columns],
        *[F.lit(0).cast("long").alias(c) for c in [*CELLS, "n"]])
    return out.unionByName(zero).groupBy("level", *columns).agg(*[F.sum(c).alias(c) for c in [*CELLS, "n"]])


def group_rates(view: DataFrame, group: str) -> DataFrame:
    """Per group: base, sel and fpr as fractions, plus the group report columns."""
    counts = with_error_rates(confusion_counts(view, [group]))
    return counts.select(
        "*",
        ratio(F.col("tp") + F.col("fn"), "n").alias("base"),
        ratio(F.col("tp") + F.col("fp"), "n").alias("sel"),
        ratio("fp", F.col("fp") + F.col("tn")).alias("fpr"),
    )


def all_pairs(rates: DataFrame, group: str) -> DataFrame:
    """Every ordered pair of distinct groups with selection ratio, outcome gap and FPR gap.

    The input has one row per group, so the pairing is over groups, not rows.
    """
    a = rates.select(F.col(group).alias("race_a"), F.col("base").alias("base_a"),
                     F.col("sel").alias("sel_a"), F.col("fpr").alias("fpr_a"))
    b = rates.select(F.col(group).alias("race_b"), F.col("base").alias("base_b"),
                     F.col("sel").alias("sel_b"), F.col("fpr").alias("fpr_b"))
    return (a.join(b, F.col("race_a") != F.col("race_b"))
            .select("race_a", "race_b",
                    F.try_divide(F.col("sel_a"), F.col("sel_b")).alias("di_predictions"),
                    (F.col("base_a") - F.col("base_b")).alias("spd_labels"),
                    (F.col("fpr_a") - F.col("fpr_b")).alias("fpr_diff")))


def multi_group_report(view: DataFrame, group: str, reference: str) -> DataFrame:
    """Group report for every group value with each group's selection ratio to ``reference``."""
    rates = group_rates(view, group)
    # One row per group, so a window over all of them is small.
    ref_sel = F.max(F.when(F.col(group) == reference, F.col("sel"))).over(Window.partitionBy())
    return rates.select(group, "fpr_pct", "fnr_pct", "ppr_pct", "mean_score", "n",
                        F.try_divide(F.col("sel"), ref_sel).alias("di_vs_caucasian"))


def first_per_key(df: DataFrame, key: str, order_cols, carry) -> DataFrame:
    """The row with the smallest ``order_cols`` tuple per non-null ``key``, keeping ``carry`` columns.

    A ``row_number`` window per key (one shuffle, a sort inside each
    partition); keys are people with a few screenings each, so no key is hot.
    """
    w = Window.partitionBy(key).orderBy(*[c.asc() for c in order_cols])
    return (df.where(F.col(key).isNotNull())
            .select(key, *carry, F.row_number().over(w).alias("_rank"))
            .where(F.col("_rank") == 1)
            .select(key, *carry))


def approx_distinct(view: DataFrame, group: str, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct count of ``column`` per group.

    The sketch has a fixed size per group, so a group holding most rows costs
    no more memory than a small one.
    """
    return view.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(column, rsd).cast("long").alias(alias))

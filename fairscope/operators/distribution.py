"""Score distributions per (group, outcome) cell: the data behind the score violins.

Exact statistics are computed from a score histogram — one row per distinct
score value and cell — which one aggregation with map-side combining builds.
The histogram is as small as the number of distinct scores (ten deciles), so
quantiles, whiskers and kernel densities over it are cheap however many rows
the table has.  A continuous score should be binned first (``binned_histogram``)
or summarised with ``approx_quantiles``, whose sketch has bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.functions import as_col, row_weight, weighted_count


def score_histogram(view: DataFrame, cell, score: str = "s", keep_null: bool = False) -> DataFrame:
    """Rows per (cell..., score value); NULL scores only when ``keep_null``."""
    cell = list(cell)
    src = view if keep_null else view.where(F.col(score).isNotNull())
    return src.groupBy(*cell, score).agg(weighted_count(row_weight(view)).alias("n"))


def quartiles(hist: DataFrame, cell, score: str = "s") -> DataFrame:
    """n, q1, median, q3 per cell from a histogram (linear interpolation at (n-1)q)."""
    cell = list(cell)
    q = F.percentile(F.col(score).cast("double"), [0.25, 0.5, 0.75], F.col("n"))
    return (hist.groupBy(*cell)
            .agg(F.sum("n").alias("n"), q.alias("q"))
            .select(*cell, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def box_summary(hist: DataFrame, cell, score: str = "s") -> DataFrame:
    """Quartiles, IQR, 1.5 x IQR whiskers (most extreme values inside) and outlier count."""
    cell = list(cell)
    qs = quartiles(hist, cell, score).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    s = F.col(score).cast("double")
    joined = hist.withColumnRenamed("n", "hist_n").join(qs, cell)
    return (joined.groupBy(*cell, "n", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(s >= lo, s)).alias("lower_whisker"),
                 F.max(F.when(s <= hi, s)).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when((s < lo) | (s > hi), F.col("hist_n"))), F.lit(0)).cast("long")
                 .alias("outliers")))


def kde(hist: DataFrame, cell, score: str = "s", gridsize: int = 100, cut: float = 2.0) -> DataFrame:
    """Gaussian kernel density per cell on an evenly spaced grid, from a score histogram.

    Bandwidth follows Scott's rule, ``h = stddev_samp * n^(-1/5)``; the grid
    runs from ``min - cut h`` to ``max + cut h``.  Cells with fewer than two
    scores or no spread give no rows.  Mean, spread and the kernel sums all
    run over the histogram (distinct values with counts ``n``), never over
    raw rows, so a cell holding most of the table costs no more than a small one.
    """
    cell = list(cell)
    v = F.col(score).cast("double")
    hist = hist.where(F.col(score).isNotNull()).select(*cell, v.alias("v"), F.col("n").alias("w"))
    first = (hist.groupBy(*cell)
             .agg(F.sum("w").alias("cnt"), (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean"),
                  F.min("v").alias("lo_s"), F.max("v").alias("hi_s")))
    spread = (hist.join(first, cell)
              .groupBy(*cell, "cnt", "lo_s", "hi_s")
              .agg(F.sum(F.col("w") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))).alias("m2")))
    stats = (spread.where(F.col("cnt") >= 2)
             .withColumn("sd", F.sqrt(F.col("m2") / (F.col("cnt") - 1)))
             .where(F.col("sd") > 0)
             .withColumn("h", F.col("sd") * F.pow(F.col("cnt").cast("double"), F.lit(-0.2)))
             .withColumn("lo", F.col("lo_s") - F.lit(cut) * F.col("h"))
             .withColumn("hi", F.col("hi_s") + F.lit(cut) * F.col("h")))
    grid = (stats.select(*cell, "cnt", "h", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(gridsize - 1))).alias("grid_index"))
            .withColumn("x", F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(gridsize - 1)))
    z = (F.col("x") - F.col("v")) / F.col("h")
    norm = F.col("cnt") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(hist, cell)
            .groupBy(*cell, "grid_index", "x", "h", "cnt")
            .agg(F.sum(F.col("w") * F.exp(-(z * z) / 2)).alias("mass"))
            .select(*cell, F.col("grid_index").cast("int").alias("grid_index"), F.col("x").alias("score"),
                    (F.col("mass") / norm).alias("density"), F.col("h").alias("bandwidth")))


def binned_histogram(view: DataFrame, cell, value, width: float) -> DataFrame:
    """Fixed-width histogram of a continuous value; NULL and NaN are left out."""
    cell = list(cell)
    v = as_col(value).cast("double")
    bin_index = F.floor(v / F.lit(float(width))).cast("long")
    return (view.where(v.isNotNull() & ~F.isnan(v))
            .groupBy(*cell, bin_index.alias("bin_index"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(*cell, "bin_index", (F.col("bin_index") * F.lit(float(width))).alias("bin_start"), "n"))


def approx_quantiles(view: DataFrame, cell, value, probs=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per cell with rank error at most n / accuracy.

    ``percentile_approx`` merges fixed-size sketches across tasks, so memory
    stays bounded even for a cell that holds a third of the table.
    """
    cell = list(cell)
    probs = probs or [round(0.1 * i, 1) for i in range(1, 10)]
    v = as_col(value).cast("double")
    agg = (view.where(v.isNotNull() & ~F.isnan(v))
           .groupBy(*cell)
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, probs, accuracy).alias("qs")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("qs").alias("value"))
    return agg.select(*cell, "n", F.inline(pairs)).select(*cell, "quantile", "n", "value")

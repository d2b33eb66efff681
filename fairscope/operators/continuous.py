"""Exact statistics of a continuous score per group: quantiles, density outline and ROC curve.

None of them holds a group's distinct values in one place, so a score with billions of values costs no more
memory than one with ten.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.functions import as_col, ratio
from fairscope.operators.running import PART_ROWS, in_parts, running_totals, split_points

#: Slices into which each pass of the quantile search cuts a range of values.
SLICES = 1024


def finite(df: DataFrame, cell, value) -> DataFrame:
    """The cell's columns and the value as ``v``, where it is finite."""
    v = as_col(value).cast("double")
    return df.select(*cell, v.alias("v")).where(v.isNotNull() & ~F.isnan("v") & (F.abs("v") < math.inf))


def score_at_ranks(rows: DataFrame, cell: list[str], wanted: dict[tuple, tuple]) -> dict[tuple, float]:
    """The ``v`` that stands at each rank of its cell.

    ``wanted`` maps (cell, rank from 0) to the cell's least and greatest value.  Every pass counts the rows in
    ``SLICES`` slices of each range and goes on with the slice that holds the rank, until that has one value
    only.  A pass reads the table once and shuffles a few counts; ranges and counts are as many as the ranks
    asked for, whatever the table's size.
    """
    spark, found = rows.sparkSession, {}
    open_ = {key: (*span, 0) for key, span in wanted.items()}
    fields = [f for f in rows.schema.fields if f.name in cell]
    schema = ", ".join([f"range_{f.name} {f.dataType.simpleString()}" for f in fields] + ["low double", "high double"])
    while True:
        found |= {key: low for key, (low, high, _) in open_.items() if low == high}
        open_ = {key: span for key, span in open_.items() if key not in found}
        if not open_:
            return found
        ranges = spark.createDataFrame(list({(*key[0], *span[:2]) for key, span in open_.items()}), schema)
        inside = F.col("v").between(F.col("low"), F.col("high"))
        for name in cell:
            inside = inside & F.col(name).eqNullSafe(F.col(f"range_{name}"))
        share = F.coalesce(F.try_divide(F.col("v") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2), F.lit(0.0))
        # The greatest value has a slice of its own, so every pass narrows the range.
        part = F.when(F.col("v") == F.col("high"), SLICES).otherwise(F.least(F.floor(share * SLICES), F.lit(SLICES - 1)))
        counted: dict[tuple, list] = {}
        for *key, _, n, least, most in (rows.join(ranges, inside).groupBy(*ranges.columns, part.alias("part"))
                                        .agg(F.count("v"), F.min("v"), F.max("v")).collect()):
            counted.setdefault(tuple(key), []).append((least, most, n))
        for key, (low, high, below) in open_.items():
            for least, most, n in sorted(counted[(*key[0], low, high)]):
                if key[1] < below + n:
                    open_[key] = (least, most, below)
                    break
                below += n


def exact_quantiles(df: DataFrame, cell, value, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per cell ``n``, ``least``, ``greatest``, ``spread`` (sample standard deviation) and ``quantiles``, all exact.

    Quantiles interpolate between the two sorted values around position ``(n - 1) q``.  Only finite values
    count.  Cells should be few: their results pass through the driver, a row each.
    """
    cell = list(cell)
    rows = finite(df, cell, value)
    stats = rows.groupBy(*cell).agg(F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("greatest"),
                                    F.stddev_samp("v").alias("spread")).where("n > 0")
    told, wanted = stats.collect(), {}
    for row in told:
        key = tuple(row[c] for c in cell)
        for q in probs:
            at = (row.n - 1) * q
            wanted |= {(key, rank): (row.least, row.greatest) for rank in (math.floor(at), math.ceil(at))}
    found, out = score_at_ranks(rows, cell, wanted), []
    for row in told:
        key, quantiles = tuple(row[c] for c in cell), []
        for q in probs:
            at = (row.n - 1) * q
            low, high = found[key, math.floor(at)], found[key, math.ceil(at)]
            quantiles.append(low + (high - low) * (at - math.floor(at)))
        out.append((*row, quantiles))
    return df.sparkSession.createDataFrame(out, T.StructType([*stats.schema.fields, T.StructField("quantiles", T.ArrayType(T.DoubleType()))]))


def violins(df: DataFrame, cell, value, gridsize: int = 100, cut: float = 2.0, error: float = 1e-9) -> DataFrame:
    """Quartiles and Gaussian density outline of a continuous value, ``gridsize`` rows per cell.

    The bandwidth is ``h = stddev_samp * n^(-1/5)``, the grid runs from ``least - cut h`` to ``greatest + cut h``.
    A value counts only at grid points so near that all it adds elsewhere is below ``error`` times the greatest
    density: at the first grid point the least value alone gives ``exp(-cut^2 / 2) / (n h sqrt(2 pi))``.  The larger
    the table, the smaller ``h`` and the fewer grid points a value reaches.  Cells without spread give no rows.
    """
    cell = list(cell)
    n, h = F.col("n").cast("double"), F.col("h")
    stats = (exact_quantiles(df, cell, value).where(F.col("least") < F.col("greatest"))
             .withColumn("h", F.col("spread") * F.pow(n, F.lit(-0.2)))
             .withColumn("low", F.col("least") - cut * h)
             .withColumn("step", (F.col("greatest") + cut * h - F.col("low")) / (gridsize - 1))
             .withColumn("reach", h * F.sqrt(2 * F.log(n / error) + cut * cut)))
    rows = finite(df, cell, value).withColumnsRenamed({c: f"row_{c}" for c in cell})
    same = F.lit(True)
    for c in cell:
        same = same & F.col(c).eqNullSafe(F.col(f"row_{c}"))
    first = F.greatest(F.ceil((F.col("v") - F.col("reach") - F.col("low")) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("v") + F.col("reach") - F.col("low")) / F.col("step")), F.lit(gridsize - 1))
    near = (rows.join(stats, same).where(first <= last)
            .select(*cell, "v", "h", "low", "step", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("grid_index")))
    z = (F.col("low") + F.col("grid_index") * F.col("step") - F.col("v")) / h
    mass = near.groupBy(*cell, "grid_index").agg(F.sum(F.exp(-z * z / 2)).alias("mass"))
    grid = stats.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(gridsize - 1))))
    masses = mass.withColumnsRenamed({c: f"mass_{c}" for c in [*cell, "grid_index"]})
    at = F.lit(True)
    for c in [*cell, "grid_index"]:
        at = at & F.col(c).eqNullSafe(F.col(f"mass_{c}"))
    density = F.coalesce("mass", F.lit(0.0)) / (n * h * math.sqrt(2 * math.pi))
    return grid.join(masses, at, "left").select(
        *cell, "grid_index", (F.col("low") + F.col("grid_index") * F.col("step")).alias("score"), density.alias("density"), "n",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def flagged_counts(view: DataFrame, group: str, value: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Per group and distinct value: ``tp`` and ``fp`` when all rows from that value up are flagged, and its own ``pos``, ``neg``.

    ``view`` has the outcome ``y``; null and NaN values are left out.
    """
    v = F.col(value).cast("double")
    rows = view.select(group, "y", v.alias("threshold")).where(v.isNotNull() & ~F.isnan(v))
    counts = rows.groupBy(group, "threshold").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    parts = in_parts(counts, "threshold", split_points(rows, "threshold", part_rows))
    return (running_totals(parts, [group], "threshold", ["pos", "neg"], descending=True)
            .withColumnsRenamed({"running_pos": "tp", "running_neg": "fp"}))


def roc_curve(view: DataFrame, group: str, value: str, part_rows: int = PART_ROWS) -> DataFrame:
    """The ROC point of every distinct value as threshold, and the area under the curve down to it.

    ``tpr``, ``fpr`` and ``area`` are null where the outcome they need is missing.
    """
    points = flagged_counts(view, group, value, part_rows)
    # A value's negatives lie below the positives of higher values and, by the straight line, half of its own.
    gain = F.col("neg") * (F.col("tp") - F.col("pos") / 2)
    summed = running_totals(points.withColumn("gain", gain), [group], "threshold", ["gain"], descending=True)
    totals = points.groupBy(F.col(group).alias("total_group")).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    return (summed.join(totals, F.col(group).eqNullSafe(F.col("total_group")))
            .select(group, "threshold", "tp", "fp", ratio("tp", "all_pos").alias("tpr"), ratio("fp", "all_neg").alias("fpr"),
                    ratio("running_gain", F.col("all_pos").cast("double") * F.col("all_neg")).alias("area")))

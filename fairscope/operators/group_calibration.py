"""Turn a score into risks that hold in every large subgroup, however the subgroups overlap.

A row's first risk is the outcome rate of its score.  Then the subgroup and range of risk in which predicted and
observed rates differ most are corrected, again and again, until none that is large enough differs by more than a
limit.  Each correction lowers the squared error by at least ``least_share * limit ** 2``, so the search ends.

Rows count only through their attributes and score, so the table is read once and summed into cells.  Attribute
values rarer than ``least_share`` fall together, which bounds the cells: the corrections work on those alone.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 10
CELLS = "cell_values array<string>, score double, first_risk double, risk double, n long, positives long, held_out_n long, held_out_positives long"


def common_values(rows: DataFrame, attributes: dict[str, Column], least_share: float) -> dict[str, list[str]]:
    """Per attribute the values that ``least_share`` of the rows have; at most ``1 / least_share`` each."""
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), c.cast("string").alias("value")) for n, c in attributes.items()]))
    counts = rows.select(named.alias("item")).groupBy("item.name", "item.value").agg(F.count(F.lit(1)).alias("n"))
    least = least_share * rows.count()
    usual: dict[str, list[str]] = {name: [] for name in attributes}
    for r in counts.where(F.col("value").isNotNull() & (F.col("n") >= least)).collect():
        usual[r.name].append(r.value)
    return usual


def correct_risks(codes: np.ndarray, risk: np.ndarray, n: np.ndarray, positives: np.ndarray, least: float, limit: float) -> np.ndarray:
    """Risks per cell after all corrections.

    ``codes`` holds for each attribute (row) and cell (column) the number of its value, or -1 for none.
    """
    subgroups = []
    for size in (0, 1, 2):
        for parts in combinations(range(len(codes)), size):
            inside = (codes[list(parts)] >= 0).all(axis=0)
            number = np.zeros(codes.shape[1], np.int64)
            for part in parts:
                number = number * (codes[part].max(initial=0) + 1) + codes[part]
            subgroups.append(np.where(inside, number, -1))
    risk = risk.copy()
    while True:
        at = np.minimum((risk * RANGES).astype(np.int64), RANGES - 1)
        worst, where, change = limit, None, 0.0
        for number in subgroups:
            key = np.where(number >= 0, number * RANGES + at, -1) + 1  # 0: cells outside
            size = np.bincount(key, n)
            gap = (np.bincount(key, positives) - np.bincount(key, n * risk)) / np.maximum(size, 1)
            gap[0], gap[size < least] = 0, 0
            k = int(np.abs(gap).argmax())
            if abs(gap[k]) > worst:
                worst, where, change = abs(gap[k]), key == k, gap[k]
        if where is None:
            return risk
        risk[where] = np.clip(risk[where] + change, 0, 1)


def calibrated_cells(rows: DataFrame, attributes: dict[str, Column], score: str, outcome: str, held_out: Column,
                     least_share: float = 0.02, limit: float = 0.02) -> DataFrame:
    """Cells of equal attributes and score, with the risk before (``first_risk``) and after the corrections.

    ``held_out`` rows are counted apart and teach nothing.  ``cell_values`` follows ``attributes``; a null there
    is a missing or rare value, which belongs to no subgroup of that attribute.  Rows with a null or NaN score or
    a null outcome are left out; no rows give no cells.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")) & F.col(outcome).isNotNull())
    learned = rows.where(~held_out)
    usual = common_values(learned, attributes, least_share)
    kept = F.array(*[F.when(c.cast("string").isin(usual[n]), c.cast("string")) for n, c in attributes.items()])
    count = lambda test: F.count(F.when(test, 1))
    cells = (rows.groupBy(kept.alias("cell_values"), F.col(score).cast("double").alias("score"))
             .agg(count(~held_out).alias("n"), count(~held_out & (F.col(outcome) == 1)).alias("positives"),
                  count(held_out).alias("held_out_n"), count(held_out & (F.col(outcome) == 1)).alias("held_out_positives")).collect())
    if not sum(c.n for c in cells):
        return spark.createDataFrame([], CELLS)
    n, positives = (np.array([c[x] for c in cells], float) for x in ("n", "positives"))
    numbers = [{v: i for i, v in enumerate(sorted(usual[name]))} for name in attributes]
    codes = np.array([[numbers[a].get(c.cell_values[a], -1) for c in cells] for a in range(len(numbers))], np.int64).reshape(len(numbers), len(cells))
    _, same = np.unique([c.score for c in cells], return_inverse=True)
    size = np.bincount(same, n)
    first = np.where(size > 0, np.bincount(same, positives) / np.maximum(size, 1), positives.sum() / n.sum())[same]
    risk = correct_risks(codes, first, n, positives, least_share * n.sum(), limit)
    return spark.createDataFrame([(c.cell_values, c.score, float(a), float(b), c.n, c.positives, c.held_out_n, c.held_out_positives)
                                  for c, a, b in zip(cells, first, risk, strict=True)], CELLS)


def calibration_gaps(cells: DataFrame, names: list[str], least_share: float = 0.02) -> DataFrame:
    """Predicted and observed rates of held-out rows per ``subgroup`` and range of risk, before and after correction.

    ``risk_range`` counts tenths from 0.  Subgroups are given by one or two attributes; ``all`` is everyone.  Those
    with less than ``least_share`` of the held-out rows in a range are left out there.
    """
    told = [F.when(F.col("cell_values")[i].isNotNull(), F.concat(F.lit(f"{name}="), F.col("cell_values")[i])) for i, name in enumerate(names)]
    pairs = [F.when(a.isNotNull() & b.isNotNull(), F.concat(a, F.lit(", "), b)) for a, b in combinations(told, 2)]
    risks = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(c).alias("risk")) for stage, c in (("before", "first_risk"), ("after", "risk"))])
    rows = (cells.where("held_out_n > 0").withColumn("at", F.explode(risks))
            .select(F.explode(F.array_compact(F.array(F.lit("all"), *told, *pairs))).alias("subgroup"), "at.stage", "at.risk",
                    F.least(F.floor(F.col("at.risk") * RANGES), F.lit(RANGES - 1)).cast("int").alias("risk_range"), "held_out_n", "held_out_positives"))
    total = cells.agg(F.sum("held_out_n").alias("total"))
    n = F.sum("held_out_n")
    return (rows.groupBy("subgroup", "stage", "risk_range")
            .agg(n.alias("n"), (F.sum(F.col("risk") * F.col("held_out_n")) / n).alias("predicted"), (F.sum("held_out_positives") / n).alias("observed"))
            .where(F.col("n") >= least_share * total.scalar())
            .withColumn("gap_pp", 100 * (F.col("observed") - F.col("predicted"))))

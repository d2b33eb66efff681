"""Uncertainty of the audit's rates and gaps: intervals, tests, resampling.

Everything starts from the per-group confusion counts (one aggregation of
the table).  Intervals and z tests are column arithmetic on those counts.
Resampling also works on counts, which is exact and independent of the
table size:

* resampling rows with replacement within a group is a multinomial draw of
  the group's size over its four confusion cells;
* permuting group labels among negative rows makes the unprivileged group's
  false positives hypergeometric, whose tail is summed exactly.

Replicates are generated by Spark (``range`` split into partitions) and
drawn with NumPy inside ``mapInPandas``, a few replicates per Arrow batch.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.functions import pct, ratio

# Helpers below run in Python workers; pickle this module by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two-sided 95% normal quantile.
Z_95 = 1.959964
# exp() of less is 0 in double precision; terms of a distribution held at a time.
SMALLEST_LOG = -745.0
TERMS_AT_ONCE = 1 << 20

# Rates of the audit as (name, successes k, trials m) over confusion counts.
RATE_DEFINITIONS = {
    "base": (lambda c: c("fn") + c("tp"), lambda c: c("n")),
    "selection": (lambda c: c("fp") + c("tp"), lambda c: c("n")),
    "fpr": (lambda c: c("fp"), lambda c: c("tn") + c("fp")),
    "fnr": (lambda c: c("fn"), lambda c: c("fn") + c("tp")),
}


def rate_counts(counts: DataFrame, group: str) -> DataFrame:
    """(group, rate, k, m) rows from per-group confusion counts."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("rate"), k(F.col).cast("long").alias("k"), m(F.col).cast("long").alias("m"))
        for name, (k, m) in RATE_DEFINITIONS.items()
    ])
    return counts.select(group, F.inline(rows))


def wilson_intervals(rates: DataFrame, z: float = Z_95) -> DataFrame:
    """Estimate and Wilson score interval (percent) of each k out of m; NULL when m = 0."""
    k, m = F.col("k").cast("double"), F.col("m").cast("double")
    z2 = z * z
    centre = (k + z2 / 2) / (m + z2)
    half = F.lit(z) * F.sqrt(k * (m - k) / m + z2 / 4) / (m + z2)
    has = F.col("m") > 0
    return rates.select(
        "*",
        F.when(has, pct("k", "m")).alias("estimate_pct"),
        F.when(has, (centre - half) * 100.0).alias("lower_pct"),
        F.when(has, (centre + half) * 100.0).alias("upper_pct"),
    )


@F.pandas_udf(T.DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2); NULL stays NULL."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else np.nan)


def two_proportion_tests(rates: DataFrame, group: str, unprivileged: str, privileged: str) -> DataFrame:
    """Per rate: gap U - P in points, pooled two-proportion z and its two-sided p-value.

    Every rate has a row, with NULLs where a group is absent.
    """
    sides = {"u": F.col(group) == unprivileged, "p": F.col(group) == privileged}
    total = rates.agg(*[F.sum(F.when(side & (F.col("rate") == rate), F.col(c))).alias(f"{c}_{s}_{rate}")
                        for rate in RATE_DEFINITIONS for s, side in sides.items() for c in "km"])
    pairs = total.select(F.inline(F.array(*[
        F.struct(F.lit(rate).alias("rate"), *[F.col(f"{c}_{s}_{rate}").alias(f"{c}_{s}") for s in sides for c in "km"])
        for rate in RATE_DEFINITIONS])))
    ku, mu = F.col("k_u").cast("double"), F.col("m_u").cast("double")
    kp, mp = F.col("k_p").cast("double"), F.col("m_p").cast("double")
    both = (F.col("m_u") > 0) & (F.col("m_p") > 0)
    pooled = F.try_divide(ku + kp, mu + mp)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), mu) + F.try_divide(F.lit(1.0), mp)))
    z = F.when(both & (se > 0), (ku / mu - kp / mp) / se)
    return (pairs.select("rate", F.when(both, (ku / mu - kp / mp) * 100.0).alias("gap_pp"), z.alias("z"))
            .withColumn("p_value", two_sided_normal_p("z")))


# ------------------------------------------------------------------ resampling

RESAMPLED_METRICS = ["disparate_impact_labels", "disparate_impact_predictions", "equal_opportunity_difference",
                     "fpr_gap_pp", "fnr_gap_pp"]
CELL_ORDER = ["tn", "fp", "fn", "tp"]


def _metrics_from_cells(u: np.ndarray, p: np.ndarray) -> dict[str, np.ndarray]:
    """Between-group metrics from arrays of cell counts (columns tn, fp, fn, tp)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        def rates(c):
            n = c.sum(axis=1)
            return {"base": (c[:, 2] + c[:, 3]) / n, "sel": (c[:, 1] + c[:, 3]) / n,
                    "tpr": c[:, 3] / (c[:, 2] + c[:, 3]), "fpr": c[:, 1] / (c[:, 0] + c[:, 1]),
                    "fnr": c[:, 2] / (c[:, 2] + c[:, 3])}
        ru, rp = rates(u), rates(p)
        out = {
            "disparate_impact_labels": ru["base"] / rp["base"],
            "disparate_impact_predictions": ru["sel"] / rp["sel"],
            "equal_opportunity_difference": ru["tpr"] - rp["tpr"],
            "fpr_gap_pp": (ru["fpr"] - rp["fpr"]) * 100.0,
            "fnr_gap_pp": (ru["fnr"] - rp["fnr"]) * 100.0,
        }
    return {k: np.where(np.isfinite(v), v, np.nan) for k, v in out.items()}


def _bootstrap_batches(seed: int):
    def draw(batches):
        for pdf in batches:
            rows = []
            for rep, cu, cp in zip(pdf["replicate"], pdf["cells_u"], pdf["cells_p"]):
                rng = np.random.default_rng([seed, int(rep)])
                cu, cp = np.asarray(cu, dtype=np.int64), np.asarray(cp, dtype=np.int64)
                nu, npv = int(cu.sum()), int(cp.sum())
                du = rng.multinomial(nu, cu / nu) if nu > 0 else cu
                dp = rng.multinomial(npv, cp / npv) if npv > 0 else cp
                rows.append((int(rep), du, dp))
            reps = np.array([r[0] for r in rows], dtype=np.int64)
            u = np.vstack([r[1] for r in rows]) if rows else np.zeros((0, 4))
            p = np.vstack([r[2] for r in rows]) if rows else np.zeros((0, 4))
            metrics = _metrics_from_cells(u, p)
            yield pd.DataFrame({"replicate": reps, **metrics})
    return draw


def side_cells(side_counts: DataFrame) -> DataFrame:
    """One row with the cell counts of each side as arrays (tn, fp, fn, tp)."""
    return side_counts.select(
        F.array(*[F.col(f"{c}_u") for c in CELL_ORDER]).alias("cells_u"),
        F.array(*[F.col(f"{c}_p") for c in CELL_ORDER]).alias("cells_p"))


def bootstrap_intervals(side_counts: DataFrame, replicates: int = 2000, seed: int = 20160523,
                        level: float = 0.95, partitions: int = 8) -> DataFrame:
    """Percentile bootstrap intervals of the between-group metrics, resampling rows within each group.

    ``side_counts`` is the one-row output of ``metrics.side_counts``.  Each
    replicate draws each group's cells from a multinomial with the group's
    size and observed cell shares, which is the distribution of a row
    resample.  Replicates whose metric is undefined (zero denominator) are
    left out of that metric's interval.
    """
    spark = side_counts.sparkSession
    cells = side_cells(side_counts)
    reps = spark.range(0, replicates, 1, partitions).withColumnRenamed("id", "replicate")
    # Each replicate carries the two four-count arrays (scalar subqueries of one row).
    work = reps.select("replicate", cells.select("cells_u").scalar().alias("cells_u"),
                       cells.select("cells_p").scalar().alias("cells_p"))
    schema = T.StructType([T.StructField("replicate", T.LongType())]
                          + [T.StructField(m, T.DoubleType()) for m in RESAMPLED_METRICS])
    draws = work.mapInPandas(_bootstrap_batches(seed), schema)
    long = draws.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in RESAMPLED_METRICS])))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    spread = (long.where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("metric")
              .agg(F.count(F.lit(1)).alias("replicates"),
                   F.percentile("value", [lo, hi]).alias("q")))
    observed = _observed(cells)
    return (observed.join(spread, "metric", "left")
            .select("metric", "estimate", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"),
                    F.coalesce("replicates", F.lit(0)).alias("replicates")))


def _observed(cells: DataFrame) -> DataFrame:
    """Observed metrics from the cell arrays (same formulas as the replicates)."""
    def c(side, i):
        return F.col(f"cells_{side}")[i].cast("double")

    def r(side):
        tn, fp, fn, tp = (c(side, i) for i in range(4))
        n = tn + fp + fn + tp
        return {"base": F.try_divide(fn + tp, n), "sel": F.try_divide(fp + tp, n),
                "tpr": F.try_divide(tp, fn + tp), "fpr": F.try_divide(fp, tn + fp),
                "fnr": F.try_divide(fn, fn + tp)}
    u, p = r("u"), r("p")
    values = {
        "disparate_impact_labels": F.try_divide(u["base"], p["base"]),
        "disparate_impact_predictions": F.try_divide(u["sel"], p["sel"]),
        "equal_opportunity_difference": u["tpr"] - p["tpr"],
        "fpr_gap_pp": (u["fpr"] - p["fpr"]) * 100.0,
        "fnr_gap_pp": (u["fnr"] - p["fnr"]) * 100.0,
    }
    return cells.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), values[m].alias("estimate")) for m in RESAMPLED_METRICS])))


def shuffled_gap_p_value(fp_u: int, fp_p: int, neg_u: int, neg_p: int) -> float:
    """Probability that shuffled group labels give an FPR gap at least as large as the observed one.

    The unprivileged group's false positives then follow a hypergeometric
    law.  Its terms are summed from the likeliest one outwards, each from its
    neighbour, until they vanish beside it; that takes some 80 standard
    deviations, so counts of any size work.  NaN when a group has no negatives.
    """
    if not neg_u or not neg_p:
        return math.nan
    n, fp = neg_u + neg_p, fp_u + fp_p
    least, most = max(0, fp - neg_p), min(fp, neg_u)
    mode = min(max((fp + 1) * (neg_u + 1) // (n + 2), least), most)
    distance = abs(fp_u * n - fp * neg_u)  # of the observed gap from none, in whole numbers
    below, above = (fp * neg_u - distance) // n, -(-(fp * neg_u + distance) // n)
    total, extreme = 1.0, float(mode <= below or mode >= above)
    for step, end in ((1, most), (-1, least)):
        at, log = mode, 0.0
        while at != end and log > SMALLEST_LOG:
            k = at + step * np.arange(1, min(abs(end - at), TERMS_AT_ONCE) + 1)
            low = np.minimum(k, k - step).astype(float)  # the smaller of a term and its neighbour
            up = (fp - low) / (low + 1) * ((neg_u - low) / (neg_p - fp + low + 1))
            logs = log + step * np.cumsum(np.log(up))
            terms = np.exp(logs)
            total += terms.sum()
            extreme += terms[(k <= below) | (k >= above)].sum()
            at, log = int(k[-1]), float(logs[-1])
    return min(1.0, extreme / total)


@F.pandas_udf(T.DoubleType())
def shuffled_gap_p(fp_u: pd.Series, fp_p: pd.Series, neg_u: pd.Series, neg_p: pd.Series) -> pd.Series:
    return pd.Series([shuffled_gap_p_value(*map(int, x)) for x in zip(fp_u, fp_p, neg_u, neg_p)], dtype=float)


def permutation_test_fpr_gap(side_counts: DataFrame) -> DataFrame:
    """Exact permutation p-value of the FPR gap, shuffling group labels among negative rows."""
    fpr_u, fpr_p = ratio("fp_u", "neg_u"), ratio("fp_p", "neg_p")
    base = side_counts.select("fp_u", "fp_p", (F.col("tn_u") + F.col("fp_u")).alias("neg_u"),
                              (F.col("tn_p") + F.col("fp_p")).alias("neg_p"))
    return (base.withColumn("p", shuffled_gap_p("fp_u", "fp_p", "neg_u", "neg_p"))
            .select((fpr_u * 100.0).alias("fpr_u_pct"), (fpr_p * 100.0).alias("fpr_p_pct"), ((fpr_u - fpr_p) * 100.0).alias("fpr_gap_pp"),
                    "neg_u", "neg_p", (F.col("fp_u") + F.col("fp_p")).alias("fp_total"), F.nanvl("p", F.lit(None).cast("double")).alias("p_value")))

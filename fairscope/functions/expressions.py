"""Column expressions for thresholds, guarded rates and confusion cells.

Everything here is a plain ``pyspark.sql.Column``: the expressions stay in
whole-stage generated code and never reach a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four confusion-matrix cells as (observed outcome, prediction).
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def high_risk(score, threshold) -> Column:
    """1 when the score reaches the threshold, else 0.

    A missing score is low risk.  Spark orders NaN above every number, so NaN
    is turned into NULL first; ``NULL >= t`` then falls to the ``otherwise``.
    """
    s = as_col(score).cast("double")
    return F.when(F.nanvl(s, F.lit(None).cast("double")) >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def pct(numerator, denominator) -> Column:
    """100 x numerator / denominator, NULL on a zero denominator."""
    return ratio(numerator, denominator) * F.lit(100.0)


# Name of the optional row-weight column.  A summary table whose rows stand
# for ``w`` identical input rows gives the same counts as the rows themselves,
# which lets one scan feed many result tables.
WEIGHT = "w"


def row_weight(df) -> Column:
    """The weight column of ``df`` if it has one, else 1 per row."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1).cast("long")


def weighted_count(w: Column, cond: Column | None = None) -> Column:
    """Rows (sum of weights) satisfying ``cond``; 0 for an empty input."""
    total = F.sum(w) if cond is None else F.sum(F.when(cond, w))
    return F.coalesce(total, F.lit(0)).cast("long")


def weighted_mean(value, w: Column) -> Column:
    """Mean of the non-null values, each counted ``w`` times; NULL when there are none."""
    v = as_col(value)
    return F.try_divide(F.sum(v * w).cast("double"), F.sum(F.when(v.isNotNull(), w)).cast("double"))


def cell_count(actual: int, predicted: int, y="y", p="p", where: Column | None = None,
               w: Column | None = None) -> Column:
    """Rows in one confusion cell, optionally restricted by ``where`` and weighted by ``w``."""
    cond = (as_col(y) == actual) & (as_col(p) == predicted)
    if where is not None:
        cond = cond & where
    return F.count_if(cond) if w is None else weighted_count(w, cond)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight_micros(date) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date``."""
    return F.unix_date(as_col(date)).cast("long") * F.lit(MICROS_PER_DAY)

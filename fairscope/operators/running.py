"""Running totals in the order of a value, without sorting a whole group in one task.

Values are cut into parts at a few split points.  Totals run inside each part; what all parts before it add
up to is carried in from a table of one row per group and part.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a part, and the most parts; larger tables have larger parts, which are sorted on disk.
PART_ROWS = 1_000_000
MOST_PARTS = 4096
PART = "value_part"


def split_points(df: DataFrame, value: str, part_rows: int = PART_ROWS) -> list[float]:
    """Values that cut the rows into parts of about ``part_rows``; equal values stay together."""
    shares = [i / MOST_PARTS for i in range(1, MOST_PARTS)]
    n, values = df.agg(F.count(value), F.percentile_approx(F.col(value).cast("double"), shares, 10 * MOST_PARTS)).first()
    step = max(1, MOST_PARTS * part_rows // max(n, 1))
    return sorted({v for v in (values or [])[step - 1::step] if math.isfinite(v)})


def in_parts(df: DataFrame, value: str, splits: list[float]) -> DataFrame:
    """``df`` with the number of the part that each value (neither null nor NaN) falls in."""
    if not splits:
        return df.withColumn(PART, F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=value, outputCol=PART).transform(df)


def running_totals(df: DataFrame, keys: list[str], order: str | list[str], columns: list[str], descending: bool = False) -> DataFrame:
    """``df`` (from ``in_parts``) with ``running_<column>``: the sum over rows of the same keys up to this one.

    ``order`` names the value that the parts were cut by and, in a list, columns that order its equal values.  Rows
    equal in all of them count together.  Null keys form a group of their own.
    """
    direct = lambda c: F.desc(c) if descending else F.asc(c)
    order = [order] if isinstance(order, str) else order
    inside = Window.partitionBy(*keys, PART).orderBy(*map(direct, order)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(direct(PART)).rowsBetween(Window.unboundedPreceding, -1)
    names = [*keys, PART]
    carried = (df.groupBy(*names).agg(*[F.sum(c).alias(c) for c in columns])
               .select(*[F.col(k).alias(f"carried_{k}") for k in names],
                       *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"carried_{c}") for c in columns]))
    same = F.lit(True)
    for k in names:
        same = same & F.col(k).eqNullSafe(F.col(f"carried_{k}"))
    local = df.withColumns({f"running_{c}": F.sum(c).over(inside) for c in columns})
    return (local.join(carried, same)
            .withColumns({f"running_{c}": F.col(f"running_{c}") + F.col(f"carried_{c}") for c in columns})
            .drop(*carried.columns))

"""Column expressions shared by the audit operators (all JVM-side)."""

from fairscope.functions.expressions import (
    CELLS,
    WEIGHT,
    as_col,
    cell_count,
    high_risk,
    pct,
    ratio,
    month_start,
    row_weight,
    utc_date,
    utc_midnight_micros,
    weighted_count,
    weighted_mean,
)

__all__ = ["CELLS", "as_col", "cell_count", "high_risk", "pct", "ratio", "month_start", "WEIGHT",
           "row_weight", "weighted_count", "weighted_mean", "utc_date", "utc_midnight_micros"]

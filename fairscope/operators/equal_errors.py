"""Score thresholds per group under which both groups have the same error rates.

A group that mixes thresholds by lot can reach every point inside the convex hull of its ROC points.  Rates
that both groups can reach lie under both hulls; the fewest errors are at a corner of that common area.  Only
hull points matter, so each part of the ROC curve is cut down to its own hull before the parts meet.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.operators.continuous import flagged_counts
from fairscope.operators.running import PART, PART_ROWS
from fairscope.spec import AuditSpec, COMPAS_SPEC

POLICY = "n long, policy array<struct<threshold: double, weight: double>>, fpr_pct double, fnr_pct double, error_pct double"


def upper_hull(points: list[tuple]) -> list[tuple]:
    """Of points (x, y, ...) with rising x and y, those that the straight lines over all others join."""
    kept: list[tuple] = []
    for p in points:
        while len(kept) > 1 and (kept[-1][0] - kept[-2][0]) * (p[1] - kept[-2][1]) >= (kept[-1][1] - kept[-2][1]) * (p[0] - kept[-2][0]):
            kept.pop()
        kept.append(p)
    return kept


def height(hull: list[tuple], x: Fraction) -> tuple[Fraction, list[tuple]]:
    """The hull's greatest y at ``x``, and the thresholds that give it, with weights."""
    a, b = next((a, b) for a, b in zip(hull, hull[1:]) if a[0] <= x <= b[0] and a[0] < b[0])
    share = (x - a[0]) / (b[0] - a[0])
    return a[1] + share * (b[1] - a[1]), [(a[2], 1 - share), (b[2], share)]


def best_common_rates(hulls: list[list[tuple]], negatives: int, positives: int) -> tuple[Fraction, Fraction]:
    """False and true positive rate under both hulls with the fewest errors, ties to the smaller first."""
    edges = sorted({p[0] for hull in hulls for p in hull})
    candidates = set(edges)
    for a, b in zip(edges, edges[1:]):
        # Between neighbouring corners both hulls are straight and cross at most once.
        left, right = (height(hulls[0], x)[0] - height(hulls[1], x)[0] for x in (a, b))
        if left * right < 0:
            candidates.add(a + (b - a) * left / (left - right))
    rates = [(x, min(height(hull, x)[0] for hull in hulls)) for x in candidates]
    return min(rates, key=lambda r: (r[0] * negatives + (1 - r[1]) * positives, r[0]))


def policies(corners: dict[str, list[tuple]]) -> list[tuple]:
    """A row (group, n, policy, fpr_pct, fnr_pct, error_pct) per group from its points (fp, tp, threshold)."""
    sizes = {g: (points[-1][0], points[-1][1]) for g, points in corners.items()}
    if len(corners) != 2 or any(0 in size for size in sizes.values()):
        return []
    hulls = {}
    for g, points in corners.items():
        neg, pos = sizes[g]
        hulls[g] = [(Fraction(x, neg), Fraction(y, pos), t) for x, y, t in upper_hull([(0, 0, None), *points])]
    negatives, positives = (sum(s[i] for s in sizes.values()) for i in (0, 1))
    fpr, tpr = best_common_rates(list(hulls.values()), negatives, positives)
    errors = fpr * negatives + (1 - tpr) * positives
    rows = []
    for g, hull in hulls.items():
        top, mixed = height(hull, fpr)
        # A better curve is brought down by sometimes drawing between nobody and everybody.
        kept = (tpr - fpr) / (top - fpr) if top > tpr else Fraction(1)
        weights: dict = {}
        for threshold, weight in [*((t, w * kept) for t, w in mixed), (None, (1 - kept) * (1 - fpr)), (hull[-1][2], (1 - kept) * fpr)]:
            weights[threshold] = weights.get(threshold, 0) + weight
        policy = [{"threshold": t, "weight": float(w)} for t, w in weights.items() if w > 0]
        rows.append((g, sum(sizes[g]), policy, float(100 * fpr), float(100 * (1 - tpr)), float(100 * errors / (negatives + positives))))
    return rows


def equal_error_policies(view: DataFrame, spec: AuditSpec = COMPAS_SPEC, value: str = "s", part_rows: int = PART_ROWS) -> DataFrame:
    """Per group: thresholds with weights that give both groups the same error rates with the fewest errors.

    ``view`` has the group, the outcome ``y`` and the score.  A null threshold flags nobody.  No rows unless both
    groups have both outcomes.
    """
    points = flagged_counts(view, spec.group, value, part_rows).select(F.col(spec.group).alias("g"), PART, "threshold", "fp", "tp")

    def corners(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("threshold", ascending=False)
        kept = upper_hull(list(zip(part.fp.tolist(), part.tp.tolist(), part.threshold.tolist(), strict=True)))
        return pd.DataFrame([(part.g.iloc[0], t, x, y) for x, y, t in kept], columns=["g", "threshold", "fp", "tp"])

    def choose(all_corners: pd.DataFrame) -> pd.DataFrame:
        ordered = all_corners.sort_values("threshold", ascending=False)
        rows = policies({g: list(zip(p.fp.tolist(), p.tp.tolist(), p.threshold.tolist(), strict=True)) for g, p in ordered.groupby("g")})
        return pd.DataFrame(rows, columns=[spec.group, "n", "policy", "fpr_pct", "fnr_pct", "error_pct"])

    return (points.groupBy("g", PART).applyInPandas(corners, "g string, threshold double, fp long, tp long")
            .groupBy().applyInPandas(choose, f"{spec.group} string, {POLICY}"))

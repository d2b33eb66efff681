"""Find the subgroups, by any combination of attributes, that are wrongly flagged most often.

The search goes level by level: first single attribute values, then pairs of them, and so on.  A subgroup is
extended only while it is large enough and while its wrongly flagged people, all of them in the smallest
subgroup that still counts, could lift that into the result.  As every subgroup of one combination of
attributes is disjoint from the others, at most 100 of each reach one percent of the rows: what passes through
the driver stays small whatever the table's size.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "subgroup string, n long, fpr_pct double, gap_pp double"


def count_subgroups(rows: DataFrame, candidates: list[tuple], least: int) -> dict[tuple, tuple[int, int]]:
    """Rows and flagged rows of the candidates that have ``least`` rows; one pass over ``rows`` for all of them.

    A candidate is a tuple of (attribute number, value), in order.
    """
    wanted = sorted({tuple(i for i, _ in c) for c in candidates})
    values = lambda parts: F.array(*[F.col("items")[i] for i in parts])
    keys = F.array(*[F.struct(F.lit(at).alias("at"), values(parts).alias("values")) for at, parts in enumerate(wanted)])
    listed = rows.sparkSession.createDataFrame(
        [(wanted.index(tuple(i for i, _ in c)), [v for _, v in c]) for c in candidates], "at int, values array<string>")
    counted = (rows.select(F.explode(keys).alias("key"), "n", "flagged").select("key.*", "n", "flagged")
               .join(listed, ["at", "values"], "left_semi")
               .groupBy("at", "values").agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged")).where(F.col("n") >= least))
    return {tuple(zip(wanted[r.at], r["values"], strict=True)): (r.n, r.flagged) for r in counted.collect()}


def worst_subgroups(rows: DataFrame, attributes: dict[str, Column], flagged: Column, top: int = 10, share: float = 0.01) -> DataFrame:
    """``subgroup``, ``n``, ``fpr_pct``, ``gap_pp`` of the ``top`` subgroups with the highest share of ``flagged`` rows.

    A subgroup is all rows with given non-null values in one or more of ``attributes``.  It counts with at least
    ``share`` of all rows, and only if each of its conditions matters: no subgroup with some of them has as high a
    share.  Subgroups that tie with the last one stay.  ``gap_pp`` is the distance to the share among all rows.
    """
    spark, names = rows.sparkSession, list(attributes)
    items = [c.cast("string").alias(n) for n, c in attributes.items()]
    counted = rows.select(*items, flagged.cast("int").alias("flagged")).groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum("flagged").alias("flagged"))
    total, wrong = counted.agg(F.sum("n"), F.sum("flagged")).first()
    if not total:
        return spark.createDataFrame([], FOUND)
    least = max(1, -(-total * Fraction(str(share)) // 1))
    # Single values first; rare ones can be in no subgroup that counts, so rows that differ only there fall together.
    singles = (counted.select(F.posexplode(F.array(*names)).alias("at", "value"), "n", "flagged").where(F.col("value").isNotNull())
               .groupBy("at", "value").agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged")).where(F.col("n") >= least))
    level = {((r.at, r.value),): (r.n, r.flagged) for r in singles.collect()}
    usual = [[v for ((i, v),) in level if i == at] for at in range(len(names))]
    kept = F.array(*[F.when(F.col(n).isin(usual[i]), F.col(n)) for i, n in enumerate(names)])
    small = counted.groupBy(kept.alias("items")).agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged")).persist()
    try:
        sizes, highest, best = {}, {}, []  # highest: the greatest share among subgroups with some of the conditions
        while level:
            for group, (n, k) in level.items():
                rate = Fraction(k, n)
                parts = [p for p in combinations(group, len(group) - 1) if p]
                highest[group] = max((max(Fraction(sizes[p][1], sizes[p][0]), highest[p]) for p in parts), default=Fraction(-1))
                sizes[group] = (n, k)
                if rate > highest[group]:
                    best.append((rate, group))
            limit = min(heapq.nlargest(top, (r for r, _ in best))) if len(best) >= top else Fraction(-1)
            best = [x for x in best if x[0] >= limit]
            open_ = {g for g, (_, k) in level.items() if min(Fraction(1), Fraction(k, least)) >= limit}
            tails: dict[tuple, list] = {}
            for group in open_:
                tails.setdefault(group[:-1], []).append(group[-1])
            candidates = [(*head, a, b) for head, last in tails.items() for a, b in combinations(sorted(last), 2) if a[0] < b[0]]
            candidates = [c for c in candidates if all(p in open_ for p in combinations(c, len(c) - 1))]
            level = count_subgroups(small, candidates, least) if candidates else {}
    finally:
        small.unpersist()
    told = lambda group: ", ".join(f"{names[i]}={v}" for i, v in group)
    share_pct = lambda k, n: 100.0 * k / n
    return spark.createDataFrame([(told(g), sizes[g][0], share_pct(sizes[g][1], sizes[g][0]),
                                   share_pct(sizes[g][1], sizes[g][0]) - share_pct(wrong, total)) for _, g in best], FOUND)

"""Repair a score so that both groups have the same distribution while everyone keeps their rank.

A repaired score is the mean of both groups' quantiles at a row's rank.  In its own group that quantile is the
score itself; the other group's is looked up by rank, in blocks of a few ranks, so that no group is sorted in
one task and no two groups are joined whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.operators.running import PART_ROWS, in_parts, running_totals, split_points
from fairscope.spec import AuditSpec, COMPAS_SPEC

#: Ranks of a block in which scores are looked up.
BLOCK = 32


def ranked_scores(rows: DataFrame, group: str, score: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Per group and distinct score: rows with it (``own``), rows below it (``less``) and rows of the group (``size``)."""
    counts = rows.groupBy(group, score).agg(F.count(F.lit(1)).alias("own"))
    sizes = rows.groupBy(F.col(group).alias("size_group")).agg(F.count(F.lit(1)).alias("size"))
    summed = running_totals(in_parts(counts, score, split_points(rows, score, part_rows)), [group], score, ["own"])
    return (summed.join(sizes, F.col(group) == F.col("size_group"))
            .select(group, score, "own", (F.col("running_own") - F.col("own")).alias("less"), "size"))


def repair_scores(rows: DataFrame, score: str, spec: AuditSpec = COMPAS_SPEC, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` (of the two audited groups, with finite scores) with ``repaired_score``; none when a group is absent."""
    group = spec.group
    ranked = ranked_scores(rows, group, score, part_rows)
    other = F.when(F.col(group) == spec.unprivileged, spec.privileged).otherwise(spec.unprivileged)
    other_sizes = ranked.groupBy(F.col(group).alias("other_group")).agg(F.max("size").alias("other_size"))
    # The place among the other group's sorted scores that matches the rank in the own group.
    own_place = F.col("less") + (F.col("own") - 1) / 2
    share = F.when(F.col("size") > 1, own_place / (F.col("size") - 1)).otherwise(0.5)
    wanted = (ranked.withColumn("other", other).join(other_sizes, F.col("other") == F.col("other_group"))
              .select(group, score, "other", ((F.col("other_size") - 1) * share).alias("place")))
    ranks = F.array(F.floor("place"), F.ceil("place"))
    wanted = wanted.withColumn("rank", F.explode(F.array_distinct(ranks))).withColumn("block", F.floor(F.col("rank") / BLOCK))
    last = F.col("less") + F.col("own") - 1
    stands = ranked.select(F.col(group).alias("stand_group"), F.col(score).alias("stand_score"), "less", last.alias("last"),
                           F.explode(F.sequence(F.floor(F.col("less") / BLOCK), F.floor(last / BLOCK))).alias("stand_block"))
    at = ((F.col("other") == F.col("stand_group")) & (F.col("block") == F.col("stand_block"))
          & F.col("rank").between(F.col("less"), F.col("last")))
    low, high = F.min("stand_score"), F.max("stand_score")
    repaired = (wanted.join(stands, at).groupBy(group, score, "place")
                .agg((low + (high - low) * (F.col("place") - F.floor("place"))).alias("quantile"))
                .select(F.col(group).alias("r_group"), F.col(score).alias("r_score"), ((F.col(score) + F.col("quantile")) / 2).alias("repaired_score")))
    return (rows.join(repaired, (F.col(group) == F.col("r_group")) & (F.col(score) == F.col("r_score")))
            .drop("r_group", "r_score"))

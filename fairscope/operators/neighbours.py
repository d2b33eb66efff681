"""Check that like people are treated alike: compare each person's flag with those of the nearest people.

People who agree in all features stand at one point, so the search runs over distinct points.  Dense points
have enough people of their own.  The others look around in a small radius, through a grid over two features;
those that find too few look again in twice the radius, until all have found theirs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairscope.sources.reports import write_and_reload

NEAREST = 5


def people_around(points: DataFrame, features: list[str], grid: tuple[str, str], root: str, replace: bool = False) -> DataFrame:
    """Per point: ``around`` and ``around_flagged``, the people as near as the fifth nearest other person, itself included.

    ``points`` has integer ``features``, ``people`` and ``flagged``, and more than ``NEAREST`` people in all.  Each
    round's results are written under ``root``, so that no round repeats an earlier one.
    """
    dense = F.col("people") > NEAREST
    done = points.where(dense).select(*features, F.col("people").alias("around"), F.col("flagged").alias("around_flagged"))
    open_, radius = points.where(~dense).select(*features), 1
    for nth in count():
        if open_.isEmpty():
            return done
        cells = [F.floor(F.col(c) / radius).alias(f"cell_{c}") for c in grid]
        near = lambda c: F.explode(F.sequence(F.floor(F.col(c) / radius) - 1, F.floor(F.col(c) / radius) + 1)).alias(f"cell_{c}")
        asking = open_.select("*", near(grid[0])).select("*", near(grid[1]))
        others = points.select(*cells, *[F.col(c).alias(f"other_{c}") for c in features], "people", "flagged")
        square = sum(((F.col(c).cast("long") - F.col(f"other_{c}")) * (F.col(c).cast("long") - F.col(f"other_{c}")) for c in features), F.lit(0))
        rings = (asking.join(others, [f"cell_{c}" for c in grid]).withColumn("square", square).where(F.col("square") <= radius * radius)
                 .groupBy(*features, "square").agg(F.sum("people").alias("people"), F.sum("flagged").alias("flagged")))
        until = Window.partitionBy(*features).orderBy("square")
        summed = rings.select(*features, "square", F.sum("people").over(until).alias("around"), F.sum("flagged").over(until).alias("around_flagged"))
        found = (summed.where(F.col("around") > NEAREST).groupBy(*features)
                 .agg(F.min("around").alias("around"), F.min_by("around_flagged", "square").alias("around_flagged")))
        judged = write_and_reload(open_.join(found, features, "left"), f"{root}/{nth}", replace=replace)
        done = done.unionByName(judged.where("around is not null"))
        open_, radius = judged.where("around is null").select(*features), radius * 2


def neighbour_consistency(rows: DataFrame, group: str, features: list[str], grid: tuple[str, str], root: str, replace: bool = False) -> DataFrame:
    """Per group: its people, the share flagged, that among their neighbours, and how far both agree.

    ``rows`` has the group, integer ``features`` without nulls and the flag ``p``.  A person's neighbours are the five
    nearest others of any group, with all as near as the fifth.  ``consistency`` is 1 when everyone is treated like
    their neighbours.  No rows with fewer than six people.
    """
    kinds = write_and_reload(rows.groupBy(group, *features, "p").agg(F.count(F.lit(1)).alias("people")), f"{root}/kinds", replace=replace)
    points = kinds.groupBy(*features).agg(F.sum("people").alias("people"), F.sum(F.col("people") * F.col("p")).alias("flagged"))
    if (points.agg(F.sum("people")).first()[0] or 0) <= NEAREST:
        points = points.limit(0)
    around = people_around(points, features, grid, f"{root}/rounds", replace)
    others = (F.col("around_flagged") - F.col("p")) / (F.col("around") - 1)
    mean = lambda value: F.sum(F.col("people") * value) / F.sum("people")
    return (kinds.join(around, features).withColumn("others", others).groupBy(group)
            .agg(F.sum("people").alias("n"), (100 * mean(F.col("p"))).alias("selection_pct"), (100 * mean(F.col("others"))).alias("neighbour_selection_pct"),
                 (1 - mean(F.abs(F.col("p") - F.col("others")))).alias("consistency")))

"""Comparisons beyond the two stored race values: any two selectors, people alike, recovered races, outcome sources.

Each starts with one aggregation of the table that Spark combines inside its
tasks, and ends with a global aggregation, so an empty table still gives every
row of the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairscope.functions import CELLS, pct, ratio, utc_date, weighted_count
from fairscope.operators.cohort import in_groups, known_outcome, outcome_expr, prediction_expr, recode, selects
from fairscope.operators.confusion import confusion_counts
from fairscope.operators.metrics import REPORT_METRICS, SIDES, between_group_metrics
from fairscope.spec import AuditSpec, COMPAS_SPEC

COUNTS = [*CELLS, "n"]
# The race groups of the screening form.
RACES = ["African-American", "Caucasian", "Hispanic", "Other", "Asian", "Native American"]


def metric_rows(names) -> Column:
    """An array of (metric, value) from columns named like the metrics."""
    return F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])


def selector_report(view: DataFrame, comparisons: dict[str, tuple[dict, dict]]) -> DataFrame:
    """The between-group metrics of each comparison of an unprivileged with a privileged selector.

    The view is counted once per combination of the selectors' columns; all
    comparisons come from those few rows.
    """
    columns = sorted({column for pair in comparisons.values() for selector in pair for column in selector})
    sums, rows = [], []
    for i, (name, pair) in enumerate(comparisons.items()):
        for side, selector in zip(SIDES, pair, strict=True):
            sums += [weighted_count(F.col(c), selects(selector)).alias(f"{c}_{side}_{i}") for c in COUNTS]
        rows.append(F.struct(F.lit(name).alias("comparison"),
                             *[F.col(f"{c}_{side}_{i}").alias(f"{c}_{side}") for side in SIDES for c in COUNTS]))
    sides = confusion_counts(view, columns).agg(*sums).select(F.inline(F.array(*rows)))
    metrics = between_group_metrics(sides, REPORT_METRICS, by=["comparison", "n_u", "n_p"])
    return (metrics.select("comparison", "n_u", "n_p", F.inline(metric_rows(REPORT_METRICS)))
            .select("comparison", "metric", "n_u", "n_p", "value"))


def like_for_like_gap(view: DataFrame, alike: list[str], spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per outcome: the gap in high-risk predictions, raw and among people equal in the ``alike`` columns.

    A set of alike people is matched when it holds both groups; it weighs as
    much as its unprivileged people.  A NULL in ``alike`` matches nobody.
    """
    unprivileged, flagged = F.col(spec.group) == spec.unprivileged, F.col("p") == 1
    sets = view.groupBy("y", *alike).agg(
        F.count_if(unprivileged).alias("n_u"), F.count_if(unprivileged & flagged).alias("flagged_u"),
        F.count_if(~unprivileged).alias("n_p"), F.count_if(~unprivileged & flagged).alias("flagged_p"))
    matched = (F.col("n_u") > 0) & (F.col("n_p") > 0)
    for column in alike:
        matched = matched & F.col(column).isNotNull()
    excess = F.col("flagged_u") - F.col("n_u") * ratio("flagged_p", "n_p")
    sums, rows = [], []
    for y in (0, 1):
        here = F.col("y") == y
        sums += [weighted_count(F.col(c), here).alias(f"{c}_{y}") for c in ("n_u", "flagged_u", "n_p", "flagged_p")]
        sums += [weighted_count(F.col("n_u"), here & matched).alias(f"matched_u_{y}"),
                 F.sum(F.when(here & matched, excess)).alias(f"excess_{y}")]
        rows.append(F.struct(
            F.lit(y).alias(spec.label), F.col(f"n_u_{y}").alias("n_u"), F.col(f"matched_u_{y}").alias("matched_u"),
            (pct(f"flagged_u_{y}", f"n_u_{y}") - pct(f"flagged_p_{y}", f"n_p_{y}")).alias("raw_gap_pp"),
            pct(f"excess_{y}", f"matched_u_{y}").alias("adjusted_gap_pp")))
    return sets.agg(*sums).select(F.inline(F.array(*rows)))


def read_race(column: str) -> Column:
    """The race group meant by a stored value, whatever its case, outer white space or hyphen; else NULL."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), r"[\s-]", " ")
    return recode(plain, {race.lower().replace("-", " "): race for race in RACES})


def recovered_race_report(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Group sizes and between-group metrics with exact race values and with recovered ones.

    A row whose race can't be read takes the one group that the person's other
    rows name.  Rows are counted per person first (combined inside the tasks,
    which also covers the many rows without a person), so the table is read
    and shuffled once.
    """
    rows = df.select("person_id", spec.group, read_race(spec.group).alias("known"), spec.label,
                     outcome_expr(spec).alias("y"), prediction_expr(spec).alias("p"))
    kinds = {"unread": F.col("known").isNull()}
    for side, group in zip(SIDES, spec.groups, strict=True):
        kinds |= {f"read_{side}": F.col("known") == group, f"exact_{side}": F.col(spec.group) == group}
    people = rows.groupBy("person_id").agg(
        F.min("known").alias("least"), F.max("known").alias("most"),
        *[F.count_if(known_outcome(spec) & kind & (F.col("y") == y) & (F.col("p") == p)).alias(f"{cell}_{name}")
          for name, kind in kinds.items() for cell, (y, p) in CELLS.items()])
    own = F.when(F.col("person_id").isNotNull() & (F.col("least") == F.col("most")), F.col("least"))
    sums = []
    for side, group in zip(SIDES, spec.groups, strict=True):
        for cell in CELLS:
            sums += [weighted_count(F.col(f"{cell}_exact_{side}")).alias(f"{cell}_{side}_exact"),
                     weighted_count(F.col(f"{cell}_read_{side}") + F.when(own == group, F.col(f"{cell}_unread")).otherwise(0))
                     .alias(f"{cell}_{side}_recovered")]
    versions = F.array(*[F.struct(F.lit(v).alias("version"), *[F.col(f"{c}_{s}_{v}").alias(f"{c}_{s}") for s in SIDES for c in CELLS])
                         for v in ("exact", "recovered")])
    sides = people.agg(*sums).select(F.inline(versions))
    for side in SIDES:
        sides = sides.withColumn(f"n_{side}", sum(F.col(f"{c}_{side}") for c in CELLS))
    sized = between_group_metrics(sides, REPORT_METRICS, by=["version", F.col("n_u").alias("rows_u"), F.col("n_p").alias("rows_p")])
    values = sized.select("version", F.inline(metric_rows(["rows_u", "rows_p", *REPORT_METRICS])))
    return values.groupBy("metric").agg(*[F.max(F.when(F.col("version") == v, F.col("value"))).alias(f"{v}_value")
                                          for v in ("exact", "recovered")])


def source_agreement(assessments: DataFrame, updates: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per race and pair of sources: how often both report the same outcome for a screening, and Cohen's kappa.

    A screening has at most one outcome per source, so its pairs are few.
    """
    latest = (updates.where(F.col("source").isNotNull() & F.col("two_year_recid").isin(0, 1))
              .groupBy("assessment_id", "source")
              .agg(F.max(F.struct("observed_at", "update_id", "two_year_recid")).alias("last")))
    told = latest.groupBy("assessment_id").agg(
        F.array_sort(F.collect_list(F.struct("source", F.col("last.two_year_recid").alias("y")))).alias("told"))
    races = (assessments.groupBy("assessment_id").agg(F.max(F.struct("extracted_at", spec.group)).alias("last"))
             .select("assessment_id", F.col("last")[spec.group].alias(spec.group)).where(F.col(spec.group).isin(*spec.groups)))
    pairs = (told.where(F.size("told") > 1).join(races, "assessment_id")
             .select(spec.group, "told", F.posexplode("told").alias("place", "a"))
             .select(spec.group, "a", F.explode(F.slice("told", F.col("place") + 2, F.size("told"))).alias("b")))
    n, a, b = F.col("screenings"), F.col("a_yes"), F.col("b_yes")
    observed, share_a, share_b = ratio("agree", n), ratio(a, n), ratio(b, n)
    expected = share_a * share_b + (1 - share_a) * (1 - share_b)
    constant = ((a == n) & (b == n)) | ((a == 0) & (b == 0))
    return (pairs.groupBy(spec.group, F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b"))
            .agg(F.count(F.lit(1)).alias("screenings"), F.count_if(F.col("a.y") == 1).alias("a_yes"),
                 F.count_if(F.col("b.y") == 1).alias("b_yes"), F.count_if(F.col("a.y") == F.col("b.y")).alias("agree"))
            .select(spec.group, "source_a", "source_b", "screenings", pct(a, n).alias("a_recid_pct"), pct(b, n).alias("b_recid_pct"),
                    pct("agree", n).alias("agree_pct"), F.when(~constant, (observed - expected) / (1 - expected)).alias("kappa")))


def unknown_outcome_report(current: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """``metric``, ``known_value``, ``all_value``: the audit of rows with a known outcome, and one that speaks for all rows.

    In the second a known row stands for all rows of its kind: the same group, prediction and UTC year of screening.
    """
    p, known = prediction_expr(spec), known_outcome(spec)
    kinds = current.where(in_groups(spec)).groupBy(spec.group, p.alias("p"), F.year(utc_date("screened_at")).alias("year"),
                                                   F.when(known, outcome_expr(spec)).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    # Windows over a few rows per kind.
    kind = Window.partitionBy(spec.group, "p", "year")
    weight = F.sum("n").over(kind) / F.sum(F.when(F.col("y").isNotNull(), F.col("n"))).over(kind)
    weighed = kinds.withColumn("all", F.col("n") * weight).withColumn("known", F.col("n").cast("double")).where("y is not null")
    sides = {"u": F.col(spec.group) == spec.unprivileged, "p": F.col(spec.group) == spec.privileged}
    cells = {f"{name}_{side}": cond & (F.col("y") == a) & (F.col("p") == b) for side, cond in sides.items() for name, (a, b) in CELLS.items()}
    cells |= {f"n_{side}": cond for side, cond in sides.items()}
    total = lambda w, cond: F.coalesce(F.sum(F.when(cond, F.col(w))), F.lit(0.0))
    counts = weighed.agg(*[F.struct(F.lit(w).alias("counted"), *[total(w, cond).alias(name) for name, cond in cells.items()]).alias(w) for w in ("known", "all")])
    metrics = between_group_metrics(counts.select(F.inline(F.array("known", "all"))), REPORT_METRICS, ["counted", "n_u", "n_p"])
    names = {"n_u": "rows_u", "n_p": "rows_p"} | {n: n for n in REPORT_METRICS}
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).alias("value")) for c, name in names.items()])
    value = lambda which: F.max(F.when(F.col("counted") == which, F.col("value"))).alias(f"{which}_value")
    return metrics.select("counted", F.inline(pairs)).groupBy("metric").agg(value("known"), value("all"))

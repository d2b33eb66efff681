"""Cohort selection, encodings, validation and the whole-cohort profile.

The audit keeps rows whose group is exactly one of the two audited values (as
stored: other spellings are out) and, for metrics, whose outcome is 0 or 1.
``audit_view`` reduces a screening table to the four roles every metric needs:
group, outcome ``y``, score ``s`` and prediction ``p``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.functions import WEIGHT, high_risk, pct, row_weight, weighted_count
from fairscope.spec import AuditSpec, COMPAS_SPEC

# Display labels of the observed outcome, as the audit's figures print them.
OUTCOME_LABELS = {0: "No Reincidió", 1: "Reincidió"}

# The numeric columns of the labelled audit view, in order.
NUMERIC_VIEW_COLUMNS = [
    "race_binary", "sex_binary", "age", "juv_fel_count", "juv_misd_count",
    "juv_other_count", "priors_count", "two_year_recid", "predicted_high_risk",
]

FEATURE_COLUMNS = ["age", "juv_fel_count", "juv_misd_count", "juv_other_count", "priors_count"]

# Source columns the audit selects before deriving its own.
SELECTED_COLUMNS = [
    "sex", "age", "race", "juv_fel_count", "juv_misd_count", "juv_other_count",
    "priors_count", "c_charge_degree", "two_year_recid", "decile_score", "score_text",
]
DERIVED_COLUMNS = ["sex_original", "race_original", "two_year_recid_label", "predicted_high_risk"]


def in_groups(spec: AuditSpec = COMPAS_SPEC):
    return F.col(spec.group).isin(spec.unprivileged, spec.privileged)


def known_outcome(spec: AuditSpec = COMPAS_SPEC):
    return F.col(spec.label).isin(0, 1)


def filter_cohort(df: DataFrame, spec: AuditSpec = COMPAS_SPEC, require_outcome: bool = True) -> DataFrame:
    """Rows of the two audited groups; with ``require_outcome`` also a 0/1 outcome."""
    cond = in_groups(spec)
    if require_outcome:
        cond = cond & known_outcome(spec)
    return df.where(cond)


def outcome_expr(spec: AuditSpec = COMPAS_SPEC):
    """y = 1 for the positive outcome, 0 for the other known one."""
    return F.when(F.col(spec.label) == spec.positive_label, 1).otherwise(0)


def prediction_expr(spec: AuditSpec = COMPAS_SPEC):
    """p = 1 for a score at or above the threshold (flipped with the outcome)."""
    p = high_risk(spec.score, spec.threshold)
    return (F.lit(1) - p) if spec.positive_label == 0 else p


def audit_view(df: DataFrame, spec: AuditSpec = COMPAS_SPEC, keep=(), require_outcome: bool = True) -> DataFrame:
    """The labelled view ``(group, y, s, p, *keep)`` of the cohort.

    ``s`` is the score with NaN as NULL, so averages and quantiles skip it.
    """
    s = F.col(spec.score)
    if isinstance(df.schema[spec.score].dataType, (T.DoubleType, T.FloatType)):
        s = F.nanvl(s, F.lit(None).cast("double"))
    keep = [*keep, WEIGHT] if WEIGHT in df.columns and WEIGHT not in keep else list(keep)
    return filter_cohort(df, spec, require_outcome).select(
        *[F.col(c) for c in keep],
        F.col(spec.group),
        outcome_expr(spec).alias("y"),
        s.alias("s"),
        prediction_expr(spec).alias("p"),
    )


def selects(selector):
    """Condition of a group selector: a dict ``{column: value}`` (all must hold) or a list of such dicts (any may hold)."""
    selectors = [selector] if isinstance(selector, dict) else list(selector)
    cond = F.lit(False)
    for one in selectors:
        part = F.lit(True)
        for column, value in one.items():
            part = part & (F.col(column) == value)
        cond = cond | part
    return cond


def slice_group(df: DataFrame, selector) -> DataFrame:
    """Rows matching a group selector."""
    return df.where(selects(selector))


def encode_binary(col, one, zero):
    """1 for ``one``, 0 for ``zero``, NULL for anything else."""
    return recode(col, {one: 1, zero: 0}).cast("int")


def recode(col, mapping: dict):
    """``Series.map``-style lookup: unmapped values become NULL."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return expr


def prepare_cohort(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """One row per cohort row (repeats and unknown outcomes kept) with encodings.

    race_binary is 1 for the privileged group and 0 for the unprivileged one;
    sex keeps only exact 'Male' / 'Female'; the label text names the outcome.
    """
    sex = F.col("sex")
    return filter_cohort(df, spec, require_outcome=False).select(
        F.col("assessment_id"),
        F.col(spec.group).alias("race"),
        recode(F.col(spec.group), {spec.privileged: 1, spec.unprivileged: 0}).cast("int").alias("race_binary"),
        recode(sex, {"Male": "Male", "Female": "Female"}).alias("sex"),
        recode(sex, {"Male": 1, "Female": 0}).cast("int").alias("sex_binary"),
        *[F.col(c) for c in ["age", "juv_fel_count", "juv_misd_count", "juv_other_count", "priors_count"]],
        F.col(spec.label).alias("two_year_recid"),
        recode(F.col(spec.label), {1: OUTCOME_LABELS[1], 0: OUTCOME_LABELS[0]}).alias("two_year_recid_label"),
        F.col(spec.score).alias("decile_score"),
        high_risk(spec.score, spec.threshold).alias("predicted_high_risk"),
    )


def numeric_view(cohort: DataFrame) -> DataFrame:
    """The nine numeric columns of a prepared cohort, in the audit's order."""
    return cohort.select(*NUMERIC_VIEW_COLUMNS)


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type name and whether it is numeric.

    This reads only the schema; no job runs.
    """
    spark = df.sparkSession
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), isinstance(f.dataType, T.NumericType))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "column_name string, position int, spark_type string, is_numeric boolean"
    return spark.createDataFrame(rows, schema)


def feature_null(df: DataFrame):
    """True when any feature is NULL; a summary table may carry this flag precomputed."""
    if "feature_null" in df.columns:
        return F.col("feature_null")
    return F.greatest(*[F.col(c).isNull().cast("int") for c in FEATURE_COLUMNS]) == 1


def cohort_summary(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """The cohort (unknown outcomes included) collapsed to one weighted row per distinct
    (group, sex, outcome, score, feature_null).

    Every count-based audit table can be computed from this summary exactly as
    from the rows, because each row carries its multiplicity ``w``.  It has at
    most a few thousand rows whatever the input size, so one scan of the
    screening table feeds the whole audit.
    """
    return (filter_cohort(df, spec, require_outcome=False)
            .groupBy(spec.group, "sex", spec.label, spec.score, feature_null(df).alias("feature_null"))
            .agg(F.count(F.lit(1)).alias(WEIGHT)))


def validate_dataset(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Counts of cohort rows that break the labelled dataset's rules, in one pass.

    A labelled dataset needs a 0/1 label, a mapped sex encoding, features and a
    score in 1..10 on every row; each fault is counted separately and
    ``valid_rows`` counts rows with none.
    """
    label = F.col(spec.label)
    score = F.col(spec.score)
    faults = {
        "label_null": label.isNull(),
        "label_invalid": label.isNotNull() & ~label.isin(0, 1),
        "sex_unmapped": F.col("sex").isNull() | ~F.col("sex").isin("Male", "Female"),
        "feature_null": feature_null(df),
        "score_null": score.isNull(),
        "score_out_of_range": score.isNotNull() & ~score.between(1, 10),
    }
    any_fault = F.lit(False)
    for cond in faults.values():
        any_fault = any_fault | cond
    w = row_weight(df)
    cohort = filter_cohort(df, spec, require_outcome=False)
    return cohort.agg(
        weighted_count(w).alias("rows"),
        *[weighted_count(w, cond).alias(name) for name, cond in faults.items()],
        weighted_count(w, ~any_fault).alias("valid_rows"),
    )


def dataset_shape(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Rows of the prepared cohort and its column count (11 selected + 4 derived)."""
    width = len(SELECTED_COLUMNS) + len(DERIVED_COLUMNS)
    return filter_cohort(df, spec, require_outcome=False).agg(
        weighted_count(row_weight(df)).alias("rows"), F.lit(width).cast("int").alias("columns"))


def distinct_groups(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """The audited group values present in the cohort."""
    return filter_cohort(df, spec, require_outcome=False).select(spec.group).distinct()


def score_range(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Smallest and largest stored score over the cohort (NULL when none)."""
    return filter_cohort(df, spec, require_outcome=False).agg(
        F.min(spec.score).alias("min_score"), F.max(spec.score).alias("max_score"))


def overall_selection_rate(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Percent of all cohort rows (unknown outcomes included) predicted high risk."""
    w = row_weight(df)
    flagged = high_risk(spec.score, spec.threshold) == 1
    return filter_cohort(df, spec, require_outcome=False).agg(
        pct(weighted_count(w, flagged), F.sum(w)).alias("selection_rate_pct"))


def outcome_coverage(df: DataFrame, spec: AuditSpec = COMPAS_SPEC) -> DataFrame:
    """Per group: rows with a known (0/1), missing or invalid outcome."""
    label = F.col(spec.label)
    w = row_weight(df)
    return (filter_cohort(df, spec, require_outcome=False)
            .groupBy(spec.group)
            .agg(weighted_count(w).alias("rows"),
                 weighted_count(w, label.isin(0, 1)).alias("known"),
                 weighted_count(w, label.isNull()).alias("missing"),
                 weighted_count(w, label.isNotNull() & ~label.isin(0, 1)).alias("invalid"))
            .withColumn("known_pct", pct("known", "rows")))

"""Every runnable job by name, for the command line and for scripting."""

from __future__ import annotations

from fairscope.plans import (
    audit_jobs, audit_runs, comparison_jobs, continuous_jobs, delivery_jobs, extract_jobs, history_jobs, inference_jobs, score_jobs,
    segment_jobs, stream_jobs,
)

_MODULES = [audit_jobs, score_jobs, segment_jobs, delivery_jobs, extract_jobs, audit_runs, stream_jobs,
            inference_jobs, comparison_jobs, history_jobs, continuous_jobs]


def jobs() -> dict:
    """Name -> function ``(spark, base_dir) -> DataFrame`` for every public job."""
    found = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", None) == module.__name__:
                code = getattr(value, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir"):
                    found[name] = value
    for name in ("disparate_impact_labels", "statistical_parity_difference", "mean_difference",
                 "equal_opportunity_difference", "average_odds_difference", "disparate_impact_predictions"):
        found[name] = getattr(audit_jobs, name)
    return dict(sorted(found.items()))

"""The roles of an audit: which columns hold the group, outcome and score."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class AuditSpec:
    """Names the columns and values an audit works on.

    ``positive_label`` is the outcome value counted as a positive (``y = 1``).
    On recidivism data the positive class is *reoffended*, so a disparate
    impact above one means the unprivileged group is flagged more often.
    Choosing ``positive_label = 0`` flips both the outcome and the prediction.
    """

    group: str = "race"
    label: str = "two_year_recid"
    score: str = "decile_score"
    threshold: float = 5
    positive_label: int = 1
    unprivileged: str = "African-American"
    privileged: str = "Caucasian"

    def swapped(self) -> "AuditSpec":
        """The same audit with the privileged and unprivileged groups exchanged."""
        return replace(self, unprivileged=self.privileged, privileged=self.unprivileged)

    def with_threshold(self, threshold: float) -> "AuditSpec":
        return replace(self, threshold=threshold)

    @property
    def groups(self) -> tuple[str, str]:
        return (self.unprivileged, self.privileged)


# The screening audit: African-American defendants as the unprivileged group,
# Caucasian as the privileged one, "high risk" from decile 5 upwards.
COMPAS_SPEC = AuditSpec()

"""fairscope: group-fairness auditing of risk scores on Apache Spark.

Every operator takes and returns a Spark ``DataFrame`` built from Spark's own
expressions, so the same audit runs on a laptop sample or on a cluster-sized
screening table.  The audit is described by an :class:`AuditSpec` naming the
group column, the observed outcome, the score and the decision threshold.
"""

from fairscope.spec import AuditSpec, COMPAS_SPEC

__all__ = ["AuditSpec", "COMPAS_SPEC"]
__version__ = "0.1.0"

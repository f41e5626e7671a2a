"""Validate a list submitted for publication against the source claims."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimcloak.operators.counts import count_people
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.scratch import materialize


@dataclass(frozen=True)
class Audit:
    """The result of a submission audit: a pass/fail flag and one row per finding."""

    passed: bool
    findings: DataFrame


def audit_submission(
    submission: DataFrame,
    records: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    reporter: Reporter = CONSOLE_REPORTER,
) -> Audit:
    """Recompute counts and report a submission's policy violations, wrong counts and missing rows.

    Args:
        submission: A DataFrame with `tin` and `cnt_bene_id`. An identifier with conflicting
            counts is checked once per distinct count.
        records: The source records to validate against.
        policy: The disclosure policy that the submission must satisfy.
        reporter: Receives the pass/fail summary.
    """
    submitted_counts = submission.select(
        "tin", col("cnt_bene_id").alias("submitted_cnt"), lit(True).alias("submitted")
    ).distinct()
    expected_counts = count_people(records).withColumnRenamed("cnt_bene_id", "true_cnt")
    violation = (
        when(policy.is_sentinel(), "sentinel")
        .when(~policy.is_large("true_cnt"), "too_small")
        .when(~col("submitted_cnt").eqNullSafe(col("true_cnt")), "wrong_count")
    )
    finding = when(col("submitted"), violation).when(
        policy.is_listed("true_cnt"), "missing"
    )
    findings = materialize(
        submitted_counts.join(expected_counts, "tin", "full")
        .fillna({"true_cnt": 0})
        .select("tin", finding.alias("finding"), "submitted_cnt", "true_cnt")
        .where(col("finding").isNotNull()),
        "findings",
    )
    finding_count = findings.count()
    reporter.note(
        f"Audit failed with {finding_count} findings."
        if finding_count
        else "Audit passed."
    )
    return Audit(passed=not finding_count, findings=findings)

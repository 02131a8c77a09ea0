"""Access-audit jobs over login requests and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.codes import DEFAULT_CODES
from wardwatch.operators import access as acc
from wardwatch.plans.common import tables_of, write_table
from wardwatch.sources.params import query_with_params


def parse_login_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed requests with status; the credential is dropped from the output."""
    return acc.parse_login_requests(tables_of(spark, source_dir).requests).drop("credential")


def access_audit(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write one outcome per attempt to a table and return it read back."""
    t = tables_of(spark, source_dir)
    return write_table(acc.access_audit(t.requests, t.users), path, "access-audit")


def audit_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit as a lazy DataFrame, for jobs that aggregate it further."""
    t = tables_of(spark, source_dir)
    return acc.access_audit(t.requests, t.users)


def authorized_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables_of(spark, source_dir)
    return acc.authorized_attempts(t.requests, t.users)


def group_membership_check(
    spark: SparkSession, source_dir: str, group: int = DEFAULT_CODES.checked_group
) -> DataFrame:
    t = tables_of(spark, source_dir)
    return acc.group_membership_check(t.requests, t.users, group)


LOOKUP_ACCOUNT_SQL = """
SELECT user_name, group_code
FROM {users}
WHERE user_name = :name AND array_contains(:groups, group_code)
"""


def lookup_account(
    spark: SparkSession,
    source_dir: str,
    name: str = "frontdesk.shared",
    groups: tuple[int, ...] = DEFAULT_CODES.allowed_groups,
) -> DataFrame:
    """Accounts with an exact name in a set of groups; values bound as parameters."""
    users = tables_of(spark, source_dir).users
    return query_with_params(
        spark, LOOKUP_ACCOUNT_SQL, frames={"users": users}, name=name, groups=list(groups)
    )


def first_account_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.first_account_per_name(tables_of(spark, source_dir).users)


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.duplicate_accounts(tables_of(spark, source_dir).users)


def audit_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.outcome_counts(audit_frame(spark, source_dir))


def refused_attempts_by_hour(
    spark: SparkSession, source_dir: str, min_refusals: int = 5
) -> DataFrame:
    return acc.refused_attempts_by_hour(audit_frame(spark, source_dir), min_refusals)


def top_refused_users(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    return acc.top_refused_users(audit_frame(spark, source_dir), limit)


def accepted_after_refusals(
    spark: SparkSession, source_dir: str, min_refusals: int = 3
) -> DataFrame:
    """Accepted logins after a run of refused ones, from the written audit."""
    return acc.accepted_after_refusals(access_audit(spark, source_dir), min_refusals)


def account_review(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    t = tables_of(spark, source_dir)
    return acc.account_review(t.requests, t.users, days)

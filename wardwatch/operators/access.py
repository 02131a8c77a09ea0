"""Bulk audit of login requests against the accounts table.

A login request carries a JSON body with ``username`` and ``password``. The audit gives
every request one outcome, the first that applies:

* ``INVALID_BODY``   the body is not a JSON object with at least one member
* ``MISSING_INPUT``  the name or the password is missing, not a string, or empty
* ``OK``             an account has that exact name and credential and an allowed group
* ``UNKNOWN_USER``   no account has that name
* ``BAD_CREDENTIAL`` no account with that name has that credential
* ``GROUP_DENIED``   the lowest group code among the name's accounts is NULL or not allowed
* ``UNDETERMINED``   none of these (possible only with duplicate names)

Text compares exactly (case, spaces, Unicode form). Passwords are compared with the
stored credential and never written out.

Accounts are reduced before the join to one row per name and one row per (name,
credential), so each request joins at most one row of each and nothing multiplies.
Requests repeated with the same id are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.joins import left_lookup
from wardwatch.operators.running import running

REFUSED_OUTCOMES = ("UNKNOWN_USER", "BAD_CREDENTIAL", "GROUP_DENIED", "UNDETERMINED")

_FIELDS = "username VARIANT, password VARIANT, __corrupt STRING"
# Strict JSON: single-quoted strings are not JSON; a body Spark cannot parse strictly
# lands in the corrupt-record column.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "__corrupt",
}


def _string_member(parsed: Column, key: str) -> Column:
    """The member as a decoded string; NULL when absent, JSON null or not a string."""
    value = parsed.getField(key)
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string")
    )


def parse_login_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct attempt_id with user_name, credential and status.

    A body is valid when it is JSON whose top level is an object with at least one
    member. The name is the value of the key spelled exactly ``username`` (the last one
    if it repeats), unchanged. ``status`` is INVALID_BODY, MISSING_INPUT or NULL. The
    ``credential`` column is internal: drop it before writing anything out.

    Rows repeating an attempt_id are copies, so bodies are parsed first and the narrow
    parsed rows de-duplicated with a hash aggregate: the long bodies never reach a
    shuffle, and nothing is sorted.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    parsed = F.from_json(body, _FIELDS, _JSON_OPTIONS)
    # The syntax alone: a value that cannot be held (an object that repeats a key) is still
    # JSON. Readers stop at the end of the first value, so text after it is found by reading
    # the body as the first of two list elements.
    syntax = F.from_json(body, "__none STRING, __corrupt STRING", _JSON_OPTIONS)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",1]"))) == 2
    valid = (
        keys.isNotNull()
        & (F.size(keys) > 0)
        & syntax.isNotNull()
        & syntax.getField("__corrupt").isNull()
        & F.coalesce(alone, F.lit(False))
    )
    with_fields = requests.select(
        "attempt_id",
        "received_at",
        valid.alias("__valid"),
        parsed.alias("__parsed"),
    ).select(
        "attempt_id",
        "received_at",
        "__valid",
        F.when(F.col("__valid"), _string_member(F.col("__parsed"), "username")).alias("user_name"),
        F.when(F.col("__valid"), _string_member(F.col("__parsed"), "password")).alias("credential"),
    )
    missing = (
        F.col("user_name").isNull()
        | (F.col("user_name") == "")
        | F.col("credential").isNull()
        | (F.col("credential") == "")
    )
    status = F.when(~F.col("__valid"), F.lit("INVALID_BODY")).when(missing, F.lit("MISSING_INPUT"))
    return with_fields.select(
        "attempt_id", "received_at", "user_name", "credential", status.alias("status")
    ).distinct()


def account_names(users: DataFrame) -> DataFrame:
    """One row per exact user name: the lowest non-NULL group code and account count."""
    return users.groupBy("user_name").agg(
        F.min("group_code").alias("group_code"), F.count(F.lit(1)).alias("accounts")
    )


def account_credentials(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One row per (user_name, credential) with the lowest allowed group code, if any."""
    allowed = F.col("group_code").isin(*codes.allowed_groups)
    return (
        users.where(F.col("credential").isNotNull())
        .groupBy("user_name", "credential")
        .agg(F.min(F.when(allowed, F.col("group_code"))).alias("allowed_group"))
    )


def classify_attempts(
    attempts: DataFrame, users: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Give parsed attempts their outcome and, when OK, the group code.

    ``attempts`` has attempt_id, received_at, user_name, credential and status, one row
    per attempt. Attempts with a status skip both lookups.
    """
    names = account_names(users).select(
        F.col("user_name").alias("__name"),
        F.col("group_code").alias("__lowest_group"),
        F.lit(True).alias("__known"),
    )
    creds = account_credentials(users, codes).select(
        F.col("user_name").alias("__cname"),
        F.col("credential").alias("__cred"),
        "allowed_group",
        F.lit(True).alias("__cred_ok"),
    )
    skip = F.col("status").isNotNull()
    joined = left_lookup(attempts, creds, ["user_name", "credential"], ["__cname", "__cred"], skip)
    joined = left_lookup(joined, names, "user_name", "__name", skip)
    lowest_allowed = F.col("__lowest_group").isin(*codes.allowed_groups)
    outcome = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("allowed_group").isNotNull(), F.lit("OK"))
        .when(F.col("__known").isNull(), F.lit("UNKNOWN_USER"))
        .when(F.col("__cred_ok").isNull(), F.lit("BAD_CREDENTIAL"))
        .when(F.col("__lowest_group").isNull() | ~lowest_allowed, F.lit("GROUP_DENIED"))
        .otherwise(F.lit("UNDETERMINED"))
    )
    return joined.select(
        "attempt_id",
        "received_at",
        "user_name",
        outcome.alias("outcome"),
        F.when(F.col("status").isNull(), F.col("allowed_group")).cast("int").alias("group_code"),
    )


def access_audit(
    requests: DataFrame, users: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """One outcome per distinct attempt; no credential in the output."""
    return classify_attempts(parse_login_requests(requests), users, codes)


def authorized_attempts(
    requests: DataFrame, users: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Attempts whose outcome is OK, with the lowest allowed matching group code."""
    return access_audit(requests, users, codes).where(F.col("outcome") == "OK").select(
        "attempt_id", "user_name", "group_code"
    )


def group_membership_check(
    requests: DataFrame, users: DataFrame, group: int = DEFAULT_CODES.checked_group
) -> DataFrame:
    """Whether each attempt's name and credential match an account of one group."""
    members = (
        users.where((F.col("group_code") == group) & F.col("credential").isNotNull())
        .select(F.col("user_name").alias("__m_name"), F.col("credential").alias("__m_cred"))
        .distinct()
        .withColumn("__member", F.lit(True))
    )
    attempts = parse_login_requests(requests)
    joined = left_lookup(
        attempts,
        members,
        ["user_name", "credential"],
        ["__m_name", "__m_cred"],
        skip=F.col("status").isNotNull(),
    )
    return joined.select("attempt_id", F.coalesce(F.col("__member"), F.lit(False)).alias("in_group"))


def first_account_per_name(users: DataFrame) -> DataFrame:
    """One row per exact user name: lowest non-NULL group code and number of accounts."""
    return account_names(users).select("user_name", "group_code", "accounts")


def first_account_rows(users: DataFrame) -> DataFrame:
    """One whole account row per exact user name, chosen deterministically.

    Where a single lookup would take an arbitrary row among duplicate names, this takes
    the row with the lowest non-NULL group code (ties by credential), so the choice
    never depends on storage order. The credential stays inside; drop it before output.
    """
    from wardwatch.operators.shape import first_match

    return first_match(
        users, ["user_name"], [F.col("group_code").isNull(), F.col("group_code")]
    )


def duplicate_accounts(users: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """User names held by two or more accounts, with their distinct group codes."""
    codes_sorted = F.array_sort(F.collect_set("group_code"))
    allowed = F.array(*[F.lit(g) for g in codes.allowed_groups])
    return (
        users.groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("accounts"), codes_sorted.alias("group_codes"))
        .where(F.col("accounts") >= 2)
        .select(
            "user_name",
            "accounts",
            "group_codes",
            F.arrays_overlap(F.col("group_codes"), allowed).alias("any_allowed"),
        )
    )


def outcome_counts(audit: DataFrame) -> DataFrame:
    """Number of audited attempts per outcome."""
    return audit.groupBy("outcome").agg(F.count(F.lit(1)).alias("attempts"))


def refused(audit: DataFrame) -> DataFrame:
    """Refused attempts with a user name."""
    return audit.where(F.col("outcome").isin(*REFUSED_OUTCOMES) & F.col("user_name").isNotNull())


def refused_attempts_by_hour(audit: DataFrame, min_refusals: int = 5) -> DataFrame:
    """(user_name, clock hour) pairs with at least ``min_refusals`` refused attempts."""
    return (
        refused(audit)
        .groupBy("user_name", F.date_trunc("hour", "received_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("refusals"))
        .where(F.col("refusals") >= min_refusals)
    )


def top_refused_users(audit: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` names with the most refused attempts, ties by code-point order.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its best
    ``limit`` rows); numbering then runs over those few rows only.
    """
    counts = refused(audit).groupBy("user_name").agg(F.count(F.lit(1)).alias("refusals"))
    top = counts.orderBy(F.desc("refusals"), F.asc("user_name")).limit(limit)
    position = F.row_number().over(Window.orderBy(F.desc("refusals"), F.asc("user_name")))
    return top.select(position.cast("int").alias("position"), "user_name", "refusals")


def accepted_after_refusals(audit: DataFrame, min_refusals: int = 3) -> DataFrame:
    """Accepted attempts that end a run of at least ``min_refusals`` refused ones.

    A run is all refused attempts of one exact user name since its previous accepted one,
    in the order of time, ties by attempt_id. Attempts without a readable name or password
    neither lengthen nor break it. ``first_refused_at`` is when the run began.
    """
    accepted = F.col("outcome") == "OK"
    attempts = audit.where(
        F.col("user_name").isNotNull() & F.col("outcome").isin("OK", *REFUSED_OUTCOMES)
    ).select("attempt_id", "user_name", "received_at", accepted.alias("accepted"))
    # A run and the attempt that ends it have the same number of accepted ones before them.
    numbered = running(
        attempts,
        ["user_name"],
        ["received_at", "attempt_id"],
        F.col("accepted").cast("long"),
        "run",
        before=True,
    )
    ending = F.when(F.col("accepted"), F.struct("attempt_id", "received_at"))
    return (
        numbered.groupBy("user_name", "run")
        .agg(
            F.max(ending).alias("ending"),
            F.count_if(~F.col("accepted")).alias("refusals"),
            F.min(F.when(~F.col("accepted"), F.col("received_at"))).alias("first_refused_at"),
        )
        .where(F.col("ending").isNotNull() & (F.col("refusals") >= min_refusals))
        .select("ending.attempt_id", "user_name", "ending.received_at", "refusals", "first_refused_at")
    )


def sharing_names(users: DataFrame) -> DataFrame:
    """User names with a credential that another name has too; no credential in the output."""
    held = users.where("credential IS NOT NULL AND credential <> ''").select("user_name", "credential")
    shared = (
        held.groupBy("credential")
        .agg(F.min("user_name").alias("first"), F.max("user_name").alias("last"))
        .where("first <> last")
        .select("credential")
    )
    return held.join(shared, "credential", "left_semi").select("user_name").distinct()


def account_review(
    requests: DataFrame, users: DataFrame, days: int = 90, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """One row per exact user name: may it log in, is it used, does it share a credential.

    ``dormant`` marks names in an allowed group without an accepted attempt in the last
    ``days`` times 24 hours before the latest request. Attempts are summed per name before
    they meet the accounts, so a busy shared account moves as one row.
    """
    names = users.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.bool_or(F.col("group_code").isin(*codes.allowed_groups)), F.lit(False)).alias("allowed"),
    )
    accepted = F.col("outcome") == "OK"
    use = (
        access_audit(requests, users, codes)
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count_if(accepted).alias("accepted"),
            F.count_if(F.col("outcome").isin(*REFUSED_OUTCOMES)).alias("refused"),
            F.max(F.when(accepted, F.col("received_at"))).alias("last_accepted_at"),
        )
    )
    sharing = sharing_names(users).withColumn("shares", F.lit(True))
    latest = requests.agg(F.max("received_at")).scalar()
    unused = F.unix_micros(latest) - F.unix_micros("last_accepted_at") > days * 86_400_000_000
    return (
        names.join(use, "user_name", "left")
        .join(sharing, "user_name", "left")
        .select(
            "user_name",
            "accounts",
            "allowed",
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("refused", F.lit(0)).cast("long").alias("refused"),
            "last_accepted_at",
            (F.col("allowed") & F.coalesce(unused, F.lit(True))).alias("dormant"),
            F.coalesce("shares", F.lit(False)).alias("shares_credential"),
        )
    )

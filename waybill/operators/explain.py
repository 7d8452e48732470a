"""Group failures by cause and suggest a remediation for each.

Error messages can contain source values, so raw messages are never included in the output. Known causes use the
static descriptions below, and unknown causes report only the message's masked pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import masked, trimmed
from waybill.literals import create_local_df


class FailureCause(NamedTuple):
    """A failure category with the regex that matches its messages, an explanation and remediation advice."""

    cause: str
    pattern: str
    retry_helps: bool
    explanation: str
    advice: str


FAILURE_CAUSES = (
    FailureCause(
        "no_message",
        r"\A\s*\z",
        True,
        "The job failed without leaving a message.",
        "Look for a lost worker in the cluster logs, then run the job again.",
    ),
    FailureCause(
        "cancelled",
        r"\bcancell?ed\b",
        True,
        "Someone stopped the job before it ended.",
        "Ask why it was stopped; running it again creates nothing twice.",
    ),
    FailureCause(
        "timeout",
        r"\btime(d )?out\b",
        True,
        "The source or the target did not answer in time.",
        "Run it again outside peak hours, or divide the work into smaller fetches.",
    ),
    FailureCause(
        "throttled",
        r"\bretry (in|after)\b|too many requests|rate limit",
        True,
        "The target turned requests away because too many arrived at once.",
        "Wait, then submit again with fewer loads in parallel.",
    ),
    FailureCause(
        "storage_full",
        r"no space left|disk full|quota exceeded",
        False,
        "The storage filled up while output was being written.",
        "Free or add space first; the half-written output is never read.",
    ),
    FailureCause(
        "object_missing",
        r"(table|view)\b.* (does not exist|not found)",
        False,
        "The statement names a table that the account cannot see.",
        "Check the name and its owner, and that the read-only account may select from it.",
    ),
    FailureCause(
        "key_unavailable",
        r"\bkey\b.* (unwrapped|decrypted)",
        False,
        "A data key could not be opened, so protected columns cannot be read or written.",
        "Restore that key version in the key store; the key inventory shows what depends on it.",
    ),
    FailureCause(
        "period_closed",
        r"period is closed",
        False,
        "The records belong to an accounting period that the target has closed.",
        "Have finance reopen the period or agree on another accounting date.",
    ),
    FailureCause(
        "value_too_long",
        r"too (long|large) for",
        False,
        "A value is longer than its field in the target.",
        "List the overlong values, shorten them in the source or the mapping, and replay.",
    ),
    FailureCause(
        "required_field_missing",
        r"required field|\Amissing \[",
        False,
        "Records lack a field that the target requires; empty text and zero count as lacking.",
        "Fill the fields, then replay only those records under a new idempotency key.",
    ),
    FailureCause(
        "unclassified",
        "",
        False,
        "The message matches no known cause; its masked shape is shown as the detail.",
        "Read the example's own message, and add a cause if it keeps coming back.",
    ),
)

_CAUSE_SCHEMA = "cause string, pattern string, retry_helps boolean, explanation string, advice string"


def explain_failures(
    failures: DataFrame,
    group_cols: Sequence[str],
    causes: Sequence[FailureCause] = FAILURE_CAUSES,
) -> DataFrame:
    """Return one row per group, cause and detail, with occurrences, first and last seen times, an example and advice.

    `failures` has failure_id, failed_at, message and `detail`, which must be null or text free of source values.
    The first matching cause applies; the last entry in `causes` is the fallback for unmatched messages.
    """
    message = F.coalesce("message", F.lit(""))
    *rules, fallback = causes
    matches = [
        F.when(message.rlike(f"(?i){rule.pattern}"), rule.cause) for rule in rules
    ]
    cause = F.coalesce(*matches, F.lit(fallback.cause))
    masked_pattern = F.regexp_replace(
        F.regexp_replace(masked(trimmed(message)), "[Xx]+", "x"), "n+", "n"
    )
    detail = F.coalesce(
        "detail", F.when(F.col("cause") == fallback.cause, masked_pattern)
    )
    summary = (
        failures.withColumn("cause", cause)
        .groupBy(*group_cols, "cause", detail.alias("detail"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("failed_at").alias("first_seen_at"),
            F.max("failed_at").alias("last_seen_at"),
            F.min("failure_id").alias("example_id"),
        )
    )
    cause_lookup = create_local_df(failures.sparkSession, causes, _CAUSE_SCHEMA)
    return summary.join(F.broadcast(cause_lookup), "cause").select(
        *summary.columns, "retry_helps", "explanation", "advice"
    )

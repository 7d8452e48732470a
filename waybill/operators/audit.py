"""Hash-chained audit entries.

An entry has chain_id, audit_id (its order in the chain), action_name, object_ref, details (JSON), prev_hash and
entry_hash. entry_hash is the SHA-256 of prev_hash, '|' and the entry's canonical JSON: keys sorted recursively,
no whitespace, number literals preserved and everything outside printable ASCII escaped.

Verifying an entry requires only the entry and the previous stored hash, so even one large chain verifies in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.chaining import (
    CHAIN_LINK_SCHEMA,
    canonical_entries,
    link_entries,
)
from waybill.operators.skew import lookup_join, with_positions

# The prev_hash of a chain's first entry.
GENESIS_HASH = "0" * 64

TRUST_SCHEMA = """
    chain_id bigint, entries bigint, trusted_entries bigint, last_trusted_id bigint, last_trusted_hash string,
    first_broken_id bigint"""

ANCHOR_SCHEMA = "chain_id bigint, anchor_date date, audit_id bigint, seq bigint, anchor_hash string, day_entries bigint"

# Matches input that Spark would not serialize as canonical JSON: escapes, non-ASCII text and exponents.
_JSON_FALLBACK_PATTERN = r"[^ -\[\]-~]|[0-9][eE][-+]?[0-9]++ *+[,\]}]"


def with_canonical_json(entries: DataFrame) -> DataFrame:
    """Add `canonical`, the JSON used to hash each entry. Details that are not a valid JSON object are treated as {}.

    Most entries are serialized in the JVM using Spark's variant type, which sorts keys. Entries that it would escape
    differently, or whose numbers it shortens, fall back to a Python UDF.
    """
    action = F.col("action_name")
    details = F.col("details")
    object_ref = F.col("object_ref")

    def build_entry_struct(content: Column) -> Column:
        return F.struct(action.alias("action"), content.alias("details"), object_ref)

    def count_non_space_bytes(text: Column) -> Column:
        return F.octet_length(F.replace(text, F.lit(" ")))

    use_fast_path = details.startswith("{") & ~F.concat_ws(
        " ", action, details, object_ref
    ).rlike(_JSON_FALLBACK_PATTERN)
    compacted = entries.withColumn(
        "_compact", F.when(use_fast_path, F.try_parse_json(details).cast("string"))
    )
    compact = F.col("_compact")
    is_lossless = (
        count_non_space_bytes(compact) == count_non_space_bytes(details)
    ) & ~F.concat_ws("", action, object_ref).contains('"')
    quoted_ref = F.coalesce(F.concat(F.lit('"'), object_ref, F.lit('"')), F.lit("null"))
    native_json = F.concat(
        F.lit('{"action":"'),
        action,
        F.lit('","details":'),
        compact,
        F.lit(',"object_ref":'),
        quoted_ref,
        F.lit("}"),
    )
    serialized = compacted.withColumn(
        "canonical", F.when(is_lossless, native_json)
    ).drop("_compact")
    udf_input = F.when(F.col("canonical").isNull(), build_entry_struct(details))
    return serialized.withColumn(
        "canonical",
        F.coalesce("canonical", F.arrow_udf(canonical_entries, "string")(udf_input)),
    )


def check_entries(log: DataFrame, prior_heads: DataFrame | None = None) -> DataFrame:
    """Verify each entry's link and content hash. A broken entry does not invalidate later ones.

    Adds seq, previous_audit_id, expected_prev_hash, recomputed_hash, link_ok and content_ok to the entry's IDs and
    hashes. `prior_heads` provides chain_id and head_hash for chains whose earlier entries are not in `log`.
    """
    recomputed_hash = F.sha2(F.concat("prev_hash", F.lit("|"), "canonical"), 256).alias(
        "recomputed_hash"
    )
    hashes = with_canonical_json(log).select(
        "chain_id", "audit_id", "prev_hash", "entry_hash", recomputed_hash
    )
    entries = with_positions(
        hashes, ["chain_id"], ["audit_id"], previous=["audit_id", "entry_hash"]
    )
    initial_hash = F.lit(GENESIS_HASH)
    if prior_heads is not None:
        entries = lookup_join(
            entries,
            prior_heads.select("chain_id", "head_hash"),
            ["chain_id"],
            keys_like=log,
        )
        initial_hash = F.coalesce("head_hash", initial_hash)
    expected_prev_hash = F.coalesce("previous_entry_hash", initial_hash)
    return entries.select(
        *hashes.columns,
        F.col("position").alias("seq"),
        "previous_audit_id",
        expected_prev_hash.alias("expected_prev_hash"),
        expected_prev_hash.eqNullSafe(F.col("prev_hash")).alias("link_ok"),
        F.coalesce(F.col("entry_hash") == F.col("recomputed_hash"), F.lit(False)).alias(
            "content_ok"
        ),
    )


def is_broken() -> Column:
    """Return a predicate matching `check_entries` rows that fail the link or content check."""
    return ~(F.col("link_ok") & F.col("content_ok"))


def verify_chains(log: DataFrame, prior_heads: DataFrame | None = None) -> DataFrame:
    """Return one row per chain with entries, broken_entries, first_broken_id, head_hash and is_valid."""
    broken_count = F.count_if(is_broken())
    return (
        check_entries(log, prior_heads)
        .groupBy("chain_id")
        .agg(
            F.count("*").alias("entries"),
            broken_count.alias("broken_entries"),
            F.min(F.when(is_broken(), F.col("audit_id"))).alias("first_broken_id"),
            F.max_by("entry_hash", "audit_id").alias("head_hash"),
            (broken_count == 0).alias("is_valid"),
        )
    )


def update_trust_states(states: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the updated state (TRUST_SCHEMA) of each chain extended by `entries`.

    An entry is trusted if it and all earlier entries are valid. Entries after a break only increase the entry count.
    """
    prior_heads = states.select(
        "chain_id", F.col("last_trusted_hash").alias("head_hash")
    )
    break_details = F.struct(
        "seq", "audit_id", "previous_audit_id", "expected_prev_hash"
    )
    batch_stats = (
        check_entries(entries, prior_heads)
        .groupBy("chain_id")
        .agg(
            F.count("*").alias("added"),
            F.max(F.struct("audit_id", "entry_hash")).alias("head"),
            F.min(F.when(is_broken(), break_details)).alias("first_break"),
        )
    )
    head = F.col("head")
    first_break = F.col("first_break")

    def choose_by_status(
        if_already_broken: Column, if_valid: Column, if_newly_broken: Column
    ) -> Column:
        case_expr = F.when(F.col("first_broken_id").isNotNull(), if_already_broken)
        return case_expr.when(first_break.isNull(), if_valid).otherwise(if_newly_broken)

    trusted_id = F.col("last_trusted_id")
    trusted_hash = F.col("last_trusted_hash")
    newly_trusted_count = choose_by_status(
        F.lit(0), F.col("added"), first_break["seq"] - 1
    )
    id_before_break = F.coalesce(first_break["previous_audit_id"], trusted_id)
    return batch_stats.join(states, "chain_id", "left").select(
        "chain_id",
        (F.zeroifnull("entries") + F.col("added")).alias("entries"),
        (F.zeroifnull("trusted_entries") + newly_trusted_count).alias(
            "trusted_entries"
        ),
        choose_by_status(trusted_id, head["audit_id"], id_before_break).alias(
            "last_trusted_id"
        ),
        choose_by_status(
            trusted_hash, head["entry_hash"], first_break["expected_prev_hash"]
        ).alias("last_trusted_hash"),
        F.coalesce("first_broken_id", first_break["audit_id"]).alias("first_broken_id"),
    )


def get_chain_heads(log: DataFrame, length: Column | None = None) -> DataFrame:
    """Return head_id, head_seq and head_hash per chain. Pass the full chain `length` if `log` omits earlier entries."""
    return log.groupBy("chain_id").agg(
        F.max("audit_id").alias("head_id"),
        (F.count("*") if length is None else length).alias("head_seq"),
        F.max_by("entry_hash", "audit_id").alias("head_hash"),
    )


def build_chain_entries(
    events: DataFrame, heads: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Convert events, sorted by `order_cols`, into entries that extend `heads`, or start a new chain if it has no head.

    Events have chain_id, action_name, object_ref and details; this adds audit_id, seq, prev_hash and entry_hash. JSON
    is serialized in parallel. Each hash depends on the previous one, so a chain's events then stream through a single
    task in constant memory; `AuditTrail.append` limits the batch size.
    """
    joined = lookup_join(
        with_canonical_json(events), heads, ["chain_id"], keys_like=events
    )
    joined = joined.fillna({"head_id": 0, "head_seq": 0, "head_hash": GENESIS_HASH})
    schema = f"{joined.drop('head_hash', 'canonical').schema.toDDL()}, link {CHAIN_LINK_SCHEMA}"
    linked = (
        joined.repartition("chain_id")
        .sortWithinPartitions("chain_id", *order_cols)
        .mapInArrow(link_entries, schema)
    )
    return linked.select(
        *events.columns,
        (F.col("head_id") + F.col("link.position")).alias("audit_id"),
        (F.col("head_seq") + F.col("link.position")).alias("seq"),
        "link.prev_hash",
        "link.entry_hash",
    )


def build_daily_anchors(log: DataFrame) -> DataFrame:
    """Return each chain's end-of-day head for days with entries: anchor_date, audit_id, seq, anchor_hash, day_entries.

    Stored separately from the log, anchors detect a truncated or rewritten chain that is still internally consistent.
    """
    entries = log.select(
        "chain_id",
        "audit_id",
        "entry_hash",
        F.col("created_at").cast("date").alias("anchor_date"),
    )
    head = F.struct(
        "audit_id",
        F.col("position").alias("seq"),
        F.col("entry_hash").alias("anchor_hash"),
    )
    daily = with_positions(entries, ["chain_id"], ["audit_id"]).groupBy(
        "chain_id", "anchor_date"
    )
    daily = daily.agg(F.max(head).alias("head"), F.count("*").alias("day_entries"))
    # Timestamps may not follow audit_id order, so the head can be from an earlier day. The window has one row per day.
    running_heads = daily.withColumn(
        "head",
        F.max("head").over(Window.partitionBy("chain_id").orderBy("anchor_date")),
    )
    return running_heads.select("chain_id", "anchor_date", "head.*", "day_entries")


def check_anchors(anchors: DataFrame, log: DataFrame) -> DataFrame:
    """Verify anchors (chain_id, audit_id, anchor_hash) against the log, adding found_hash and verdict.

    If `anchors` has a `seq` column, the verdict is 'moved' when earlier inserts or deletes have shifted the entry.
    """
    heads = get_chain_heads(log).select("chain_id", "head_id")
    entries = log.select(
        "chain_id", "audit_id", F.col("entry_hash").alias("found_hash")
    )
    verdict = (
        F.when(F.col("head_id").isNull(), "chain_missing")
        .when(F.col("head_id") < F.col("audit_id"), "truncated")
        .when(F.col("found_hash").isNull(), "entry_missing")
        .when(F.col("found_hash") != F.col("anchor_hash"), "rewritten")
    )
    if "seq" in anchors.columns:
        entries = with_positions(entries, ["chain_id"], ["audit_id"])
        verdict = verdict.when(F.col("position") != F.col("seq"), "moved")
    joined = lookup_join(
        lookup_join(anchors, entries, ["chain_id", "audit_id"]),
        heads,
        ["chain_id"],
        keys_like=anchors,
    )
    return joined.withColumn("verdict", verdict.otherwise("ok")).drop(
        "head_id", "position"
    )


def summarize_anchor_checks(checks: DataFrame) -> DataFrame:
    """Summarize daily anchor checks per chain: failure count, first failure and the last matching date before it."""
    is_failed = F.col("verdict") != "ok"
    failure = F.when(is_failed, F.struct("anchor_date", "verdict"))
    # Window partitions stay small: a chain has about one anchor per day.
    annotated = checks.withColumn(
        "first_failure", F.min(failure).over(Window.partitionBy("chain_id"))
    )
    anchor_date = F.col("anchor_date")
    failed_date = F.col("first_failure.anchor_date")
    return annotated.groupBy("chain_id").agg(
        F.count("*").alias("anchors"),
        F.count_if(is_failed).alias("failed_anchors"),
        F.min(failed_date).alias("first_failed_date"),
        F.coalesce(F.min("first_failure.verdict"), F.lit("ok")).alias("verdict"),
        F.max(
            F.when(failed_date.isNull() | (anchor_date < failed_date), anchor_date)
        ).alias("matched_through"),
    )

"""Test canonical JSON, appends and tamper detection via chain verification and anchors. All tampering is simulated."""

import json
import random

from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.compare import assert_rows, file_contents, table
from waybill.operators import audit
from waybill.plans import auditing
from waybill.sources.audit_trail import AuditTrail

CONTENT_SCHEMA = "action_name string, object_ref string, details string"

# Maps raw `details` values to their expected canonical form.
CANONICAL = {
    '{"b": [1, {"z": null, "a": true}], "B": "x y", "a": -0.25}': '{"B":"x y","a":-0.25,"b":[1,{"a":true,"z":null}]}',
    '{"n": [1.50, 1.0, -0, -0.0]}': '{"n":[1.50,1.0,-0,-0.0]}',
    '{"n": 1e2, "m": 1.500}': '{"m":1.500,"n":1e2}',
    '{"n": 1.0e10}': '{"n":1.0e10}',
    '{"n": 0.00000012}': '{"n":0.00000012}',
    '{"n": %s}' % ("1234567890" * 5): '{"n":%s}' % ("1234567890" * 5),
    '{"\\u0061": "\\/\\u00C9"}': '{"a":"/\\u00c9"}',
    '{"😀": 1, "ﬁ": "\x7f\\b"}': '{"\\ufb01":"\\u007f\\b","\\ud83d\\ude00":1}',
    ' {"a": 1,\n"a": 2}': '{"a":2}',
    '{"a": 1, "a": 2}': '{"a":2}',
    **dict.fromkeys(
        [None, "", "null", "[1]", '{"a": 1} x', '{"a": ', "{'a': 1}"], "{}"
    ),
}


def make_events(spark, event_ids):
    rows = [
        (n % 2, n, "dq", None if n == 2 else f"é{n}", json.dumps({"rows": n}))
        for n in event_ids
    ]
    return table(spark, f"chain_id bigint, event_id bigint, {CONTENT_SCHEMA}", *rows)


def test_canonicalizes_details(spark):
    entries_df = table(
        spark, CONTENT_SCHEMA, *[("dq", None, details) for details in CANONICAL]
    )
    expected = [
        (raw, '{"action":"dq","details":%s,"object_ref":null}' % canonical)
        for raw, canonical in CANONICAL.items()
    ]
    assert_rows(
        audit.with_canonical_json(entries_df).select("details", "canonical"), expected
    )


def test_canonicalizes_random_entries(spark):
    rng = random.Random(4)

    def random_string():
        return "".join(
            rng.choices("aabBe1 /{}:,'" * 4 + '"\\\né😀\x01', k=rng.randint(0, 3))
        )

    def random_json(depth):
        scalars = [
            None,
            True,
            random_string(),
            rng.randint(-9, 10**20),
            rng.randint(-20, 20) / 10,
            1e-9,
        ]
        if not depth:
            return rng.choice(scalars)
        keys = [random_string() for _ in range(rng.randint(0, 3))]
        return {
            key: rng.choice(
                [random_json(0), [random_json(depth - 1)], random_json(depth - 1)]
            )
            for key in keys
        }

    entries = [
        dict(
            action=random_string(),
            object_ref=rng.choice([None, random_string()]),
            details=random_json(2),
        )
        for _ in range(3000)
    ]
    rows = [
        (
            entry["action"],
            entry["object_ref"],
            json.dumps(entry["details"], ensure_ascii=False),
        )
        for entry in entries
    ]
    expected = [
        (json.dumps(entry, sort_keys=True, separators=(",", ":")),) for entry in entries
    ]
    assert_rows(
        audit.with_canonical_json(table(spark, CONTENT_SCHEMA, *rows)).select(
            "canonical"
        ),
        expected,
    )


def test_incremental_and_segmented_appends_match_single_append(spark, out):
    batch_trail = AuditTrail(spark, f"{out}/once")
    incremental_trail = AuditTrail(spark, f"{out}/steps")
    batch_trail.append(make_events(spark, range(9)), ["event_id"])
    incremental_trail.append(make_events(spark, range(1)), ["event_id"])
    incremental_trail.append(
        make_events(spark, range(9)), ["event_id"], segment_entries=3
    )
    entries = batch_trail.entries().collect()
    assert_rows(incremental_trail.entries(), entries)
    chains = by_hand.verify_chains([entry.asDict() for entry in entries])
    assert [[entry["sound"] for entry in chains[chain_id]] for chain_id in (0, 1)] == [
        [True] * 5,
        [True] * 4,
    ]


def test_chain_verification_or_anchor_check_detects_tampering(spark, out):
    trail = AuditTrail(spark, out)
    trail.append(make_events(spark, [0, 2, 4, 6]), ["event_id"])
    log_df = trail.entries()
    anchor_df = log_df.filter("audit_id = 4").selectExpr(
        "chain_id", "audit_id", "entry_hash AS anchor_hash"
    )
    edited_df = log_df.withColumn(
        "details", F.expr("""if(audit_id = 2, '{"rows": 999}', details)""")
    )
    forged_df = log_df.withColumn(
        "entry_hash", F.expr("if(audit_id = 4, upper(entry_hash), entry_hash)")
    )
    cases = [
        (log_df, None, "ok"),
        (edited_df, 2, "ok"),
        (log_df.filter("audit_id != 2"), 3, "ok"),
        (forged_df, 4, "rewritten"),
    ]
    for case_df, first_broken_id, verdict in [
        *cases,
        (log_df.filter("audit_id < 4"), None, "truncated"),
    ]:
        assert audit.verify_chains(case_df).first().first_broken_id == first_broken_id
        assert audit.check_anchors(anchor_df, case_df).first().verdict == verdict


def test_verifies_partial_chain_from_known_head(spark, out):
    trail = AuditTrail(spark, out)
    trail.append(make_events(spark, [0, 2, 4]), ["event_id"])
    archived_df = trail.entries().filter("seq = 1")
    recent_df = trail.entries().filter("seq > 1")
    assert not audit.verify_chains(recent_df).first().is_valid
    assert (
        audit.verify_chains(recent_df, audit.get_chain_heads(archived_df))
        .first()
        .is_valid
    )


def test_append_and_anchor_jobs_are_idempotent(spark, sample, out):
    for job in (auditing.audit_append, auditing.audit_anchor_emit):
        first_run_rows = job(spark, sample.folder, out=out).collect()
        files_before = file_contents(out)
        assert_rows(job(spark, sample.folder, out=out), first_run_rows)
        assert file_contents(out) == files_before

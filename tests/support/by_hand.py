"""Row-by-row reference implementations of rules, mappings and audit chains, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import operator
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

DATASETS = ("erp_suppliers", "erp_invoices")
GENESIS_HASH = "0" * 64


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return None if value is None else str(value)


def try_parse(parse, *args):
    """Return the result of a standard library parser, or None if it raises ValueError."""
    try:
        return parse(*args)
    except ValueError:
        return None


def iso_day(text):
    day = try_parse(date.fromisoformat, text)
    if day is None:
        return None
    week_date = "{:04d}-W{:02d}-{}".format(*day.isocalendar())
    iso_forms = {day.isoformat(), week_date, week_date.removesuffix("-1")}
    return (
        day
        if text in iso_forms | {form.replace("-", "") for form in iso_forms}
        else None
    )


def parse_date(text, date_format):
    timestamp = (
        try_parse(datetime.strptime, text, date_format) if text.isascii() else None
    )
    return timestamp and timestamp.date()


def _satisfies(value, op, constant):
    value = float(value) if isinstance(value, Decimal) else value
    is_comparable = any(
        isinstance(value, types) and isinstance(constant, types)
        for types in (str, (int, float))
    )
    return (
        getattr(operator, op)(value, constant)
        if is_comparable or op in ("eq", "ne")
        else False
    )


def passes_rule(rule, value):
    """Return whether `value` passes `rule`, a dict containing the rule's parameters and its rule_type."""
    text = as_text(value)
    match rule:
        case {"rule_type": "null"}:
            return bool(text)
        case {
            "rule_type": "business",
            "op": "gt" | "ge" | "lt" | "le" | "eq" | "ne" as op,
        }:
            return _satisfies(value, op, rule.get("value"))
        case _ if value is None:
            return True
        case {"rule_type": "datatype", "datatype": "int" | "number" as expected_type}:
            return (
                try_parse(int if expected_type == "int" else float, text.strip())
                is not None
            )
        case {"rule_type": "date", "format": date_format}:
            return parse_date(text, date_format) is not None
        case {"rule_type": "date"} | {"rule_type": "datatype", "datatype": "date"}:
            return iso_day(text) is not None
        case {"rule_type": "length", "max": max_length}:
            return len(text) <= max_length
        case {"rule_type": "ri"}:
            return any(
                _satisfies(value, "eq", allowed_value)
                for allowed_value in rule.get("reference", ())
            )
    return True


def load_rules(tables, dataset):
    rules = sorted(tables.rows("dq_rules"), key=operator.itemgetter("rule_id"))
    return [
        {**json.loads(rule["params"]), **rule}
        for rule in rules
        if rule["dataset"] == dataset
    ]


def compared_columns(rule):
    return rule.get("columns") or [rule.get("column")]


def duplicate_key(rule, row):
    return tuple(map(row.get, compared_columns(rule)))


def evaluate_rules(rows, rules):
    """Return the rows sorted by row_id, each with a `failed` list of violated rule IDs."""
    rows = [
        {**row, "failed": []} for row in sorted(rows, key=operator.itemgetter("row_id"))
    ]
    for rule in rules:
        key_counts = (
            Counter(duplicate_key(rule, row) for row in rows)
            if rule["rule_type"] == "duplicate"
            else Counter()
        )
        for row in rows:
            if key_counts[duplicate_key(rule, row)] > 1 or not passes_rule(
                rule, row.get(rule.get("column"))
            ):
                row["failed"].append(rule["rule_id"])
    return rows


def gold_columns(tables, dataset, version):
    """Apply the approved mappings to a table and return its Gold values as one list per target field."""
    rows, columns = tables.rows(dataset), {}
    xrefs = sorted(tables.rows("xrefs"), key=operator.itemgetter("xref_id"))
    xref_lookup = {
        (entry["xref_name"], entry["source_value"]): entry["target_value"]
        for entry in xrefs
    }
    for mapping in sorted(
        tables.rows("field_mappings"), key=operator.itemgetter("mapping_id")
    ):
        if (mapping["dataset"], mapping["version_no"]) != (
            dataset,
            version,
        ) or not mapping["approved_at"]:
            continue
        values = [row.get(mapping["source_field"]) for row in rows]
        match {
            "xref": "",
            "default": None,
            "value": None,
            **json.loads(mapping["transform_json"]),
            **mapping,
        }:
            case {"kind": "static", "value": constant}:
                values = [constant] * len(rows)
            case {
                "kind": "xref" | "lookup",
                "xref": name,
                "source_field": field,
                "default": default,
            }:
                values = [
                    xref_lookup.get((name or field, value), default) for value in values
                ]
            case {"op": "upper" | "lower" | "trim" as op}:
                values = [
                    text and getattr(text, op.replace("trim", "strip"))()
                    for text in map(as_text, values)
                ]
        columns[mapping["target_field"]] = values
    return columns


def entry_hash(prev_hash, action_name, object_ref, details):
    encoder = json.JSONEncoder(sort_keys=True, separators=(",", ":"))
    content = encoder.encode(
        dict(action=action_name, details=json.loads(details), object_ref=object_ref)
    )
    return (
        None
        if prev_hash is None
        else hashlib.sha256(f"{prev_hash}|{content}".encode()).hexdigest()
    )


def verify_chains(log):
    """Return each chain's entries in audit_id order, annotated with link and content verification results."""
    chains = group_rows(sorted(log, key=operator.itemgetter("audit_id")), "chain_id")
    for entries in chains.values():
        prev_hashes = [GENESIS_HASH, *(entry["entry_hash"] for entry in entries)]
        for seq, (entry, prev_hash) in enumerate(
            zip(entries, prev_hashes, strict=False), start=1
        ):
            recomputed_hash = entry_hash(
                *map(entry.get, ("prev_hash", "action_name", "object_ref", "details"))
            )
            entry.update(
                seq=seq, expected_prev_hash=prev_hash, recomputed_hash=recomputed_hash
            )
            entry.update(
                link_ok=entry["prev_hash"] == prev_hash,
                content_ok=entry["entry_hash"] == recomputed_hash,
            )
            entry["sound"] = entry["link_ok"] and entry["content_ok"]
    return chains

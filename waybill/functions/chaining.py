"""Canonical JSON and hash chaining for audit logs. Spark built-ins cannot express these, so both use Arrow batches."""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator
from json.encoder import encode_basestring_ascii
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHAIN_LINK_SCHEMA = "struct<position: bigint, prev_hash: string, entry_hash: string>"
_CHAIN_LINK_ARROW_TYPE = pa.struct(
    {"position": pa.int64(), "prev_hash": pa.string(), "entry_hash": pa.string()}
)


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _to_canonical_json(node: Any) -> str:
    if isinstance(node, str):
        return (
            node if isinstance(node, _RawJsonNumber) else encode_basestring_ascii(node)
        )
    if isinstance(node, dict):
        return (
            "{"
            + ",".join(
                f"{encode_basestring_ascii(key)}:{_to_canonical_json(node[key])}"
                for key in sorted(node)
            )
            + "}"
        )
    if isinstance(node, list):
        return "[" + ",".join(map(_to_canonical_json, node)) + "]"
    return json.dumps(node)


def _serialize_entry(entry: dict[str, str | None], decoder: json.JSONDecoder) -> str:
    try:
        details = decoder.decode(entry["details"] or "{}")
        return _to_canonical_json(
            {**entry, "details": details if isinstance(details, dict) else {}}
        )
    except (ValueError, RecursionError):
        return _to_canonical_json({**entry, "details": {}})


def canonical_entries(entries: pa.Array) -> pa.Array:
    """Serialize (action, details, object_ref) structs to canonical JSON, preserving nulls."""
    decoder = json.JSONDecoder(
        parse_int=_RawJsonNumber,
        parse_float=_RawJsonNumber,
        parse_constant=_RawJsonNumber,
    )
    return pa.array(
        [entry and _serialize_entry(entry, decoder) for entry in entries.to_pylist()],
        pa.string(),
    )


def link_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a hash chain `link` to each event in a partition. Events must be sorted by chain, then event order."""
    current_chain_id = None
    position = 0
    entry_hash = None
    for batch in batches:
        links = []
        columns = (
            batch[name].to_pylist() for name in ("chain_id", "head_hash", "canonical")
        )
        for chain_id, head_hash, canonical in zip(*columns, strict=True):
            if not position or chain_id != current_chain_id:
                current_chain_id = chain_id
                position = 0
                entry_hash = head_hash
            position += 1
            prev_hash = entry_hash
            entry_hash = hashlib.sha256(
                f"{entry_hash}|{canonical}".encode()
            ).hexdigest()
            links.append((position, prev_hash, entry_hash))
        yield batch.drop_columns(["head_hash", "canonical"]).append_column(
            "link", pa.array(links, _CHAIN_LINK_ARROW_TYPE)
        )

"""A persistent, append-only audit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import column_or_null
from waybill.operators import audit
from waybill.operators.skew import materialize_if_large, with_positions
from waybill.sources.logs import AppendLog
from waybill.storage import ScratchTables

_ENTRY_SCHEMA = """
    chain_id bigint, audit_id bigint, seq bigint, event_id bigint, workspace_id bigint, actor string,
    action_name string, object_ref string, details string, prev_hash string, entry_hash string,
    created_at timestamp_ntz"""

# Maximum number of entries per chain that a task hashes before they are written.
SEGMENT_ENTRIES = 2_000_000


class AuditTrail:
    """Hash chains stored in one directory. Entries are immutable and keyed by chain_id and audit_id."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = AppendLog(spark, folder, _ENTRY_SCHEMA)

    def adopt(self, existing_log: DataFrame) -> None:
        """Initialize the trail from a copy of an existing log without verifying it. Its entries have no seq or event_id.

        Importing a different log later raises StaleOutputError.
        """
        self._store(existing_log, part=0)

    def append(
        self,
        events: DataFrame,
        order: Sequence[str],
        segment_entries: int = SEGMENT_ENTRIES,
    ) -> None:
        """Append events to their hash chains, sorted by `order`, skipping any event_id already in its chain.

        Events have chain_id, event_id, action_name, object_ref and details. Chains are hashed in parallel. Hashing
        within a chain is inherently sequential, so large batches are written in segments: no task processes more than
        `segment_entries` entries per chain, and a failure loses at most one segment of work.
        """
        if self._log.parts():
            logged_events = self.entries().filter(F.col("event_id").isNotNull())
            events = materialize_if_large(
                events.join(logged_events, ["chain_id", "event_id"], "left_anti")
            )
        longest_chain = (
            events.groupBy("chain_id").count().orderBy(F.desc("count")).first()
        )
        if not longest_chain:
            return
        heads = audit.get_chain_heads(self.entries())
        if longest_chain["count"] <= segment_entries:
            self._store(audit.build_chain_entries(events, heads, order))
            return
        scratch = ScratchTables()
        numbered_events = scratch.store(with_positions(events, ["chain_id"], order))
        for offset in range(0, longest_chain["count"], segment_entries):
            segment = numbered_events.filter(
                F.col("position").between(offset + 1, offset + segment_entries)
            )
            # Any chain with events remaining has its head in the segment just written, so the log is not re-read.
            heads = audit.get_chain_heads(
                self._store(audit.build_chain_entries(segment, heads, order)),
                length=F.max("seq"),
            )
        scratch.discard(numbered_events)

    def _store(self, entries: DataFrame, part: int | None = None) -> DataFrame:
        columns = [
            column_or_null(entries.schema, c.name)[0].cast(c.dataType).alias(c.name)
            for c in self._log.schema
        ]
        return self._log.append(entries.select(*columns), part, keep_existing=False)

    def entries(self) -> DataFrame:
        """Return all stored entries."""
        return self._log.read().drop("part")

    def verify(self) -> DataFrame:
        """Return the integrity check result for each stored chain."""
        return audit.verify_chains(self.entries())

"""Migration stages that share one output directory and one journal.

Each stage returns its output read back from storage, so downstream stages never depend on in-memory results. Stages
are idempotent: rerunning one in the same directory skips it if it has completed, and otherwise retries it without
creating duplicates. An interrupted run resumes from its snapshot, even if the source has since changed. A reconciled
run rejects different input, so that stale results are never mistaken for current ones.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from waybill.keys import Keyring
from waybill.literals import create_local_df
from waybill.operators.reconcile import match_keys
from waybill.sources.audit_trail import AuditTrail
from waybill.sources.bronze import Bronze
from waybill.sources.evidence import read_summary, store_evidence
from waybill.sources.journal import Journal, Result
from waybill.sources.target import Target
from waybill.storage import (
    StaleOutputError,
    list_child_names,
    publish,
    same_rows,
    write_text,
)

_EVENT_SCHEMA = "chain_id bigint, event_id bigint, action_name string, object_ref string, details string"


class Run:
    """A single migration run. `batch` namespaces the stages when a run has multiple batches."""

    def __init__(self, spark: SparkSession, out: str, batch: str = "full") -> None:
        self.spark = spark
        self.out = out
        self.batch = batch
        self.evidence = f"{out}/evidence/{batch}"
        self.journal = Journal(spark, f"{out}/journal")
        self.trail = AuditTrail(spark, f"{out}/audit/{batch}")

    def freeze(self, configuration: Mapping[str, Any]) -> None:
        """Save the run's rules and mappings, and raise if the run is resumed with a different configuration."""
        text = json.dumps(configuration, default=asdict, indent=1, sort_keys=True)
        folder = f"{self.out}/configuration/{self.batch}"
        name = f"{hashlib.sha256(text.encode()).hexdigest()}.json"
        if not (existing_files := list_child_names(self.spark, folder)):
            write_text(self.spark, f"{folder}/{name}", text)
        elif existing_files != [name]:
            raise ValueError(
                f"the run in {self.out} began with another configuration; give this one a new folder"
            )

    def stage(self, name: str, action: Callable[[], Result]) -> Result | None:
        """Run `action` and return its result, or return None if the journal marks the stage as completed."""
        return self.journal.run(f"{self.batch}.{name}", action)

    def extract(
        self,
        source_df: DataFrame,
        dataset: str,
        choices: Mapping[str, str],
        keys: Keyring,
    ) -> Bronze:
        """Snapshot `source_df` as this batch's Bronze version."""
        bronze = Bronze(self.spark, self.out, dataset)

        def write_snapshot() -> None:
            if not bronze.has(self.batch):
                bronze.write(source_df, self.batch, choices, keys)

        self.stage(f"extract-{dataset}", write_snapshot)
        if self.has_reconciled() and not same_rows(
            source_df, bronze.read_plain(keys, self.batch)
        ):
            raise StaleOutputError(self.out)
        return bronze

    def seed(self, target: Target, existing_df: DataFrame) -> None:
        """Initialize the run's copy of the target with the records in `existing_df`."""
        if self.has_reconciled():
            target.seed(existing_df)
        else:
            self.stage("copy-target", partial(target.seed, existing_df))

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the table returned by `build_df`, such as rule results or a Gold table."""
        path = f"{self.out}/{name}/{self.batch}"
        published_df = self.stage(
            name, lambda: publish(build_df(), path, keep_existing=True)
        )
        return self.spark.read.parquet(path) if published_df is None else published_df

    def load(
        self,
        target: Target,
        payload_df: DataFrame,
        order_by: str,
        on_stored: Callable[[], None] | None = None,
    ) -> Row:
        """Submit `payload_df` with the batch as its idempotency key, and return its ledger entry."""
        self.stage(
            "load",
            lambda: target.submit(
                payload_df, self.batch, order_by, on_stored=on_stored
            ),
        )
        return target.result(self.batch).first()

    def reconcile(
        self,
        source_df: DataFrame,
        actual_df: DataFrame,
        key: str,
        failed: int,
        control_totals: DataFrame | None = None,
    ) -> DataFrame:
        """Reconcile the keys, write the evidence and return its summary."""
        return self.prove(
            match_keys(source_df, actual_df, key), key, failed, control_totals
        )

    def prove(
        self,
        keys: DataFrame,
        key: str,
        failed: int,
        control_totals: DataFrame | None = None,
    ) -> DataFrame:
        """Write reconciliation evidence from precomputed key match results and return its summary."""
        write_evidence = partial(
            store_evidence,
            keys,
            key,
            self.evidence,
            failed=failed,
            control_totals=control_totals,
        )
        self.stage("reconcile", write_evidence)
        return self.summary()

    def has_reconciled(self) -> bool:
        """Return whether this batch's reconciliation has completed, even if it found discrepancies."""
        return self.journal.has_succeeded(f"{self.batch}.reconcile")

    def summary(self) -> DataFrame:
        """Read this batch's stored reconciliation summary."""
        return read_summary(self.spark, self.evidence)

    def audit(self, object_ref: str, outcomes: Mapping[str, Row]) -> None:
        """Append one chained entry per action to the audit trail, with the action's stored outcome as its details."""
        events = [
            (0, event_id, action, object_ref, json.dumps(outcome.asDict(), default=str))
            for event_id, (action, outcome) in enumerate(outcomes.items())
        ]
        events_df = create_local_df(self.spark, events, _EVENT_SCHEMA).withColumn(
            "created_at", F.localtimestamp()
        )
        self.stage("audit", lambda: self.trail.append(events_df, order=["event_id"]))

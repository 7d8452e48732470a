"""The load target: a keyed store, an error log and a ledger of idempotency keys.

A load writes its records and errors first, then commits by writing its ledger entry. Until then, the load is considered
incomplete and its errors are not visible. Retrying is safe because the upsert is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import storage
from waybill.functions.columns import named, total
from waybill.literals import create_local_df
from waybill.operators import load, reconcile
from waybill.operators.skew import get_latest_records, lookup_join, materialize_if_large
from waybill.session import run_concurrently
from waybill.sources.logs import AppendLog, KeyedTable

_ORIGIN_SCHEMA = (
    "record_id bigint, submit_id bigint, idempotency_key string, replay_of string"
)
_ERROR_SCHEMA = "job_id string, missing_fields array<string>, error_text string"
_LEDGER_SCHEMA = "idempotency_key string, submit_id bigint, job_id string, file_id string, accepted bigint, rejected bigint"
# The store partition for seed data, which precedes all loads.
_SEED_PARTITION = 0


def _prefixed_id(prefix: str) -> Column:
    return F.concat(F.lit(f"{prefix}-"), "idempotency_key")


def _as_ledger_entries(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {"job_id": _prefixed_id("job"), "file_id": _prefixed_id("file")}
    )


def _acceptance_counts() -> list[Column]:
    is_complete = F.col("is_complete")
    return [
        F.count_if(is_complete).alias("accepted"),
        F.count_if(~is_complete).alias("rejected"),
    ]


class Target:
    """Stores records of `schema` that have all `required` fields (default: the key) and logs the rest as errors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        required: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.key = key
        self.fields = schema.names
        self.required = list(required or [key])
        self._origin = StructType.fromDDL(_ORIGIN_SCHEMA)
        store_schema = StructType([*schema, *self._origin])
        error_schema = StructType([*store_schema, *StructType.fromDDL(_ERROR_SCHEMA)])
        reserved_names = {"part", "is_complete", *error_schema.names[len(schema) :]}
        if conflicting_names := [
            name for name in self.fields if name.lower() in reserved_names
        ]:
            raise ValueError(
                f"the target keeps these field names for itself: {', '.join(conflicting_names)}"
            )
        self._store = KeyedTable(spark, f"{folder}/store", store_schema, [key])
        self._errors = AppendLog(spark, f"{folder}/errors", error_schema)
        self._ledger = AppendLog(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def seed(self, records: DataFrame) -> None:
        """Initialize the store with the target's existing records, one per key, with null origin columns.

        Reseeding with different records raises StaleOutputError.
        """
        null_origin_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in self._origin
        }
        self._store.changes.append(
            records.withColumns(null_origin_cols), _SEED_PARTITION, keep_existing=False
        )

    def validate(self, records: DataFrame) -> DataFrame:
        """Add the `is_complete` (whether the record would be accepted) and `missing_fields` columns."""
        return load.validate(records, self.required, self.key)

    def submit(
        self,
        payload: DataFrame,
        idempotency_key: str,
        order_by: str,
        *,
        replay_of: str | None = None,
        on_stored: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Load a payload unless its idempotency key is already committed, and return the key's ledger entry.

        Records are deduplicated by target key, keeping the highest value of the integer column `order_by`. `on_stored`
        is called after the records are stored and before the ledger entry is written.
        """
        if not self._ledger.parts() or self.result(idempotency_key).isEmpty():
            partition_id = self._next_part()
            submit_cols = {
                "idempotency_key": F.lit(idempotency_key),
                "submit_id": F.lit(partition_id).cast("bigint"),
            }
            origin_cols = {
                "record_id": named(order_by).cast("bigint"),
                "replay_of": F.lit(replay_of).cast("string"),
            }
            validated_df = self.validate(payload).withColumns(
                {**submit_cols, **origin_cols}
            )
            accepted, rejected = self._write(validated_df, "record_id", partition_id)
            if on_stored:
                on_stored()
            counts_df = create_local_df(
                self.spark, [(accepted, rejected)], "accepted bigint, rejected bigint"
            )
            self._ledger.append(
                _as_ledger_entries(counts_df.withColumns(submit_cols)), partition_id
            )
        return self.result(idempotency_key)

    def conflicts(
        self, payload: DataFrame, idempotency_key: str, order_by: str
    ) -> bool:
        """Return whether the idempotency key already wrote different data, so `submit` would silently skip this."""
        if not self._ledger.parts() or not (
            entry := self.result(idempotency_key).first()
        ):
            return False
        validated_df = self.validate(payload)
        cols = list(map(named, self.fields))
        outputs = [
            # Use the same aggregation as `_write` so that ties on `order_by` are broken the same way.
            (
                get_latest_records(
                    validated_df.filter("is_complete"),
                    [self.key],
                    order_by,
                    _records=F.count("*"),
                ),
                self._store.changes,
            ),
            (validated_df.filter("NOT is_complete"), self._errors),
        ]
        partitions = [entry.submit_id]
        return not all(
            storage.same_rows(df.select(*cols), log.read(partitions).select(*cols))
            for df, log in outputs
        )

    def submit_all(self, records: DataFrame) -> None:
        """Bulk load submissions, with the same result as loading them sequentially in submit_id order.

        Records must also have record_id, submit_id, idempotency_key and replay_of columns. Only the first submission
        for each idempotency key not yet in the ledger is applied.
        """
        validated_df = self.validate(records)
        results = validated_df.groupBy(*load.SUBMISSION_KEY).agg(*_acceptance_counts())
        results = get_latest_records(
            results, ["idempotency_key"], load.submission_priority()
        )
        if self._ledger.parts():
            results = storage.materialize(
                results.join(self.ledger(), "idempotency_key", "left_anti")
            )
            if results.isEmpty():
                return
        else:
            results = materialize_if_large(results)
        pending_df = lookup_join(
            validated_df,
            results.select(*load.SUBMISSION_KEY),
            load.SUBMISSION_KEY,
            "left_semi",
        )
        partition_id = self._next_part()
        with storage.staged(
            self.spark, self._ledger.path(partition_id)
        ) as ledger_staging_path:
            run_concurrently(
                self.spark,
                lambda: self._write(
                    pending_df, F.struct("submit_id", "record_id"), partition_id
                ),
                lambda: storage.write_table(
                    _as_ledger_entries(results), ledger_staging_path
                ),
            )

    def _next_part(self) -> int:
        # An interrupted load may have left a partition in either table, so its ID must not be reused.
        return max(
            self._store.changes.next_part(),
            self._errors.next_part(),
            _SEED_PARTITION + 1,
        )

    def _write(
        self, validated_df: DataFrame, order_by: Column | str, partition_id: int
    ) -> tuple[int, int]:
        """Upsert accepted records, log rejected ones, and return both counts as observed during the writes."""
        is_complete = F.col("is_complete")
        accepted_obs = Observation()
        rejected_obs = Observation()
        latest_df = get_latest_records(
            validated_df.filter(is_complete),
            [self.key],
            order_by,
            _records=F.count("*"),
        )
        rejected_df = validated_df.filter(~is_complete).withColumns(
            {
                "job_id": _prefixed_id("job"),
                "error_text": load.error_text("missing_fields"),
            }
        )
        latest_df = latest_df.select(
            *map(named, self._store.changes.schema.names), "_records"
        )
        rejected_df = rejected_df.select(*map(named, self._errors.schema.names))
        run_concurrently(
            self.spark,
            lambda: self._store.upsert(
                latest_df.observe(accepted_obs, total("_records").alias("count")),
                partition_id,
            ),
            lambda: self._errors.append(
                rejected_df.observe(rejected_obs, F.count("*").alias("count")),
                partition_id,
            ),
        )
        return accepted_obs.get["count"], rejected_obs.get["count"]

    def replay_failed(
        self, job_id: str, corrected_df: DataFrame, idempotency_key: str, order_by: str
    ) -> DataFrame:
        """Resubmit a job's corrected records under a new idempotency key, leaving its error log unchanged."""
        return self.submit(
            corrected_df,
            idempotency_key,
            order_by,
            replay_of=job_id.removeprefix("job-"),
        )

    def records(self, as_of: int | None = None) -> DataFrame:
        """Read the records from storage, each with the submission that wrote it.

        `as_of` selects an earlier state: 0 for the seed data only, or a submit_id assigned by `submit`.
        """
        return self._store.read(as_of)

    def revisions(self, as_of: int | None = None) -> DataFrame:
        """Return the stored revisions of `records`, for callers that group by key. The highest `part` is current."""
        return self._store.revisions(as_of)

    def merge_actions(self, submit_id: int) -> DataFrame:
        """Return the records written by a submission, each with its `merge_action`."""
        changes_df = self._store.changes.read([submit_id])
        return load.merge_actions(
            self.revisions(submit_id - 1), changes_df, self.key, self.fields, "part"
        )

    def read_back(self, requests: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the stored record for each requested key that exists."""
        return reconcile.read_back(requests, self.records(as_of), self.key)

    def ledger(self) -> DataFrame:
        """Return one row per completed load."""
        return self._ledger.read().drop("part")

    def result(self, idempotency_key: str) -> DataFrame:
        """Return the ledger entry for a load, or an empty DataFrame if it has not completed."""
        return self.ledger().filter(F.col("idempotency_key") == idempotency_key)

    def errors(self, job_id: str | None = None) -> DataFrame:
        """Return the full rejected records, optionally filtered by job."""
        errors = self._errors.read(self._ledger.parts()).drop("part")
        return errors if job_id is None else errors.filter(F.col("job_id") == job_id)

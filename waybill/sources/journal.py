"""A durable journal of a run's completed stages, used to resume the run after a restart."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from waybill import storage

MAX_ATTEMPTS = 3

Result = TypeVar("Result")

_JOURNAL_ENTRY_SCHEMA = (
    "stage string, attempt int, status string, error_type string, at timestamp"
)


class StageRetriesExhaustedError(RuntimeError):
    """Raised when a stage has exhausted its attempts and requires manual intervention."""


class Journal:
    """Records each start, success and failure of a stage as a small JSON file."""

    def __init__(
        self, spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.max_attempts = max_attempts

    def has_succeeded(self, stage: str) -> bool:
        """Return whether the stage has completed successfully."""
        return self._count(stage, "succeeded") > 0

    def run(self, stage: str, action: Callable[[], Result]) -> Result | None:
        """Attempt `action` once and return its result, or skip it and return None if the stage already succeeded.

        Attempts are counted when they start, so killed attempts count toward the limit. `action` must be idempotent.
        """
        if self.has_succeeded(stage):
            return None
        attempt = 1 + self._count(stage, "running")
        if attempt > self.max_attempts:
            raise StageRetriesExhaustedError(
                f"{stage} has not succeeded in {self.max_attempts} attempts"
            )
        self._mark(stage, attempt, "running")
        try:
            result = action()
        except Exception as error:
            # The error message may contain source data, so record only the exception type.
            self._mark(stage, attempt, "failed", type(error).__name__)
            raise
        self._mark(stage, attempt, "succeeded")
        return result

    def _count(self, stage: str, status: str) -> int:
        file_names = storage.list_child_names(
            self.spark, f"{self.folder}/{storage.safe_name(stage)}"
        )
        return sum(file_name.endswith(f"-{status}.json") for file_name in file_names)

    def _mark(
        self, stage: str, attempt: int, status: str, error_type: str | None = None
    ) -> None:
        now = datetime.now(UTC).isoformat()
        entry = {
            "stage": stage,
            "attempt": attempt,
            "status": status,
            "error_type": error_type,
            "at": now,
        }
        storage.write_text(
            self.spark,
            f"{self.folder}/{stage}/{attempt}-{status}.json",
            json.dumps(entry),
        )

    def history(self) -> DataFrame:
        """Return all journal entries, with columns `stage`, `attempt`, `status`, `error_type` and `at`."""
        return (
            self.spark.read.schema(_JOURNAL_ENTRY_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(self.folder)
        )

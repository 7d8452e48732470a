"""Streaming implementations of the migration stages.

Each function returns an unstarted writer, so the caller chooses the trigger. Sinks key their writes by micro-batch ID
and skip IDs already written, giving exactly-once semantics across restarts. No stage sets a watermark: ERP rows can
arrive months late, and dropping any would invalidate the migration's audit evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions.columns import named
from waybill.keys import Keyring
from waybill.literals import create_local_df
from waybill.operators import audit, quality
from waybill.operators.mapping import FieldMapping, apply_mappings
from waybill.operators.reconcile import match_state
from waybill.operators.rules import Rule
from waybill.sources.bronze import Bronze
from waybill.sources.logs import KeyedTable
from waybill.sources.target import Target


class LiveTable(NamedTuple):
    """A stream writer and the table it maintains."""

    writer: DataStreamWriter
    table: KeyedTable


def _foreach_batch_writer(
    stream: DataFrame, folder: str, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(sink)


def _upsert_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Apply `transform` to the groups updated in each micro-batch and upsert the result into a table."""
    spark = agg_df.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/table",
        transform(create_local_df(spark, [], agg_df.schema)).schema,
        keys,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # The batch was written before a crash, but it must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), batch_id)

    return LiveTable(
        _foreach_batch_writer(agg_df, folder, upsert_batch).outputMode("update"), table
    )


def ingest_to_bronze(
    stream: DataFrame,
    bronze: Bronze,
    column_policies: Mapping[str, str],
    keys: Keyring,
    folder: str,
) -> DataStreamWriter:
    """Write each micro-batch as a separate Bronze snapshot with a manifest."""

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:08d}"
        if not bronze.has(version):
            bronze.write(batch_df, version, column_policies, keys)

    return _foreach_batch_writer(stream, folder, write_snapshot)


def count_rule_failures(
    stream: DataFrame,
    rules: Sequence[Rule],
    group_cols: Sequence[str],
    row_key: str,
    folder: str,
) -> LiveTable:
    """Maintain pass and fail counts per group and rule. Duplicate checks are left to `alert_on_duplicates`."""
    rules = [rule for rule in rules if not rule.spans_rows]
    counts_df = quality.count_rule_results(
        quality.with_failed_rules(stream, rules), rules, group_cols, row_key=row_key
    )
    return _upsert_aggregate(counts_df, [*group_cols, "rule_id"], folder)


def alert_on_duplicates(
    stream: DataFrame, match_cols: Sequence[str], key: str, ts_col: str, folder: str
) -> LiveTable:
    """Maintain an alert for each `match_cols` value with multiple keys: distinct_keys, min and max key, last_seen.

    State holds one entry per (value, key) pair and a counter per value, so no single entry grows without bound.
    """
    df = stream.select(*match_cols, key, ts_col)

    # Streaming deduplication shuffles every input row, so deduplicate within each Arrow batch first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    pairs_df = df.drop(ts_col)
    distinct_pairs_df = pairs_df.mapInArrow(
        deduplicate_batches, pairs_df.schema
    ).distinct()
    flagged_df = df.unionByName(
        distinct_pairs_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    stats_df = flagged_df.groupBy(*match_cols).agg(
        F.count_if("is_new").alias("distinct_keys"),
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
        F.max(ts_col).alias("last_seen"),
    )
    return _upsert_aggregate(
        stats_df.filter(F.col("distinct_keys") > 1), match_cols, folder
    )


def upsert_gold_records(
    stream: DataFrame,
    mappings: Sequence[FieldMapping],
    xrefs: DataFrame,
    key: str,
    order_by: str,
    folder: str,
) -> LiveTable:
    """Upsert a Gold record from each non-null key's latest revision by `order_by`, with a `revisions` count."""
    input_cols = [
        name
        for name in stream.columns
        if name == order_by or any(m.source_field == name for m in mappings)
    ]
    latest_cols = [
        F.max_by(named(name), order_by).alias(name)
        for name in input_cols
        if name != key
    ]
    latest_df = (
        stream.filter(named(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("revisions"), *latest_cols)
    )
    to_gold = partial(
        apply_mappings,
        mappings=mappings,
        xrefs=xrefs,
        keep=[key, order_by, "revisions"],
    )
    return _upsert_aggregate(latest_df, [key], folder, to_gold)


def quarantine_null_keys(stream: DataFrame, key: str, folder: str) -> DataStreamWriter:
    """Append rows with a null key to `<folder>/rows`, keeping all columns."""
    writer = stream.filter(named(key).isNull()).writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/rows",
        checkpointLocation=f"{folder}/checkpoint",
        compression="zstd",
    )


def load_submissions(
    stream: DataFrame, target: Target, folder: str
) -> DataStreamWriter:
    """Load complete submissions as they arrive. The ledger filters out reused idempotency keys and replayed batches."""
    return _foreach_batch_writer(
        stream, folder, lambda batch_df, _: target.submit_all(batch_df)
    )


def reconcile_streams(
    source_df: DataFrame, target_df: DataFrame, key: str, folder: str
) -> LiveTable:
    """Maintain each non-null key's match_state, its latest `revision` on each side, and whether the values match.

    Both streams must have `key`, `revision` and `value`. A union and aggregation needs one state entry per key, whereas
    a stream-stream join would buffer every row and could not report keys that are still unmatched.
    """
    df = source_df.withColumn("side", F.lit("source")).unionByName(
        target_df.withColumn("side", F.lit("target"))
    )
    agg_exprs = []
    for side in ("source", "target"):
        revision = F.when(F.col("side") == side, F.col("revision"))
        agg_exprs += [
            F.max(revision).alias(f"{side}_revision"),
            F.max_by("value", revision).alias(f"{side}_value"),
        ]
    state = match_state(
        F.col("source_revision").isNotNull(), F.col("target_revision").isNotNull()
    )
    values_match = F.when(
        state == "loaded", F.col("source_value").eqNullSafe(F.col("target_value"))
    )
    latest_df = df.filter(named(key).isNotNull()).groupBy(key).agg(*agg_exprs)
    reconciled_df = latest_df.select(
        key,
        state.alias("match_state"),
        "source_revision",
        "target_revision",
        values_match.alias("values_agree"),
    )
    return _upsert_aggregate(reconciled_df, [key], folder)


def track_audit_chains(stream: DataFrame, folder: str) -> LiveTable:
    """Track the last verified entry of each audit chain. A chain's entries must arrive in order across batches."""
    table = KeyedTable(
        stream.sparkSession, f"{folder}/table", audit.TRUST_SCHEMA, ["chain_id"]
    )

    def upsert_trust_states(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            audit.update_trust_states(table.read(as_of=batch_id - 1), batch_df),
            batch_id,
        )

    return LiveTable(_foreach_batch_writer(stream, folder, upsert_trust_states), table)

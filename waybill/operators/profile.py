"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from waybill.functions.columns import (
    FLOAT_TYPES,
    TIME_TYPES,
    distinct_estimate,
    labels_where,
    named,
    total,
)
from waybill.functions.text import masked, normalized
from waybill.literals import create_local_df
from waybill.operators.quality import with_failed_rules
from waybill.operators.rules import Rule
from waybill.operators.skew import (
    is_small,
    estimate_partition_count,
    repartition_small_input,
    top_n_per_key,
)

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error of about 0.02%.
_KLL_SIZE = 16_384
_MERGE_BUCKETS = 256
_LONG_DIGITS = 18
# Bytes of string data that a scan task buffers before counting values.
_CHUNK_BYTES = 16 << 20
_VALUE_COUNTS_SCHEMA = "column_name string, value_text string, row_count bigint"


def _to_canonical_string(field: StructField) -> Column:
    """Cast to strings that are equal if and only if the values are. Adding zero normalizes -0.0 to 0.0."""
    value = named(field.name)
    return (value + 0.0 if isinstance(field.dataType, FLOAT_TYPES) else value).cast(
        "string"
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each value per column, including null, returning column_name, value_text and row_count.

    Spark sizes tasks by file or shuffle bytes, but distinct values take far more space in a task's hash table. Large
    inputs are therefore pre-aggregated in chunks, then summed using a partition count that scales with input size.
    """
    group_columns = ("column_name", "value_text")
    strings_df = df.select(
        *[_to_canonical_string(field).alias(field.name) for field in df.schema]
    )
    if is_small(df):
        return (
            strings_df.unpivot([], None, *group_columns)
            .groupBy(*group_columns)
            .agg(F.count("*").alias("row_count"))
        )
    partial_counts_df = _count_values_per_chunk(strings_df).repartition(
        estimate_partition_count(df), *group_columns
    )
    return partial_counts_df.groupBy(*group_columns).agg(
        total("row_count").alias("row_count")
    )


def _count_values_per_chunk(strings_df: DataFrame) -> DataFrame:
    """Count values per chunk. A frequent value is shuffled once per chunk, and tasks keep no state between chunks."""
    input_columns = strings_df.columns
    output_columns = StructType.fromDDL(_VALUE_COUNTS_SCHEMA).names

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for name, column in zip(input_columns, chunk.columns, strict=True):
                values, counts = column.value_counts().flatten()
                yield pa.record_batch(
                    [
                        pa.repeat(pa.scalar(name, values.type), len(values)),
                        values,
                        counts,
                    ],
                    output_columns,
                )

    # mapInArrow does not support column names containing dots or backticks.
    return strings_df.toDF(
        *[f"text_{i}" for i in range(len(input_columns))]
    ).mapInArrow(count_values, _VALUE_COUNTS_SCHEMA)


def aggregate_per_column(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate `value_counts` to one row per column, even if the input is empty."""
    counts_df = value_counts(df)
    placeholders_df = create_local_df(
        df.sparkSession, [(name, None, 0) for name in df.columns], _VALUE_COUNTS_SCHEMA
    )
    return counts_df.unionByName(placeholders_df).groupBy("column_name").agg(*agg_exprs)


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, empty and exact distinct counts, plus its min/max number, text and length."""

    def get_value_for_types(*data_types: type) -> Column:
        matching_columns = [
            field.name for field in df.schema if isinstance(field.dataType, data_types)
        ]
        return F.when(F.col("column_name").isin(matching_columns), value)

    value = F.col("value_text")
    row_count = F.col("row_count")
    numeric_value = get_value_for_types(NumericType).try_cast("double")
    finite_value = F.when(F.abs(numeric_value) < float("inf"), numeric_value)
    text_value = F.coalesce(
        get_value_for_types(StringType, DateType),
        F.substring_index(get_value_for_types(*TIME_TYPES), ".", 1),
    )
    length = F.length(get_value_for_types(StringType))
    return aggregate_per_column(
        repartition_small_input(df),
        total(row_count).alias("row_count"),
        total(F.when(value.isNull(), row_count)).alias("null_count"),
        total(F.when(value == "", row_count)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(finite_value).alias("min_number"),
        F.max(finite_value).alias("max_number"),
        F.min(text_value).alias("min_text"),
        F.max(text_value).alias("max_text"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def get_top_values(df: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent non-null values per column, with their rank and share of all rows."""
    counts_df = value_counts(repartition_small_input(df)).filter(
        F.col("value_text").isNotNull()
    )
    top_values_df = top_n_per_key(
        counts_df, ["column_name"], [F.desc("row_count"), "value_text"], n
    )
    share = F.col("row_count") / df.agg(F.count("*")).scalar()
    return top_values_df.select(
        "column_name",
        F.col("rank").alias("value_rank"),
        "value_text",
        "row_count",
        share.alias("share"),
    )


def profile_patterns(df: DataFrame) -> DataFrame:
    """Return each string column's masked patterns and their share of non-null values, without exposing raw values."""
    counts_df = value_counts(
        df.select(*[masked(named(name)).alias(name) for name in df.columns])
    )
    counts_df = counts_df.filter(F.col("value_text").isNotNull())
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("filled"))
    # Safe to broadcast: the totals have one row per column.
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        F.col("value_text").alias("value_pattern"),
        "row_count",
        (F.col("row_count") / F.col("filled")).alias("share"),
    )


def check_index_eligibility(df: DataFrame, min_distinct_ratio: float) -> DataFrame:
    """Check whether each string column has high enough cardinality for a blind index.

    A blind index reveals which rows have equal values, which exposes low-cardinality columns to frequency analysis.
    """
    frequency = F.when(F.col("value_text").isNotNull(), F.col("row_count"))
    cardinality_df = aggregate_per_column(
        df.select(*[normalized(named(name)).alias(name) for name in df.columns]),
        total(frequency).alias("filled"),
        F.count(frequency).alias("distinct_values"),
        total(F.when(frequency > 1, frequency)).alias("shared_rows"),
        F.coalesce(F.max(frequency), F.lit(0)).alias("top_count"),
    )
    is_high_cardinality = (
        F.col("distinct_values") >= F.col("filled") * min_distinct_ratio
    )
    return cardinality_df.withColumn(
        "eligible", (F.col("filled") > 0) & is_high_cardinality
    )


def _group_with_salt(df: DataFrame, *group_columns: Column | str) -> GroupedData:
    """Group by `group_columns` and a partition-based salt so no single task merges all of a group's partial sketches."""
    return df.withColumn("_share", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *group_columns, "_share"
    )


def approximate_distinct(df: DataFrame, scope_column: str) -> DataFrame:
    """Compute each column's filled_count and distinct_estimate per `scope_column` value and overall (scope 'all').

    Only fixed-size sketches are shuffled, and the overall estimate is obtained by merging the per-scope sketches.
    """

    def build_summary(field: StructField) -> Column:
        value = named(field.name)
        value_hash = F.xxhash64(
            value + 0.0 if isinstance(field.dataType, FLOAT_TYPES) else value
        )
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), value_hash), _HLL_LOG_REGISTERS
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("filled"),
            sketch.alias("sketch"),
        )

    partial_sketches_df = _group_with_salt(df, named(scope_column).alias("own")).agg(
        F.array(*map(build_summary, df.schema)).alias("summaries")
    )
    scopes = F.explode(F.array(F.col("own").cast("string"), F.lit("all")))
    sketches_df = partial_sketches_df.select("own", F.inline("summaries")).withColumn(
        "scope", scopes
    )
    placeholders = [(name, "all", 0) for name in df.columns]
    placeholders = create_local_df(
        df.sparkSession, placeholders, "column_name string, scope string, filled bigint"
    )
    return (
        sketches_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "scope")
        .agg(
            F.sum("filled").alias("filled_count"),
            distinct_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    amount_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of a decimal column per group, returning pct, value_count and amount_estimate.

    The sketch stores integer minor units, so every estimate is an actual input value, even for large amounts.
    """
    amount_type = df.schema[amount_column].dataType
    if not isinstance(amount_type, DecimalType) or amount_type.precision > _LONG_DIGITS:
        raise TypeError(
            f"{amount_column} must be a decimal of at most {_LONG_DIGITS} digits"
        )
    scale_factor = 10**amount_type.scale
    sketch = F.kll_sketch_agg_bigint(
        (named(amount_column) * scale_factor).cast("bigint"), _KLL_SIZE
    )
    partial_sketches_df = _group_with_salt(
        df.filter(named(amount_column).isNotNull()), *group_columns
    ).agg(F.count("*").alias("n"), sketch.alias("sketch"))
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    summary_df = partial_sketches_df.groupBy(*group_columns).agg(
        F.sum("n").alias("value_count"), quantiles.alias("picked")
    )
    return summary_df.select(
        "*", F.posexplode("picked").alias("index", "units")
    ).select(
        *group_columns,
        F.get(F.lit(list(percentiles)), "index").alias("pct"),
        "value_count",
        (F.col("units").cast("decimal(19,0)") / scale_factor)
        .cast(amount_type)
        .alias("amount_estimate"),
    )


def readiness(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score each column by the fraction of rows that pass all its rules, and report its missing and distinct counts."""
    rule_ids_by_column = {
        name: [rule.rule_id for rule in rules if rule.concerns(name)]
        for name in df.columns
    }
    failed_columns = labels_where(
        (name, F.arrays_overlap("failed_rule_ids", F.lit(rule_ids)))
        for name, rule_ids in rule_ids_by_column.items()
        if rule_ids
    )
    rule_results_df = with_failed_rules(df, rules).groupBy("failed_rule_ids").count()
    failures_df = rule_results_df.select(
        F.explode(failed_columns).alias("column_name"),
        F.lit(0).alias("rule_count"),
        "count",
    )
    rule_counts_df = create_local_df(
        df.sparkSession,
        [(name, len(rule_ids), 0) for name, rule_ids in rule_ids_by_column.items()],
        "column_name string, rule_count bigint, count bigint",
    )
    rule_stats = failures_df.unionByName(rule_counts_df).groupBy("column_name")
    rule_stats = rule_stats.agg(
        F.sum("rule_count").alias("rule_count"), F.sum("count").alias("failing_rows")
    )
    score = F.when(
        F.col("rule_count") > 0, 1 - F.try_divide("failing_rows", "row_count")
    )
    # Safe to broadcast: both sides of the join have one row per column.
    return (
        profile_table(df)
        .join(F.broadcast(rule_stats), "column_name")
        .select(
            "column_name",
            "row_count",
            (F.col("null_count") + F.col("empty_count")).alias("missing_count"),
            "distinct_count",
            "rule_count",
            "failing_rows",
            score.alias("score"),
        )
    )

"""Design-time suggestions based only on metadata and profiles. They require manual approval; no job applies them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from waybill.functions.columns import labels_where, total
from waybill.functions.text import pascal_case
from waybill.operators.catalog import ACCOUNT_OWNER, TABLE_KEY, with_primary_keys
from waybill.operators.profile import aggregate_per_column
from waybill.operators.protect import NONE, suggest_protection_mode
from waybill.operators.rules import DATATYPES, Rule
from waybill.operators.skew import (
    repartition_small_input,
    top_n_per_key,
    with_positions,
)
from waybill.operators.statements import screen

# Confidence scores of suggested mappings for primary key columns and for all other columns.
KEY_CONFIDENCE = 0.8
OTHER_CONFIDENCE = 0.6

# Formats to try, in addition to ISO, when parsing date strings.
DATE_FORMATS = ("%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%d-%b-%Y", "%d-%b-%y")

DECISIONS = ("approved", "edited", "rejected")


def mappings(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Suggest a one-to-one mapping from every column to its PascalCase name."""
    return with_primary_keys(columns, constraints).select(
        *TABLE_KEY,
        F.col("column_name").alias("source_field"),
        pascal_case("column_name").alias("target_field"),
        F.lit("one_to_one").alias("kind"),
        F.when(F.col("is_pk"), KEY_CONFIDENCE)
        .otherwise(OTHER_CONFIDENCE)
        .alias("confidence"),
    )


def rules(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Suggest rules from keys and data types, numbered per table in column order, with ready-to-run `params`."""
    data_type = F.upper("data_type")
    is_pk = F.col("is_pk")
    rule_types = labels_where(
        [
            ("null", is_pk),
            ("duplicate", is_pk),
            ("datatype", data_type.startswith("NUMBER")),
            ("date", data_type.contains("DATE")),
        ]
    )
    suggestions = with_primary_keys(columns, constraints).select(
        *TABLE_KEY,
        "column_name",
        "column_order",
        F.posexplode(rule_types).alias("nth", "rule_type"),
    )
    name = F.col("column_name")
    is_duplicate = F.col("rule_type") == "duplicate"
    datatype = F.when(F.col("rule_type") == "datatype", "number").alias("datatype")
    column_params = [
        F.when(~is_duplicate, name).alias("column"),
        F.when(is_duplicate, F.array(name)).alias("columns"),
    ]
    return with_positions(suggestions, TABLE_KEY, ["column_order", "nth"]).select(
        *TABLE_KEY,
        F.col("position").cast("int").alias("rule_no"),
        "column_name",
        "rule_type",
        datatype,
        F.to_json(
            F.struct(*column_params, datatype), {"ignoreNullFields": "true"}
        ).alias("params"),
    )


def infer_rules(
    df: DataFrame, min_support: float, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Infer rules that meet `min_support`, returning column_name, rule_type, params, would_fail and support.

    Every column is evaluated for a null rule and a duplicate rule. String columns are also evaluated for an integer
    rule, a number rule and the best-fitting date rule. Each distinct value is tested once, and no data values appear in
    the suggestions.
    """
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    has_text = is_string & F.col("value_text").isNotNull()
    candidates = [
        _score_candidate_rule("presence", "null", {}, F.lit(True)),
        _score_candidate_rule("uniqueness", "duplicate", {}, F.lit(True)),
        *[
            _score_candidate_rule(
                datatype, "datatype", {"datatype": datatype}, has_text
            )
            for datatype in DATATYPES
        ],
        *[
            _score_candidate_rule("date", "date", {"format": date_format}, has_text)
            for date_format in date_formats
        ],
    ]
    scored = aggregate_per_column(
        repartition_small_input(df), F.array(*candidates).alias("trials")
    )
    scored = scored.select("column_name", F.posexplode("trials")).select(
        "column_name", "pos", "col.*"
    )
    best = top_n_per_key(
        scored, ["column_name", "aspect"], ["would_fail", "pos"], 1
    ).filter(F.col("support") >= min_support)
    return best.select("column_name", "rule_type", "params", "would_fail", "support")


def _score_candidate_rule(
    aspect: str, rule_type: str, params: dict[str, str], is_applicable: Column
) -> Column:
    """Build an aggregate over a column's value counts that scores a rule on the values matching `is_applicable`.

    Only the best-scoring rule for each `aspect` is suggested.
    """
    row_count = F.col("row_count")
    rule = Rule(0, rule_type, {"column": "value_text", **params})
    is_failure = (
        row_count > 1
        if rule.spans_rows
        else rule.fails(StructType().add("value_text", StringType()))
    )
    failure_count = total(F.when(is_applicable & is_failure, row_count))
    param_cols = [
        F.col("column_name").alias("column"),
        *(F.lit(value).alias(name) for name, value in params.items()),
    ]
    return F.struct(
        F.lit(aspect).alias("aspect"),
        F.lit(rule_type).alias("rule_type"),
        F.to_json(F.struct(*param_cols)).alias("params"),
        failure_count.alias("would_fail"),
        (
            1 - F.try_divide(failure_count, total(F.when(is_applicable, row_count)))
        ).alias("support"),
    )


def _quote_identifier(identifier: Column | str) -> Column:
    quote = F.lit('"')
    return F.concat(quote, F.replace(identifier, quote, F.lit('""')), quote)


def build_extraction_statements(
    columns: DataFrame, constraints: DataFrame
) -> DataFrame:
    """Generate a SELECT of all columns for each table, along with extraction hints.

    `split_column` is a numeric key column for partitioning the read, `change_column` is a last-update timestamp for
    incremental extracts, `protected_columns` lists the columns to encrypt, and `allowed` is the statement audit result.
    """
    name = F.col("column_name")
    data_type = F.upper("data_type")
    column_order = F.col("column_order")

    def find_first_column(condition: Column) -> Column:
        return F.min(F.when(condition, column_order))["column_name"]

    def collect_columns(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, column_order)))[
            "column_name"
        ]

    select_list = F.array_join(
        F.transform(collect_columns(F.lit(True)), _quote_identifier), ", "
    )
    table = F.concat_ws(
        ".",
        _quote_identifier(F.nullif("owner_name", F.lit(ACCOUNT_OWNER))),
        _quote_identifier("table_name"),
    )
    is_update_timestamp = data_type.rlike("^(DATE$|TIMESTAMP)") & name.rlike(
        "(?i)update|modif|chang"
    )
    statements = (
        with_primary_keys(columns, constraints)
        .groupBy(*TABLE_KEY)
        .agg(
            F.format_string("SELECT %s FROM %s", select_list, table).alias("sql_text"),
            find_first_column(F.col("is_pk") & data_type.startswith("NUMBER")).alias(
                "split_column"
            ),
            find_first_column(is_update_timestamp).alias("change_column"),
            collect_columns(suggest_protection_mode(name) != NONE).alias(
                "protected_columns"
            ),
        )
    )
    return screen(statements, "sql_text").drop("reason")


def compute_review_rates(
    suggestions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute review metrics per group: counts by decision, acceptance and correction rates, and mean durations."""
    counts = {
        decision: F.count_if(F.col("decision") == decision) for decision in DECISIONS
    }
    decided_count = F.count_if(F.col("decision").isin(*DECISIONS))
    return suggestions.groupBy(*group_cols).agg(
        F.count("*").alias("proposed"),
        *[count.alias(decision) for decision, count in counts.items()],
        (F.count("*") - decided_count).alias("undecided"),
        F.try_divide(counts["approved"], decided_count).alias("acceptance_rate"),
        F.try_divide(counts["edited"], decided_count).alias("correction_rate"),
        F.avg("t_generated_ms").alias("avg_generated_ms"),
        F.avg("t_review_ms").alias("avg_review_ms"),
    )

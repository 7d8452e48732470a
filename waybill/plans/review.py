"""Propose data quality rules from metadata for tables that have none, apply manual review, and run the rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators import quality, suggest
from waybill.operators.ragged import union_by_name
from waybill.operators.rules import load_rules
from waybill.plans.inputs import save_for_review
from waybill.session import run_concurrently
from waybill.storage import publish

ACCEPTED_DECISIONS = ("approved", "edited")
DECISION_SCHEMA = "dataset string, column_name string, rule_type string, decision string, edited_params string"

_PROPOSAL_KEY = ["dataset", "column_name", "rule_type"]


def run_reviewed_rules(
    tables: Mapping[str, DataFrame],
    columns: DataFrame,
    constraints: DataFrame,
    decisions: DataFrame,
    *,
    row_key: str,
    version: int,
    out: str,
) -> DataFrame:
    """Propose rules from the tables' data dictionary, apply the review `decisions`, and run the accepted rules.

    `decisions` has DECISION_SCHEMA and at most one row per proposal. Rejected and pending proposals never run.
    Accepted rules are published as an immutable `version`, so new decisions need a new version. An edit that makes a
    rule unparseable raises ValueError. Returns every proposal with its reviewed params and pass/fail counts.
    """
    version_dir = f"{out}/version_no={version:d}"
    proposals = save_for_review(suggest.rules(columns, constraints), "dq_rule", out)
    # Round-trip edited params through VARIANT to sort keys and strip whitespace, matching the proposed params.
    edited_params = F.when(
        F.col("decision") == "edited", F.parse_json("edited_params").cast("string")
    )
    reviewed = proposals.withColumnRenamed("table_name", "dataset").join(
        decisions, _PROPOSAL_KEY, "left"
    )
    reviewed = reviewed.withColumn("params", F.coalesce(edited_params, "params"))
    reviewed = publish(
        reviewed.select("dataset", "rule_no", "rule_type", "params", "decision"),
        f"{version_dir}/review",
    )
    accepted = reviewed.filter(F.col("decision").isin(*ACCEPTED_DECISIONS))
    accepted = accepted.selectExpr(
        "bigint(rule_no) AS rule_id", "dataset", "rule_type", "params"
    )
    published_rules = publish(accepted, f"{version_dir}/rules")

    def evaluate_dataset(dataset: str, df: DataFrame) -> DataFrame:
        results = quality.evaluate_rules(
            df, load_rules(published_rules, dataset, strict=True), row_key
        )
        return quality.with_sample_rows(results, df, row_key).withColumn(
            "dataset", F.lit(dataset)
        )

    result_dfs = run_concurrently(
        columns.sparkSession,
        *[partial(evaluate_dataset, *table) for table in tables.items()],
    )
    results = publish(union_by_name(result_dfs).coalesce(1), f"{version_dir}/results")
    counts = results.selectExpr(
        "dataset", "int(rule_id) AS rule_no", "passed", "failed"
    )
    return reviewed.join(counts, ["dataset", "rule_no"], "left")

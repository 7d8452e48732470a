"""Train models on past loads and reviews. Scores are advisory and never control a load or a decision.

Every job scores all rows. One row in five is flagged `is_holdout` and excluded from training, so scores can be
evaluated against unseen outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import code_form
from waybill.operators import learning, suggest
from waybill.plans.inputs import read_current_invoices
from waybill.sources.tables import read_table
from waybill.storage import materialize

HOLDOUT_EVERY = 5


def _with_holdout(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("is_holdout", F.col(key) % HOLDOUT_EVERY == 0)


def _training_label(label_col: str) -> Column:
    return F.when(~F.col("is_holdout"), F.col(label_col))


def _with_json_string_fields(df: DataFrame, json_col: str, *fields: str) -> DataFrame:
    """Extract `fields` from a column of JSON objects. Values that are not strings become null."""

    def extract_string(field: str) -> Column:
        value, trailing = (
            F.try_variant_get(json_col, path, "variant")
            for path in (f"$[0].{field}", "$[1]")
        )
        return F.when(
            (F.schema_of_variant(value) == "STRING") & trailing.isNull(),
            value.cast("string"),
        )

    # The parser ignores trailing content. Wrapping the JSON in an array turns it into an error or a second element.
    parsed = df.withColumn(
        json_col, F.try_parse_json(F.concat(F.lit("["), json_col, F.lit("]")))
    )
    return parsed.withColumns({field: extract_string(field) for field in fields})


def suggestion_review_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceptance rates, correction rates and mean durations of suggestions by kind and model."""
    return suggest.compute_review_rates(
        read_table(spark, data_dir, "suggestions"), ["kind", "model_ref"]
    )


def learn_silent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which invoices the target silently drops, and score each invoice for the next load."""
    features = {
        **{
            name: code_form(name)
            for name in ("org_code", "invoice_type", "currency", "terms")
        },
        "amount": learning.magnitude_bucket(F.abs("amount")),
        "discount": learning.magnitude_bucket(
            F.col("discount_pct"), steps_per_decade=1
        ),
        **{
            name: learning.magnitude_bucket(F.length(name), steps_per_decade=3)
            for name in ("invoice_num", "description")
        },
        **{
            name: F.col(name).isNull()
            for name in ("vendor_id", "invoice_date", "due_date", "remit_iban")
        },
    }
    invoices = (
        read_current_invoices(spark, data_dir)
        .withColumns(features)
        .select("invoice_id", *features)
    )
    loaded_ids = (
        read_table(spark, data_dir, "target_invoices")
        .selectExpr("invoice_id", "false AS was_lost")
        .distinct()
    )
    labelled = invoices.join(loaded_ids, "invoice_id", "left").fillna(
        {"was_lost": True}
    )
    dataset = materialize(_with_holdout(labelled, "invoice_id"))
    scored = learning.with_probability(
        dataset, list(map(F.col, features)), _training_label("was_lost"), "risk"
    )
    return scored.select("invoice_id", "was_lost", "is_holdout", "risk")


def learn_suggestion_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each suggestion is approved unchanged, to prioritize the review queue."""
    decision = F.col("decision")
    confidence = F.col("confidence")
    labelled = _with_holdout(
        read_table(spark, data_dir, "suggestions"), "suggestion_id"
    ).withColumn(
        "was_approved",
        F.when(decision.isin(*suggest.DECISIONS), decision == "approved"),
    )
    # Threshold features at 0.1 intervals let the model calibrate the reported confidence.
    pre_review_features = [
        F.col("kind"),
        F.col("model_ref"),
        *[confidence > step / 10 for step in range(10)],
    ]
    scored = learning.with_probability(
        labelled, pre_review_features, _training_label("was_approved"), "approval_score"
    )
    return scored.select(
        "suggestion_id", "was_approved", "is_holdout", "approval_score"
    )


def learn_mapping_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on approved mappings to predict the target field for an abbreviated source field name."""
    suggestions = read_table(spark, data_dir, "suggestions").filter(
        F.col("kind") == "mapping"
    )
    parsed = _with_json_string_fields(
        suggestions, "body_json", "source_field", "target_field"
    )
    approved_target = F.when(
        F.col("decision") == "approved", F.col("target_field")
    ).alias("approved_target")
    labelled = materialize(
        parsed.select("suggestion_id", "source_field", approved_target)
    )
    dataset = _with_holdout(
        labelled.filter(F.col("source_field").isNotNull()), "suggestion_id"
    )
    return learning.with_predicted_label(
        dataset, "source_field", _training_label("approved_target"), "predicted_target"
    )

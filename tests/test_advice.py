"""Test model accuracy on held-out rows, generated SQL drafts and error explanations."""

import random
from statistics import fmean

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import Tables, assert_rows, table
from waybill.operators import catalog, explain, learning
from waybill.plans import advice, discovery, operations, get_reference_sql
from waybill.sources.dictionary import VIEWS
from waybill.sources.relational import ParquetSource
from waybill.sources.tables import read_table, table_path
from waybill.storage import publish


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()[list(labels)]
    positives = sum(labels)
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("job", "scale", "least_area", "most_bias"),
    [
        (advice.learn_silent_rejects, "sf0.01", 0.75, 0.03),
        (advice.learn_suggestion_approval, "sf0.1", 0.74, 0.05),
    ],
)
def test_held_out_scores_meet_auc_and_bias_thresholds(
    spark, data_root, job, scale, least_area, most_bias
):
    scored_rows = job(spark, Tables(data_root / scale).folder).collect()
    held_out = [
        (label, score)
        for _, label, is_holdout, score in scored_rows
        if is_holdout and label is not None
    ]
    labels, scores = zip(*held_out, strict=True)
    assert area_under_curve(labels, scores) >= least_area
    assert fmean(scores) == pytest.approx(fmean(labels), abs=most_bias)


def test_abbreviations_resolve_on_held_out_rows(spark, data_root):
    predictions = advice.learn_mapping_targets(
        spark, Tables(data_root / "sf0.1").folder
    ).collect()
    held_out = [row for row in predictions if row.is_holdout and row.approved_target]
    assert (
        fmean(row.predicted_target == row.approved_target for row in held_out) >= 0.85
    )
    assert {row.predicted_target for row in predictions} <= {
        row.approved_target for row in predictions
    } - {None}


@pytest.mark.parametrize(
    "job", [advice.learn_suggestion_approval, advice.learn_mapping_targets]
)
def test_held_out_decisions_do_not_leak_into_predictions(spark, data_root, out, job):
    source_dir = str(data_root / "sf0.01")
    modified_decision = F.when(
        F.col("suggestion_id") % advice.HOLDOUT_EVERY == 0, "approved"
    ).otherwise(F.col("decision"))
    suggestions_df = read_table(spark, source_dir, "suggestions")
    publish(
        suggestions_df.withColumn("decision", modified_decision),
        table_path(out, "suggestions"),
    )
    before_df, after_df = (
        job(spark, data_dir).drop("was_approved", "approved_target")
        for data_dir in (source_dir, out)
    )
    assert_rows(after_df, before_df.collect())


def test_held_out_labels_do_not_leak_into_risk_scores(spark, sample, out):
    is_held_out = F.col("invoice_id") % advice.HOLDOUT_EVERY == 0
    publish(
        read_table(spark, sample.folder, "erp_invoices"),
        table_path(out, "erp_invoices"),
    )
    publish(
        read_table(spark, sample.folder, "target_invoices").where(~is_held_out),
        table_path(out, "target_invoices"),
    )
    before_df, after_df = (
        advice.learn_silent_rejects(spark, data_dir)
        for data_dir in (sample.folder, out)
    )
    assert after_df.where("is_holdout AND NOT was_lost").isEmpty()
    assert_rows(after_df.drop("was_lost"), before_df.drop("was_lost").collect())


def test_scores_every_edge_case_row(spark, awkward, at_scale):
    invoices = awkward.sql(
        "SELECT DISTINCT invoice_id FROM erp_invoices WHERE invoice_id IS NOT NULL"
    )
    risks_df = advice.learn_silent_rejects(spark, awkward.folder)
    assert_rows(risks_df.where("risk BETWEEN 0 AND 1").select("invoice_id"), invoices)
    scores_df = advice.learn_suggestion_approval(spark, awkward.folder)
    assert (
        scores_df.where("approval_score BETWEEN 0 AND 1").count()
        == awkward.arrow("suggestions").num_rows
    )
    assert all(
        row.predicted_target
        for row in advice.learn_mapping_targets(spark, awkward.folder).collect()
    )


def test_probabilities_match_observed_rates(spark):
    rng = random.Random(9)
    rates = {"low": 0.1, "high": 0.8, None: 0.5}
    examples = [
        (kind, rng.random() < rate) for kind, rate in rates.items() for _ in range(1000)
    ]
    df = table(spark, "kind string, label boolean", *examples, ("unseen", None))
    scored_df = learning.with_probability(df, [F.col("kind")], F.col("label"), "score")
    scores = dict(scored_df.select("kind", "score").distinct().collect())
    assert 0.1 < scores.pop("unseen") < 0.8
    assert scores == pytest.approx(rates, abs=0.05)


@pytest.mark.parametrize(
    ("labels", "score"), [([None], 0.5), ([True, True, None], 0.75)]
)
def test_unlabelled_or_single_class_data_gets_constant_score(spark, labels, score):
    scored_df = learning.with_probability(
        table(spark, "label boolean", *labels), [F.lit(1)], F.col("label"), "score"
    )
    assert_rows(scored_df, [(label, score) for label in labels])


def test_predicts_most_likely_label(spark):
    training_rows = [("BNK_NM", "BankName")] * 3 + [
        ("BNK_DT", "BankDate"),
        ("SITE_DT", "SiteDate"),
        ("bnk nm", "SiteDate"),
    ]
    df = table(
        spark,
        "name string, label string",
        *training_rows,
        ("OLD_site_dt_7", None),
        ("???", None),
    )
    predictions_df = learning.with_predicted_label(
        df, "name", F.col("label"), "likely"
    ).select("name", "likely")
    expected = {"OLD_site_dt_7": "SiteDate", "bnk nm": "BankName", "???": "BankName"}
    assert dict(predictions_df.collect()).items() >= expected.items()
    untrained_df = learning.with_predicted_label(
        df.where("label IS NULL"), "name", F.col("label"), "likely"
    )
    assert_rows(untrained_df.select("likely"), [(None,), (None,)])


def test_generates_pending_sql_draft_for_every_table(spark, tables, out):
    drafts_df = discovery.suggest_extraction_sql(spark, tables.folder, out=out)
    assert_rows(
        drafts_df.select(*catalog.TABLE_KEY),
        tables.sql("SELECT DISTINCT owner_name, table_name FROM dict_columns"),
    )
    assert_rows(
        spark.read.parquet(f"{out}/sql").select("allowed", "decision").distinct(),
        [(True, None)],
    )


def test_builds_data_dictionary_from_catalog_views(spark, out):
    views = {
        "tab_columns": [
            ("AP", "BILLS", "IBAN", "CHAR", "34", "9", "9", "Y", "2"),
            ("AP", "BILLS", "ID", "NUMBER", "22", "15", None, "N", "1"),
            ("GL", "BILLS", "IBAN", "CHAR", "34", None, None, "N", "1"),
        ],
        "col_comments": [("AP", "BILLS", "ID", "Key")],
        "constraints": [
            ("AP", "PK", "P", "BILLS", None, None),
            ("GL", "PK", "P", "BILLS", None, None),
        ],
        "cons_columns": [("AP", "PK", "ID", "1"), ("GL", "PK", "IBAN", "1")],
    }
    for name, rows in views.items():
        catalog_rows = table(
            spark,
            ", ".join(f"{column} string" for column in ["owner", *VIEWS[name].split()]),
            *rows,
        )
        publish(catalog_rows, f"{out}/all_{name}")
        publish(catalog_rows.where("owner = 'AP'").drop("owner"), f"{out}/user_{name}")
    source = ParquetSource(
        {
            f"{scope}_{name}": f"{out}/{scope}_{name}"
            for scope in ("all", "user")
            for name in views
        }
    )

    catalog_rows = [
        ("AP", "IBAN", [], False),
        ("AP", "ID", ["PK"], True),
        ("GL", "IBAN", ["PK"], True),
    ]
    expected_by_owner = {
        "*": catalog_rows,
        " gl": catalog_rows[2:],
        None: [(None, *column[1:]) for column in catalog_rows[:2]],
    }
    for index, (owner, expected) in enumerate(expected_by_owner.items()):
        harvested_df = discovery.harvest_catalog(
            spark, f"{out}/{index}", source=source, owner=owner
        )
        assert_rows(
            harvested_df.select(
                "owner_name", "column_name", "constraint_names", "is_pk"
            ),
            expected,
        )

    stored_schema_df = discovery.discover_schema(
        spark, f"{out}/0", owner=" ap", table="bills"
    )
    for schema_df in (
        stored_schema_df,
        discovery.discover_schema(spark, "unused", source=source, table="bills"),
    ):
        assert schema_df.drop(*catalog.TABLE_KEY).collect() == [
            ("ID", 1, "NUMBER", "15,0", False, True, "Key", "none"),
            ("IBAN", 2, "CHAR", "34", True, False, None, "aead_blind_index"),
        ]


def test_explanations_account_for_every_failure(spark, tables):
    failure_counts = tables.sql(
        f"""SELECT 'job' AS origin, count(*) AS failures FROM job_runs WHERE status = 'failed'
            UNION ALL SELECT 'record', count(*) FROM ({get_reference_sql("load_error_log")})"""
    )
    explanations_df = operations.explain_load_errors(spark, tables.folder)
    assert_rows(
        explanations_df.groupBy("origin").agg(F.sum("occurrences").alias("failures")),
        failure_counts,
    )


def test_explanations_do_not_leak_values_from_error_messages(spark):
    # The messages and the account numbers in them are synthetic.
    messages = [
        "Timeout after 30 s paying XZ1234",
        "Konto XZ1234 gesperrt",
        "Konto XZ987 gesperrt",
        None,
    ]
    failures_df = table(spark, "failure_id int, message string", *enumerate(messages))
    failures_df = failures_df.withColumns(
        {"failed_at": F.lit(0), "detail": F.lit(None).cast("string")}
    )
    explanations_df = explain.explain_failures(failures_df, [])
    expected = [
        ("timeout", None, 1),
        ("unclassified", "x xn x", 2),
        ("no_message", None, 1),
    ]
    assert_rows(explanations_df.select("cause", "detail", "occurrences"), expected)
    assert "XZ" not in str(explanations_df.collect())

"""Immutable workflow versions that can be rerun at any time to verify that their results are reproducible.

<root>/versions/<dataset>/<number>/dq_rules, field_mappings, xrefs   the frozen configuration
<root>/versions/<dataset>/<number>/snapshot                          a reference to the input Bronze snapshot
<root>/versions/<dataset>/<number>/runs/<name>/                      a run's failures, rule results and Gold table
<root>/versions/<dataset>/<number>/comparisons/<name>/<other>/       the comparison of two runs
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named, format_as_string, total
from waybill.keys import Keyring
from waybill.literals import create_local_df
from waybill.operators import quality
from waybill.operators.mapping import apply_mappings, load_approved_mappings
from waybill.operators.ragged import union_by_name
from waybill.operators.rules import load_rules
from waybill.operators.skew import repartition_small_input
from waybill.session import run_concurrently
from waybill.sources.bronze import Bronze
from waybill.storage import publish, safe_name

_DIGEST_TYPE = "decimal(38,0)"
_DIGEST_HEX_DIGITS = 8


class WorkflowVersion:
    """A numbered workflow version for a Bronze dataset. Once frozen, it never reads the live configuration."""

    def __init__(self, bronze: Bronze, root: str, number: int) -> None:
        self.spark = bronze.spark
        self.bronze = bronze
        self.number = number
        self.folder = f"{root}/versions/{bronze.dataset}/{number:d}"

    def freeze(
        self,
        snapshot_id: str,
        row_key: str,
        *,
        dq_rules: DataFrame,
        field_mappings: DataFrame,
        xrefs: DataFrame,
    ) -> None:
        """Save the dataset's rules, its approved mappings for this version, and the cross-references.

        Reusing a version number with different content raises StaleOutputError.
        """
        matches_dataset = F.col("dataset") == self.bronze.dataset
        is_active = (
            matches_dataset
            & (F.col("version_no") == self.number)
            & F.col("approved_at").isNotNull()
        )
        rules = dq_rules.filter(matches_dataset)
        mappings = field_mappings.filter(is_active)
        tables = {"dq_rules": rules, "field_mappings": mappings, "xrefs": xrefs}
        run_concurrently(
            self.spark,
            *[
                partial(publish, df, f"{self.folder}/{name}")
                for name, df in tables.items()
            ],
        )
        # Write the snapshot reference last so that it marks the version as complete.
        snapshot_ref = self.bronze.manifests(snapshot_id).select(
            "version_id", "schema_fingerprint", "row_count"
        )
        publish(
            snapshot_ref.withColumn("row_key", F.lit(row_key)),
            f"{self.folder}/snapshot",
        )

    def run(self, run_name: str, keys: Keyring | None = None) -> None:
        """Write the row failures, rule results and Gold table using only the frozen configuration and snapshot."""
        folder = f"{self.folder}/runs/{safe_name(run_name)}"
        dataset = self.bronze.dataset
        snapshot_ref = self._read("snapshot").first()
        df = self.bronze.read_plain(keys or Keyring(), snapshot_ref.version_id)
        row_key = snapshot_ref.row_key

        def run_quality_checks() -> None:
            rules = load_rules(self._read("dq_rules"), dataset)
            flagged_df = quality.with_failed_rules(df, rules).select(
                named(row_key).alias("row_key"), "failed_rule_ids"
            )
            publish(
                quality.count_rule_results(
                    publish(flagged_df, f"{folder}/failures"), rules, []
                ),
                f"{folder}/rule_results",
            )

        def write_gold() -> None:
            mappings = load_approved_mappings(
                self._read("field_mappings"), dataset, self.number
            )
            publish(
                apply_mappings(
                    repartition_small_input(df),
                    mappings,
                    self._read("xrefs"),
                    [row_key],
                ),
                f"{folder}/gold",
            )

        run_concurrently(self.spark, run_quality_checks, write_gold)

    def compare(self, run_a: str, run_b: str) -> DataFrame:
        """Write and return both runs' line_count and digest per rule and Gold field, and whether they match.

        A rule contributes one line per failing row key, and a field one `<key>|<text>` line per value. The digest sums
        the first 32 bits of each line's SHA-256, so it is order-independent.
        """
        runs = union_by_name(
            self._digests(name).select(F.lit(name).alias("run_name"), "*")
            for name in (run_a, run_b)
        )
        metrics = F.struct("line_count", "digest")
        runs_match = (F.count("*") == 2) & (F.min(metrics) == F.max(metrics))
        items = runs.groupBy("item").agg(
            F.collect_list(F.struct("*")).alias("runs"), runs_match.alias("reproduced")
        )
        return publish(
            items.select(F.inline("runs"), "reproduced"),
            f"{self.folder}/comparisons/{run_a}/{run_b}",
        )

    def _digests(self, run: str) -> DataFrame:
        failures, results, gold = (
            self._read(f"runs/{run}/{name}")
            for name in ("failures", "rule_results", "gold")
        )
        key, *fields = gold.schema
        str_cols = [
            format_as_string(named(field.name), field.dataType).alias(
                f"field:{field.name}"
            )
            for field in fields
        ]
        failed_rules_df = failures.select(
            "row_key", F.explode("failed_rule_ids").alias("rule_id")
        )
        # Include every item once with a null line so that items with no lines still appear in the output.
        line_dfs = [
            results.selectExpr("concat('rule:', rule_id) AS item"),
            failed_rules_df.selectExpr(
                "concat('rule:', rule_id) AS item", "string(row_key) AS line"
            ),
            create_local_df(
                self.spark,
                [(f"field:{field.name}",) for field in fields],
                "item string",
            ),
        ]
        if fields:
            long_df = gold.select(named(key.name).alias("row_key"), *str_cols).unpivot(
                "row_key", None, "item", "text"
            )
            line_dfs.append(
                long_df.selectExpr("item", "concat(string(row_key), '|', text) AS line")
            )
        line_hash = (
            F.conv(F.substring(F.sha2("line", 256), 1, _DIGEST_HEX_DIGITS), 16, 10)
            .cast("bigint")
            .cast(_DIGEST_TYPE)
        )
        return (
            union_by_name(line_dfs)
            .groupBy("item")
            .agg(F.count("line").alias("line_count"), total(line_hash).alias("digest"))
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

"""Encrypt and mask sensitive columns, and match records using blind indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.keys import Keyring
from waybill.operators import matching, profile, protect
from waybill.operators.skew import repartition_small_input
from waybill.plans.inputs import (
    SUPPLIERS,
    read_current_invoices,
    read_current_suppliers,
    union_dataset_reports,
)
from waybill.sources.bronze import Bronze
from waybill.sources.tables import read_table
from waybill.storage import publish, new_work_folder

IDENTIFIER_COLUMNS = ("tax_id", "iban", "email")
SENSITIVE_COLUMNS = ("vendor_name", *IDENTIFIER_COLUMNS, "address")
CODE_COLUMNS = ("country", "vendor_type", "status")


def protect_suggested_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Keyring | None = None,
    version: str = "full",
    out: str | None = None,
) -> DataFrame:
    """Write extracts to Bronze with protection modes inferred from column names, and report on each stored column."""
    root, keys = (
        out or new_work_folder(spark, "protect"),
        keys or Keyring.from_environment(),
    )

    def protect_dataset(dataset: str, df: DataFrame) -> DataFrame:
        bronze = Bronze(spark, root, dataset)
        modes = protect.suggest_protection_modes(df)
        bronze.write(repartition_small_input(df), version, modes, keys)
        return protect.build_protection_report(bronze.read(version), modes)

    return union_dataset_reports(spark, data_dir, protect_dataset)


def decrypt_history(
    df: DataFrame, encrypted_columns: Sequence[str], keys: Keyring, out: str
) -> DataFrame:
    """Decrypt each row using its `key_version` and add an `outcome` column.

    Rows that fail decryption are written to `<out>/quarantine`, still encrypted, and are returned with their
    encrypted columns set to null.
    """
    decrypted = protect.decrypt_by_key_version(df, encrypted_columns, keys)
    is_ok = F.col("outcome") == "ok"
    publish(decrypted.filter(~is_ok), f"{out}/quarantine")
    return decrypted.withColumns(
        {name: F.when(is_ok, F.col(name)) for name in encrypted_columns}
    )


def protect_masked_sample(
    spark: SparkSession, data_dir: str, *, per_country: int = 5
) -> DataFrame:
    """Return a small, deterministic sample of suppliers with sensitive fields masked, safe to show at design time."""
    suppliers = read_table(spark, data_dir, SUPPLIERS).select(
        "row_id", *CODE_COLUMNS, *SENSITIVE_COLUMNS
    )
    return protect.draw_masked_sample(
        suppliers, ["country"], "row_id", SENSITIVE_COLUMNS, per_country
    )


def blind_index_eligibility(
    spark: SparkSession, data_dir: str, *, min_distinct_share: float = 0.5
) -> DataFrame:
    """Report which supplier columns have high enough cardinality for a blind index, and what an index would leak."""
    candidates = read_current_suppliers(spark, data_dir).select(
        "vendor_number", *SENSITIVE_COLUMNS, *CODE_COLUMNS
    )
    return profile.check_index_eligibility(candidates, min_distinct_share)


def blind_index_duplicates(
    spark: SparkSession, data_dir: str, *, keys: Keyring | None = None
) -> DataFrame:
    """Find suppliers that share a tax id, bank account or email, comparing only blind indexes."""
    keys = keys or Keyring.from_environment()
    indexes = matching.build_blind_indexes(
        read_current_suppliers(spark, data_dir), ["vendor_id"], IDENTIFIER_COLUMNS, keys
    )
    return matching.find_shared_values(indexes, "vendor_id").withColumnRenamed(
        "holders", "suppliers"
    )


def blind_index_join(
    spark: SparkSession, data_dir: str, *, keys: Keyring | None = None
) -> DataFrame:
    """Identify invoices payable to another supplier's account or an unknown one, comparing only blind indexes."""
    keys = keys or Keyring.from_environment()
    # Blind indexes depend on the column name, so rename remit_iban to match the supplier column.
    invoices = read_current_invoices(spark, data_dir).withColumnRenamed(
        "remit_iban", "iban"
    )
    invoice_indexes = matching.build_blind_indexes(
        invoices, ["invoice_id", "vendor_id"], ["iban"], keys
    ).drop("column_name")
    supplier_indexes = matching.build_blind_indexes(
        read_table(spark, data_dir, SUPPLIERS), ["vendor_id"], ["iban"], keys
    )
    return matching.check_ownership(invoice_indexes, supplier_indexes, "vendor_id")


def supplier_match_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    max_holders: int = 20,
    keys: Keyring | None = None,
) -> DataFrame:
    """Cluster suppliers linked transitively by shared identifiers, and select each cluster's surviving record."""
    suppliers = read_current_suppliers(spark, data_dir)
    indexes = matching.build_blind_indexes(
        suppliers, ["vendor_id"], IDENTIFIER_COLUMNS, keys or Keyring.from_environment()
    )
    return matching.cluster_records(
        suppliers, indexes, "vendor_id", "row_id", max_holders
    )

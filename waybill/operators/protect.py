"""Encrypt, index, decrypt and mask the sensitive columns of a table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions import crypto
from waybill.functions.columns import any_of, named, total
from waybill.functions.text import masked
from waybill.keys import Keyring
from waybill.literals import create_local_df
from waybill.operators.skew import top_n_per_key

NONE = "none"
AEAD = "aead"
AEAD_BLIND_INDEX = "aead_blind_index"
PROTECTION_MODES = (NONE, AEAD, AEAD_BLIND_INDEX)

# Column name keywords that indicate identifiers used for record matching and other PII, respectively.
IDENTIFIER_WORDS = "tax_id taxid vat iban bank_account account_number email duns external_ref ssn pps".split()
PERSONAL_WORDS = "name address addr phone contact dob birth".split()


def index_column_name(column_name: str) -> str:
    """Return the name of the blind index column for `column_name`."""
    return f"{column_name}_bidx"


def suggest_protection_mode(
    column_name: Column | str,
    identifier_keywords: Sequence[str] = IDENTIFIER_WORDS,
    pii_keywords: Sequence[str] = PERSONAL_WORDS,
) -> Column:
    """Suggest a protection mode from a column name. Keywords match as substrings to err on the side of protection."""

    def contains_any(keywords: Sequence[str]) -> Column:
        return (
            F.lower(column_name).rlike("|".join(map(re.escape, keywords)))
            if keywords
            else F.lit(False)
        )

    return (
        F.when(contains_any(identifier_keywords), AEAD_BLIND_INDEX)
        .when(contains_any(pii_keywords), AEAD)
        .otherwise(NONE)
    )


def suggest_protection_modes(df: DataFrame) -> dict[str, str]:
    """Return the suggested protection mode for each column."""
    column_names_df = create_local_df(
        df.sparkSession, [(name,) for name in df.columns], "name string"
    )
    return dict(
        column_names_df.select("name", suggest_protection_mode("name")).collect()
    )


def get_encrypted_columns(
    columns: Sequence[str], protection_modes: Mapping[str, str]
) -> list[str]:
    """Return the columns configured for encryption. Raises ValueError on an unknown mode or column name case mismatch."""
    for name, mode in protection_modes.items():
        if mode not in PROTECTION_MODES:
            raise ValueError(f"unknown protection {mode!r} for column {name!r}")
        if name not in columns and name.lower() in map(str.lower, columns):
            raise ValueError(
                f"the protection for {name!r} differs in case from the column it seems to mean"
            )
    return [name for name in columns if protection_modes.get(name, NONE) != NONE]


def protect(
    df: DataFrame, protection_modes: Mapping[str, str], keys: Keyring
) -> DataFrame:
    """Encrypt columns with the active key and append blind indexes, as configured in `protection_modes`.

    Raises MissingKeyError if a required key is missing, so plaintext is never leaked.
    """
    spark = df.sparkSession
    plaintext_columns = {
        name: named(name).cast("string")
        for name in get_encrypted_columns(df.columns, protection_modes)
    }
    indexed_columns = [
        name for name in plaintext_columns if protection_modes[name] == AEAD_BLIND_INDEX
    ]
    data_key = keys.data_key(spark) if plaintext_columns else None
    index_pads = keys.index_pads(spark) if indexed_columns else None
    ciphertext_columns = {
        name: crypto.encrypt(plaintext, data_key, name)
        for name, plaintext in plaintext_columns.items()
    }
    blind_indexes = {
        index_column_name(name): crypto.blind_index(
            plaintext_columns[name], index_pads, name
        )
        for name in indexed_columns
    }
    return df.withColumns({**ciphertext_columns, **blind_indexes})


def decrypt_table(
    encrypted_df: DataFrame,
    schema: StructType,
    encrypted_columns: Sequence[str],
    data_key: Column,
) -> DataFrame:
    """Decrypt the output of `protect` and restore `schema`. The job fails if any value fails authentication."""
    decrypted_columns = {
        name: crypto.decrypt(named(name), data_key, name).cast(schema[name].dataType)
        for name in encrypted_columns
    }
    return encrypted_df.withColumns(decrypted_columns).select(*map(named, schema.names))


def decrypt_by_key_version(
    encrypted_df: DataFrame, encrypted_columns: Sequence[str], keys: Keyring
) -> DataFrame:
    """Decrypt each row with the key for its `key_version`, without failing the job on bad records.

    Adds `outcome`: 'no_key' if the keyring lacks the version, 'corrupt' if any value fails authentication, else 'ok'.
    Only 'ok' rows are decrypted; the others keep their ciphertext and can be quarantined as is.
    """
    data_key = F.try_element_at(
        keys.data_key_map(encrypted_df.sparkSession), "key_version"
    )
    decrypt_expr = F.struct(
        *[
            crypto.try_decrypt(named(name), data_key, name).alias(name)
            for name in encrypted_columns
        ]
    )
    decrypted_df = encrypted_df.withColumn(
        "_plain", F.when(data_key.isNotNull(), decrypt_expr)
    )
    plaintext = F.col("_plain")
    is_corrupt = any_of(
        named(name).isNotNull() & plaintext[name].isNull() for name in encrypted_columns
    )
    outcome = (
        F.when(plaintext.isNull(), "no_key").when(is_corrupt, "corrupt").otherwise("ok")
    )
    output_columns = {
        name: F.when(F.col("outcome") == "ok", plaintext[name]).otherwise(named(name))
        for name in encrypted_columns
    }
    return (
        decrypted_df.withColumn("outcome", outcome)
        .withColumns(output_columns)
        .drop("_plain")
    )


def build_protection_report(
    encrypted_df: DataFrame, protection_modes: Mapping[str, str]
) -> DataFrame:
    """Report filled_cells, cipher_chars and distinct_indexes for each column in `protection_modes`."""

    def build_column_stats(name: str, mode: str) -> Column:
        cipher_chars = (
            F.lit(None).cast("bigint") if mode == NONE else total(F.length(named(name)))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(mode).alias("encryption"),
            F.count(named(name)).alias("filled_cells"),
            cipher_chars.alias("cipher_chars"),
        )

    report_df = encrypted_df.agg(
        F.array(
            *[build_column_stats(*item) for item in protection_modes.items()]
        ).alias("sizes")
    ).select(F.inline("sizes"))
    distinct_index_counts = [
        F.when(
            F.col("column_name") == name,
            encrypted_df.agg(F.count_distinct(named(index_column_name(name)))).scalar(),
        )
        for name, mode in protection_modes.items()
        if mode == AEAD_BLIND_INDEX
    ]
    return report_df.withColumn(
        "distinct_indexes",
        F.coalesce(*distinct_index_counts, F.lit(None).cast("bigint")),
    )


def draw_masked_sample(
    df: DataFrame,
    group_columns: Sequence[str],
    row_key: str,
    sensitive_columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Deterministically sample `n` rows per group using a hash of `row_key`, and mask `sensitive_columns`."""
    row_key_hash = F.sha2(named(row_key).cast("string"), 256)
    sample_df = top_n_per_key(
        df.withColumn("_lot", row_key_hash), group_columns, ["_lot"], n
    ).drop("_lot", "rank")
    return sample_df.withColumns(
        {name: masked(named(name).cast("string")) for name in sensitive_columns}
    )

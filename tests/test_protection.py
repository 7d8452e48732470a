"""Tests for encryption, blind indexes and key management. All keys and identifiers here are synthetic test data."""

import base64
import hmac
import json
from datetime import date
from decimal import Decimal
from inspect import signature

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, table
from waybill.functions import crypto
from waybill.jobs import all_jobs
from waybill.keys import KEYS_ENV_VAR, Keyring, MissingKeyError
from waybill.operators.protect import (
    AEAD,
    AEAD_BLIND_INDEX,
    NONE,
    protect,
    decrypt_table,
    suggest_protection_modes,
)
from waybill.plans.protection import decrypt_history

KEYS = Keyring(
    {"v1": bytes(range(32)), "v2": bytes(range(100, 132))}, bytes(range(50, 82))
)


def expected_blind_index(domain, value):
    if value is None:
        return None
    return hmac.digest(
        KEYS.index_key, f"{domain}|{value.strip().lower()}".encode(), "sha256"
    ).hex()


def test_ciphertext_uses_standard_gcm_layout(spark):
    # Test case 14 of the GCM specification: the key, nonce and 16-byte plaintext are all zeros.
    ciphertext = bytes(12) + bytes.fromhex(
        "cea7403d4d606b6e074ec5d3baf39d18d0d1c8a799996bf0265b98b5d48ab919"
    )
    encrypted_col = F.lit(base64.b64encode(ciphertext).decode())
    assert_rows(
        spark.range(1).select(crypto.decrypt(encrypted_col, F.lit(bytes(32)), "")),
        [("\0" * 16,)],
    )


def test_encryption_round_trip_preserves_values_and_types(spark):
    rows = [
        ("é" * 300, Decimal("1.50"), date(1970, 1, 2), "A"),
        ("", None, None, None),
        (None, None, None, ""),
    ]
    df = table(
        spark, "`full.name` string, pay decimal(9,2), born date, status string", *rows
    )
    modes = {
        "full.name": AEAD_BLIND_INDEX,
        "pay": AEAD,
        "born": AEAD,
        "status": NONE,
        "absent": AEAD,
    }
    encrypted_df = protect(df, modes, KEYS)
    expected_indexes = [
        (status, expected_blind_index("full.name", name)) for name, *_, status in rows
    ]
    assert_rows(encrypted_df.select("status", "`full.name_bidx`"), expected_indexes)
    assert_rows(
        decrypt_table(encrypted_df, df.schema, df.columns[:3], KEYS.data_key(spark)),
        rows,
    )


def test_decryption_fails_with_wrong_key(spark):
    df = table(spark, "name string", "Acme")
    with pytest.raises(PySparkException, match="AES_CRYPTO_ERROR"):
        decrypt_table(
            protect(df, {"name": AEAD}, KEYS),
            df.schema,
            ["name"],
            KEYS.data_key(spark, "v2"),
        ).collect()


@pytest.mark.parametrize(
    ("choices", "keys", "error"),
    [
        ({"name": AEAD}, Keyring(), MissingKeyError),
        ({"name": AEAD_BLIND_INDEX}, Keyring(KEYS.data_keys), MissingKeyError),
        ({"name": "rot13"}, KEYS, ValueError),
        ({"NAME": AEAD}, KEYS, ValueError),
    ],
)
def test_protection_fails_closed(spark, choices, keys, error):
    with pytest.raises(error):
        protect(table(spark, "name string", "Acme"), choices, keys)


def test_keys_do_not_leak_into_query_plan_or_repr(spark):
    encrypted_df = protect(spark.range(3), {"id": AEAD_BLIND_INDEX}, KEYS)
    encrypted_df.collect()
    debug_output = (encrypted_df._jdf.queryExecution().toString() + repr(KEYS)).lower()
    for secret in (
        KEYS.data_keys["v1"],
        KEYS.index_key,
        *crypto.hmac_pads(KEYS.index_key),
    ):
        encodings = (secret.hex(), base64.b64encode(secret).decode(), repr(secret))
        assert not any(encoded.lower() in debug_output for encoded in encodings)


def test_keyring_loads_from_secret_reference(monkeypatch, tmp_path):
    encoded_keys = {
        version: base64.b64encode(key).decode()
        for version, key in KEYS.data_keys.items()
    }
    index_key = base64.b64encode(KEYS.index_key).decode()
    secret = json.dumps(
        {"data_keys": encoded_keys, "index_key": index_key, "active_version": "v1"}
    )
    monkeypatch.setenv("MIGRATION_KEYS", secret)
    (tmp_path / "keys").write_text(secret)
    assert (
        Keyring.from_secret("env:MIGRATION_KEYS")
        == Keyring.from_secret(f"file:{tmp_path}/keys")
        == KEYS
    )
    with pytest.raises(ValueError, match="cannot read the secret"):
        Keyring.from_secret(f"file:{tmp_path}/absent")
    with pytest.raises(ValueError, match="32 bytes"):
        Keyring({"v1": b"short"})


def test_unwrapping_requires_matching_master_key(spark):
    master_key = bytes(range(200, 232))
    index_only_keyring = Keyring(index_key=KEYS.index_key)
    wrapped_keys = KEYS.wrapped(spark, master_key)
    assert index_only_keyring.with_unwrapped(spark, wrapped_keys, master_key) == KEYS
    with pytest.raises(MissingKeyError, match="v1, v2"):
        index_only_keyring.with_unwrapped(spark, wrapped_keys, bytes(32))


def test_suggests_protection_modes_from_column_names(spark):
    expected = {
        **dict.fromkeys(
            ["TAX_ID", "payee_bank_account", "EMAIL_ADDRESS", "vendor_vat_number"],
            AEAD_BLIND_INDEX,
        ),
        **dict.fromkeys(["VENDOR_NAME", "addr_line1", "contact_phone"], AEAD),
        **dict.fromkeys(["STATUS", "account_type", "LAST_UPDATE_DATE"], NONE),
    }
    assert (
        suggest_protection_modes(
            table(spark, ", ".join(f"{name} string" for name in expected))
        )
        == expected
    )


def test_decrypt_history_with_multiple_key_versions(spark, out):
    def encrypt(version, context="name"):
        return (
            spark.range(1)
            .select(crypto.encrypt(F.lit(" é"), KEYS.data_key(spark, version), context))
            .first()[0]
        )

    # The undecryptable values are corrupted on purpose.
    valid = [(1, "v1", encrypt("v1")), (2, "v2", encrypt("v2")), (3, "v1", None)]
    corrupt = [
        (4, "v1", encrypt("v2")),
        (5, "v1", encrypt("v1", "tax_id")),
        (6, "v1", "not base64!"),
        (7, "v1", ""),
    ]
    missing_key = [(8, "v3", encrypt("v1")), (9, None, None)]
    encrypted_df = table(
        spark, "id int, key_version string, name string", *valid, *corrupt, *missing_key
    )
    quarantined = [(*row, "corrupt") for row in corrupt] + [
        (*row, "no_key") for row in missing_key
    ]
    decrypted = [(1, "v1", " é", "ok"), (2, "v2", " é", "ok"), (3, "v1", None, "ok")]
    failed = [
        (row_id, version, None, status) for row_id, version, _, status in quarantined
    ]
    assert_rows(decrypt_history(encrypted_df, ["name"], KEYS, out), decrypted + failed)
    assert_rows(spark.read.parquet(f"{out}/quarantine"), quarantined)


@pytest.mark.parametrize(
    "name",
    [name for name, job in all_jobs().items() if "keys" in signature(job).parameters],
)
def test_jobs_fail_without_configured_keys(spark, sample, monkeypatch, name):
    monkeypatch.delenv(KEYS_ENV_VAR)
    with pytest.raises(MissingKeyError, match="needs keys"):
        all_jobs()[name](spark, sample.folder)

"""Manage secrets and encryption keys without exposing them in query plans, logs or files."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from waybill.functions.crypto import encrypt, hmac_pads, try_decrypt
from waybill.literals import create_local_df

KEY_BYTES = 32
WRAP_CONTEXT = "data-key"
KEYS_ENV_VAR = "WAYBILL_KEYS"

SecretResolver = Callable[[str], Mapping[str, Any]]


class MissingKeyError(LookupError):
    """Raised when a required key is not available in the keyring."""


def resolve_secret(handle: str) -> Mapping[str, Any]:
    """Load the JSON secret referenced by a handle of the form `env:VARIABLE` or `file:/mounted/secret`."""
    scheme, _, name = handle.partition(":")
    if scheme not in ("env", "file"):
        raise ValueError("a secret handle starts with 'env:' or 'file:'")
    try:
        return json.loads(
            os.environ[name]
            if scheme == "env"
            else Path(name).read_text(encoding="utf-8")
        )
    except (KeyError, OSError, ValueError) as error:
        # Suppress exception chaining because a parse error contains the raw secret.
        raise ValueError(
            f"cannot read the secret {handle} ({type(error).__name__})"
        ) from None


@dataclass(frozen=True)
class Keyring:
    """Versioned AES-256 data keys, the active version for new data, and the blind index key.

    A key passed as a literal would appear in every query plan and in the event log. Keys are therefore passed to
    Spark as scalar subqueries over a single-row DataFrame, whose contents do not appear in plans.
    """

    data_keys: Mapping[str, bytes] = field(default_factory=dict, repr=False)
    index_key: bytes | None = field(default=None, repr=False)
    active_version: str = "v1"

    def __post_init__(self) -> None:
        keys = [
            key for key in (*self.data_keys.values(), self.index_key) if key is not None
        ]
        if any(len(key) != KEY_BYTES for key in keys):
            raise ValueError(f"every key must have {KEY_BYTES} bytes")

    @classmethod
    def from_secret(
        cls, handle: str, resolve: SecretResolver = resolve_secret
    ) -> Keyring:
        """Load `{"data_keys": {version: base64}, "index_key": base64, "active_version": version}`."""
        secret = resolve(handle)
        data_keys = {
            version: base64.b64decode(key)
            for version, key in secret["data_keys"].items()
        }
        index_key = (
            base64.b64decode(secret["index_key"]) if "index_key" in secret else None
        )
        return cls(data_keys, index_key, secret["active_version"])

    @classmethod
    def from_environment(cls) -> Keyring:
        """Load the default keyring for jobs from $WAYBILL_KEYS. Raises MissingKeyError if the variable is unset."""
        if KEYS_ENV_VAR not in os.environ:
            raise MissingKeyError(
                f"this job needs keys; pass keys= or set {KEYS_ENV_VAR}"
            )
        return cls.from_secret(f"env:{KEYS_ENV_VAR}")

    def as_secret(self) -> str:
        """Serialize the keyring for a secret store, in the JSON format that `from_secret` reads."""
        secret = {
            "data_keys": dict(self.data_keys),
            "index_key": self.index_key,
            "active_version": self.active_version,
        }
        payload = {name: value for name, value in secret.items() if value is not None}
        return json.dumps(payload, default=lambda key: base64.b64encode(key).decode())

    @classmethod
    def for_rehearsal(cls, *versions: str) -> Keyring:
        """Derive keys from public labels, with the last version active. Insecure: do not use on real data."""
        data_keys = {
            version: hashlib.sha256(f"data-{version}".encode()).digest()
            for version in versions
        }
        return cls(data_keys, hashlib.sha256(b"index").digest(), versions[-1])

    def wrapped(
        self, spark: SparkSession, master_key: bytes, context: str = WRAP_CONTEXT
    ) -> dict[str, str]:
        """Wrap the data keys with a master key for safe storage. Master key rotation only requires rewrapping."""
        rows = [(version, key, master_key) for version, key in self.data_keys.items()]
        keys_df = create_local_df(
            spark, rows, "version string, key binary, master binary"
        )
        return dict(
            keys_df.select(
                "version", encrypt(F.col("key"), F.col("master"), context)
            ).collect()
        )

    def with_unwrapped(
        self,
        spark: SparkSession,
        wrapped_keys: Mapping[str, str],
        master_key: bytes,
        context: str = WRAP_CONTEXT,
    ) -> Keyring:
        """Return a copy with the given data keys unwrapped and added. Raises MissingKeyError if any fail to unwrap."""
        rows = [
            (version, ciphertext, master_key)
            for version, ciphertext in wrapped_keys.items()
        ]
        wrapped_df = create_local_df(
            spark, rows, "version string, cell string, master binary"
        )
        unwrapped = try_decrypt(F.col("cell"), F.col("master"), context).cast("binary")
        keys = dict(wrapped_df.select("version", unwrapped).collect())
        if failed_versions := [version for version, key in keys.items() if key is None]:
            raise MissingKeyError(
                f"data key {', '.join(failed_versions)} could not be unwrapped"
            )
        return replace(
            self,
            data_keys={
                **self.data_keys,
                **{version: bytes(key) for version, key in keys.items()},
            },
        )

    def data_key(self, spark: SparkSession, version: str | None = None) -> Column:
        """Return the data key for `version`, defaulting to the active version."""
        version = version or self.active_version
        if version not in self.data_keys:
            raise MissingKeyError(f"no data key of version {version!r}")
        return create_local_df(
            spark, [(self.data_keys[version],)], "key binary"
        ).scalar()

    def data_key_map(self, spark: SparkSession) -> Column:
        """Return all data keys as a map from version to key."""
        return create_local_df(
            spark, [(list(self.data_keys.items()),)], "keys map<string, binary>"
        ).scalar()

    def index_pads(self, spark: SparkSession) -> Column:
        """Return the blind index key as the struct of HMAC pads that `blind_index` expects."""
        if self.index_key is None:
            raise MissingKeyError("no blind index key")
        schema = "pads struct<inner_pad: binary, outer_pad: binary>"
        return create_local_df(spark, [(hmac_pads(self.index_key),)], schema).scalar()

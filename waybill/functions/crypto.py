"""AES-256-GCM field-level encryption and HMAC-SHA256 blind indexes, implemented with Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import normalized

# Block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_IPAD_BYTE = 0x36
_OPAD_BYTE = 0x5C


def encrypt(plaintext: Column, key: Column, context: str) -> Column:
    """Encrypt a value and return the random 12-byte nonce, ciphertext and 16-byte tag as one Base64 string.

    `context`, usually the column name, is authenticated as AAD, so ciphertext cannot be moved to another column.
    """
    random_nonce = F.lit(b"")
    encrypted = F.aes_encrypt(
        plaintext, key, F.lit("GCM"), F.lit("NONE"), random_nonce, F.lit(context)
    )
    # Depending on a session setting, base64 inserts line breaks into its output.
    return F.replace(F.base64(encrypted), F.lit("\r\n"))


def decrypt(ciphertext: Column, key: Column, context: str) -> Column:
    """Decrypt a value, failing the job if authentication fails."""
    return F.aes_decrypt(
        F.unbase64(ciphertext), key, F.lit("GCM"), F.lit("NONE"), F.lit(context)
    ).cast("string")


def try_decrypt(ciphertext: Column, key: Column, context: str) -> Column:
    """Decrypt a value, returning null if authentication fails."""
    encrypted = F.try_to_binary(ciphertext, F.lit("base64"))
    return F.try_aes_decrypt(
        encrypted, key, F.lit("GCM"), F.lit("NONE"), F.lit(context)
    ).cast("string")


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA256."""
    block = key.ljust(_BLOCK_BYTES, b"\0")
    return bytes(byte ^ _IPAD_BYTE for byte in block), bytes(
        byte ^ _OPAD_BYTE for byte in block
    )


def blind_index(text: Column, pads: Column, domain: Column | str) -> Column:
    """Compute an HMAC to use as a join key for protected values, ignoring case and surrounding whitespace.

    Equal values match only within the same `domain`, usually the column name. Nulls are preserved.
    """
    message = F.concat(F.lit(domain), F.lit("|"), normalized(text)).cast("binary")
    inner_hash = F.unhex(F.sha2(F.concat(pads["inner_pad"], message), 256))
    return F.sha2(F.concat(pads["outer_pad"], inner_hash), 256)

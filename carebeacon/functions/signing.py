"""Request signing with HMAC-SHA256 (RFC 2104), built on Spark's `sha2`."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, sha2, unhex

_SHA256_BLOCK_BYTES = 64
_MIN_EPOCH_MILLIS = 10**12


def derive_hmac_keys(secret: str) -> tuple[bytes, bytes]:
    """Derive the inner and outer HMAC keys from a secret of any length.

    The derived keys are as sensitive as the secret itself.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in key), bytes(byte ^ 0x5C for byte in key)


def hmac_sha256(inner_key: Column, outer_key: Column, message: Column) -> Column:
    """Compute the lowercase hex HMAC of a UTF-8 message, using keys from `derive_hmac_keys`."""
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def epoch_seconds(col_name: str) -> Column:
    """Parse a timestamp header column in seconds or milliseconds to seconds; null if invalid."""
    epoch_sql = (
        rf"try_cast(regexp_extract({col_name}, r'^ *+([+-]?[0-9]++) *+\z') AS BIGINT)"
    )
    return expr(f"{epoch_sql} DIV if({epoch_sql} >= {_MIN_EPOCH_MILLIS}, 1000, 1)")

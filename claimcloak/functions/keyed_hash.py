"""HMAC-SHA-256 (RFC 2104) implemented with Spark's built-in functions."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    length,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

# The SHA-256 block size in bytes, and the ipad and opad bytes from RFC 2104.
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def encode_key(key: str | bytes) -> bytes:
    """Return the key as bytes, encoding strings as UTF-8."""
    return key.encode() if isinstance(key, str) else key


def secret(value: bytes) -> Column:
    """Return a constant column whose value does not appear in query plans.

    A literal would be printed by `explain()` and stored in event logs. A scalar subquery over one
    local row is evaluated once, triggers no Spark job, and exposes only its column name.
    """
    table = pa.table({"secret": pa.array([value], pa.binary())})
    return SparkSession.active().createDataFrame(table).scalar()


def hmac_sha256(key: str | bytes | Column, message: Column) -> Column:
    """Return the HMAC hex digest of a message, using a constant key or a binary key column."""
    pad = _pad_column if isinstance(key, Column) else _pad_constant
    inner_digest = sha2(concat(pad(key, INNER_PAD), message.cast("binary")), 256)
    return sha2(concat(pad(key, OUTER_PAD), unhex(inner_digest)), 256)


def parse_hex_digits(digest: Column, start: int | Column, num_digits: int) -> Column:
    """Parse up to 15 hex digits from the 1-based position `start` as a non-negative bigint."""
    return conv(substring(digest, start, num_digits), 16, 10).cast("bigint")


def _pad_constant(key: str | bytes, pad: int) -> Column:
    key_bytes = encode_key(key)
    if len(key_bytes) > BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    return secret(bytes(byte ^ pad for byte in key_bytes.ljust(BLOCK_BYTES, b"\0")))


def _pad_column(key: Column, pad: int) -> Column:
    """XOR the key block with the pad in 32-bit words, since Spark has no XOR on binary values."""
    key_hex = when(length(key) > BLOCK_BYTES, sha2(key, 256)).otherwise(F.hex(key))
    words = regexp_extract_all(rpad(key_hex, 2 * BLOCK_BYTES, "0"), lit(".{8}"), 0)
    mask = int.from_bytes(bytes([pad] * 4), "big")
    masked_words = transform(
        words,
        lambda word: lpad(F.hex(parse_hex_digits(word, 1, 8).bitwiseXOR(mask)), 8, "0"),
    )
    return unhex(array_join(masked_words, ""))

"""Add noise to published counts so that releases don't reveal exact small differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, floor, lit, ln

from claimcloak.errors import TokenKeyError
from claimcloak.functions.keyed_hash import parse_hex_digits, hmac_sha256

# 13 hex digits are 52 bits, which a double can represent exactly.
DRAW_DIGITS = 13


def with_noise(id_list: DataFrame, seed: str | bytes, scale: float = 2.0) -> DataFrame:
    """Return `tin` and `noisy_cnt`, the person count plus two-sided geometric noise.

    The noise is an integer k with probability proportional to exp(-|k| / scale). It is the
    difference of two geometric samples (Ghosh, Roughgarden and Sundararajan, STOC 2009) derived
    from a keyed hash of the TIN and its count. The same TIN and count always get the same noise,
    so it can't be averaged out over repeated releases. Keep the seed as secret as a token key.
    """
    if not seed:
        raise TokenKeyError("A secret seed is required.")
    if scale <= 0:
        raise ValueError("The scale of the noise must be positive.")
    message = concat_ws(":", lit("noise"), col("cnt_bene_id").cast("string"), "tin")
    digest = col("digest")
    noise = _sample_geometric(digest, 1, scale) - _sample_geometric(
        digest, 1 + DRAW_DIGITS, scale
    )
    return id_list.withColumn("digest", hmac_sha256(seed, message)).select(
        "tin", (col("cnt_bene_id") + noise).alias("noisy_cnt")
    )


def _sample_geometric(digest: Column, start: int, scale: float) -> Column:
    uniform = (parse_hex_digits(digest, start, DRAW_DIGITS) + 1) / 16**DRAW_DIGITS
    return floor(-scale * ln(uniform))

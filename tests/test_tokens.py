"""Tests for keyed tokenization. All keys and identifiers are synthetic test data."""

import hmac

import pytest
from pyspark.sql.functions import col, lit, when

from claimcloak.errors import TokenKeyError
from claimcloak.functions.keyed_hash import hmac_sha256
from claimcloak.functions.portable_token import python_token
from claimcloak.functions.tokens import FULL_MODULUS, Tokenizer
from claimcloak.operators.frames import literal_frame
from claimcloak.operators.tokenize import coverage, with_tokens
from tests.support import get_query_plan
from tests.warehouses import MALFORMED_TINS, WELL_FORMED_TINS

# Test cases 2 and 6 of RFC 4231: a short key, and one longer than a block.
HMAC_VECTORS = [
    (
        b"Jefe",
        "what do ya want for nothing?",
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
    ),
    (
        b"\xaa" * 131,
        "Test Using Larger Than Block-Size Key - Hash Key First",
        "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54",
    ),
]


def tokenize_tins(spark, tokenizer, tins):
    df = literal_frame(spark, [(tin,) for tin in tins], "tin string")
    return dict(with_tokens(df, tokenizer).collect())


@pytest.mark.parametrize(
    ("key", "message", "digest"), HMAC_VECTORS, ids=["short", "long"]
)
def test_hmac_matches_rfc_4231_for_constant_and_column_keys(
    spark, key, message, digest
):
    digest_cols = [hmac_sha256(key_arg, lit(message)) for key_arg in (key, lit(key))]
    assert tuple(spark.range(1).select(*digest_cols).first()) == (digest, digest)


def test_hmac_handles_column_key_lengths_around_block_size(spark):
    keys = [bytes(range(200, 200 - length, -1)) for length in range(130)] + [b"6\\\0"]
    df = literal_frame(spark, [(key,) for key in keys], "key binary")
    for key, digest in df.select("key", hmac_sha256(col("key"), lit("é"))).collect():
        assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


@pytest.mark.parametrize(
    ("key", "modulus", "token"),
    [
        ("fixture-key", FULL_MODULUS, "V1129373747823081232"),
        ("other-key", FULL_MODULUS, "V0598994700461017747"),
        (b"fixture-key", 1000, "V0000000000000000232"),
    ],
)
def test_known_tokens(spark, key, modulus, token):
    assert tokenize_tins(spark, Tokenizer(key, modulus), ["000000001"]) == {
        "000000001": token
    }


def test_builtin_and_python_tokens_match_and_skip_malformed_values(spark):
    tins = [*WELL_FORMED_TINS, *MALFORMED_TINS, None]
    builtin_tokens = tokenize_tins(spark, Tokenizer("clé", 10**12), tins)
    assert builtin_tokens == tokenize_tins(
        spark, Tokenizer("clé", 10**12, python_token), tins
    )
    assert [tin for tin, token in builtin_tokens.items() if token] == WELL_FORMED_TINS


def test_custom_function_errors_are_isolated_per_row_and_nulls_are_skipped(spark):
    def faulty_tokenize(tin, key, modulus):
        results = {
            "ok": key[0] + modulus,
            "none": None,
            "number": 7,
            "surrogate": "\ud800",
        }
        return "called" if tin is None else results[tin]

    tins = ["ok", "boom", "none", "number", "surrogate", None]
    assert tokenize_tins(spark, Tokenizer(("k",), "m", faulty_tokenize), tins) == {
        "ok": "km",
        "boom": None,
        "none": None,
        "number": "7",
        "surrogate": None,
        None: None,
    }


def test_custom_function_allows_arbitrary_keyword_only_parameter_names(spark):
    def legacy_tokenize(number, *, secret, size, prefix="T"):
        return f"{prefix}-{number}-{secret}-{size}"

    assert tokenize_tins(spark, Tokenizer("k", 9, legacy_tokenize), ["1"]) == {
        "1": "T-1-k-9"
    }


@pytest.mark.parametrize(
    "function",
    [
        lambda tin, key, *, modulus=10**12: f"{tin}{key}{modulus}",
        lambda *, ein, main_key, modulus=10**12: f"{ein}{main_key}{modulus}",
        lambda *, key, modulus, tin: f"{tin}{key}{modulus}",
        lambda key, modulus, tin: f"{tin}{key}{modulus}",
        lambda a, /, b=None, *, c=None, d="": f"{a}{b}{c}{d}",
        lambda a, prefix="", *, b, c: f"{prefix}{a}{b}{c}",
        lambda *args, size, prefix="": f"{prefix}{args[0]}{args[1]}{size}",
        lambda **kwargs: "{tin}{key}{modulus}".format(**kwargs),
    ],
)
def test_arguments_bind_by_known_name_with_positional_fallback(spark, function):
    assert tokenize_tins(spark, Tokenizer("k", 9, function), ["1"]) == {"1": "1k9"}


@pytest.mark.parametrize("function", ["text", lambda tin: tin, lambda *, a, b, c, d: a])
def test_constructor_rejects_incompatible_function(function):
    with pytest.raises(TokenKeyError):
        Tokenizer("k", 9, function)


@pytest.mark.parametrize(
    "arguments", [(None,), ("",), (b"",), (5,), ("k", None), ("k", 1), ("k", 2**60 + 1)]
)
def test_constructor_rejects_invalid_key_or_modulus(arguments):
    with pytest.raises(TokenKeyError):
        Tokenizer(*arguments)


def test_key_is_not_exposed_in_query_plans_or_repr(spark):
    tokenizer = Tokenizer("hush-hush")
    tins_df = spark.range(3).select(col("id").cast("string").alias("tin"))
    tokenized_df = with_tokens(tins_df, tokenizer).withColumn(
        "own", tokenizer.recipient_key(col("tin"))
    )
    debug_output = (
        get_query_plan(tokenized_df, "extended")
        + get_query_plan(tokenized_df, "formatted")
        + repr(tokenizer)
    ).lower()
    for pad in (0x00, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in b"hush-hush").hex() not in debug_output
    assert "hush" not in debug_output


@pytest.mark.parametrize(
    ("tokenized", "total", "percent"),
    [(1, 16, 6.2), (3, 16, 18.8), (7, 2000, 0.4), (0, 0, None)],
)
def test_success_rate_rounds_half_to_even(spark, tokenized, total, percent):
    token_list_df = spark.range(total).select(
        when(col("id") < tokenized, "V").alias("vtin")
    )
    assert tuple(coverage(token_list_df).first()) == (
        total,
        tokenized,
        total - tokenized,
        percent,
    )

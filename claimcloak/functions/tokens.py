"""Keyed tokenisation of tax identifiers (TINs)."""

from collections.abc import Callable
from dataclasses import dataclass, field
from inspect import Parameter, Signature, signature
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    pandas_udf,
    struct,
    when,
)

from claimcloak.errors import TokenKeyError
from claimcloak.functions import portable_token
from claimcloak.functions.identifiers import is_well_formed
from claimcloak.functions.keyed_hash import (
    parse_hex_digits,
    hmac_sha256,
    encode_key,
    secret,
)

# A token is "V" followed by 19 decimal digits, derived from the first 60 bits of the TIN's HMAC.
TOKEN_PREFIX = "V"
TOKEN_DIGITS = 19
TOKEN_BITS = 60
FULL_MODULUS = 2**TOKEN_BITS

TokenFunction = Callable[..., str | None]
ARGUMENTS = ("tin", "key", "modulus")

# Outcomes of a token function call. If the call raises, the outcome is the exception class name.
TOKEN_OUTCOME = "token"
NULL_OUTCOME = "null_result"

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(portable_token)


@dataclass(frozen=True)
class Tokenizer:
    """Generates deterministic tokens from a TIN, a key and a modulus.

    Attributes:
        key: The secret key. Anyone who has it can recompute every token.
        modulus: The size of the token space; n TINs produce about n^2 / (2 * modulus)
            colliding pairs.
        function: A custom token function that replaces the built-in algorithm. It takes the TIN,
            key and modulus, and determines their types. Parameters named `tin`, `key` or
            `modulus` are matched by name; the others receive the remaining values in that order.
    """

    key: Any = field(repr=False)
    modulus: Any = FULL_MODULUS
    function: TokenFunction | None = None

    def __post_init__(self) -> None:
        if self.key in (None, "", b"") or self.modulus is None:
            raise TokenKeyError("Both a key and a modulus are required.")
        if self.function is not None:
            _adapt_to_positional_args(self.function)
        elif not isinstance(self.key, str | bytes):
            raise TokenKeyError("The key must be text or bytes.")
        elif not isinstance(self.modulus, int) or not 2 <= self.modulus <= FULL_MODULUS:
            raise TokenKeyError(
                f"The modulus must be a whole number from 2 to 2^{TOKEN_BITS}."
            )

    def token(self, tin: Column) -> Column:
        """Return the token for each TIN, or null if it can't be tokenised."""
        if self.function is not None:
            return self.attempt(tin)["vtin"]
        return self._built_in(self.key, tin)

    def attempt(self, tin: Column) -> Column:
        """Tokenise each TIN once and return a struct of its `vtin` and the call's `outcome`."""
        if self.function is not None:
            return _make_safe_udf(
                _adapt_to_positional_args(self.function), self.key, self.modulus
            )(tin)
        outcome = when(is_well_formed(tin), TOKEN_OUTCOME).otherwise(NULL_OUTCOME)
        return struct(
            self._built_in(self.key, tin).alias("vtin"), outcome.alias("outcome")
        )

    def recipient_key(self, recipient: Column) -> Column:
        """Derive the key `<key>/<recipient>`, so that tokens can't be linked across recipients."""
        if self.function is not None:
            raise TokenKeyError(
                "Keys for each recipient need the built-in token algorithm."
            )
        return concat(secret(encode_key(self.key) + b"/"), recipient.cast("binary"))

    def token_under(self, key_column: str, tin: Column) -> Column:
        """Compute the built-in token using the per-row binary key in `key_column`."""
        return self._built_in(col(key_column), tin)

    def _built_in(self, key: str | bytes | Column, tin: Column) -> Column:
        digits = lpad(
            (token_number(key, tin) % self.modulus).cast("string"), TOKEN_DIGITS, "0"
        )
        # Spark pushes a non-null token filter down to the claims. Since `concat_ws` never returns
        # null, the filter simplifies to the regex check, which avoids hashing every claim.
        return when(is_well_formed(tin), concat_ws("", lit(TOKEN_PREFIX), digits))


def token_number(key: str | bytes | Column, tin: Column) -> Column:
    """Return the first 60 bits of the TIN's HMAC as an integer, before the modulus is applied."""
    return parse_hex_digits(hmac_sha256(key, tin), 1, TOKEN_BITS // 4)


def _adapt_to_positional_args(function: TokenFunction) -> TokenFunction:
    """Wrap a token function so that it accepts `(tin, key, modulus)` positionally.

    Incompatible signatures are rejected here on the driver, because on the executors the error
    would only show up as null tokens.
    """
    try:
        sig = signature(function)
        arg_indices, kwarg_indices = _resolve_argument_bindings(sig)
        sig.bind(*arg_indices, **kwarg_indices)
    except (TypeError, ValueError) as error:
        raise TokenKeyError(
            "A token function takes an identifier, a key and a modulus."
        ) from error
    return lambda *args: function(
        *[args[index] for index in arg_indices],
        **{name: args[index] for name, index in kwarg_indices.items()},
    )


def _resolve_argument_bindings(sig: Signature) -> tuple[list[int], dict[str, int]]:
    """Return the `ARGUMENTS` indices to pass positionally and those to pass by keyword."""
    slot_counts = {Parameter.VAR_POSITIONAL: len(ARGUMENTS), Parameter.VAR_KEYWORD: 0}
    params = [
        param
        for param in sig.parameters.values()
        for _ in range(slot_counts.get(param.kind, 1))
    ]

    def is_optional(position: int) -> bool:
        param = params[position]
        has_default = (
            param.default is not Parameter.empty and param.name not in ARGUMENTS
        )
        return has_default or param.kind is Parameter.VAR_POSITIONAL

    bound_positions = sorted(
        sorted(range(len(params)), key=is_optional)[: len(ARGUMENTS)]
    )
    names = [params[position].name for position in bound_positions]
    unmatched_indices = iter(
        [index for index, name in enumerate(ARGUMENTS) if name not in names]
    )
    arg_indices, kwarg_indices = [], {}
    for position, name in zip(bound_positions, names, strict=True):
        index = ARGUMENTS.index(name) if name in ARGUMENTS else next(unmatched_indices)
        if (
            position == len(arg_indices)
            and params[position].kind is not Parameter.KEYWORD_ONLY
        ):
            arg_indices.append(index)
        else:
            kwarg_indices[name] = index
    return arg_indices, kwarg_indices | {
        ARGUMENTS[index]: index for index in unmatched_indices
    }


def _make_safe_udf(
    function: TokenFunction, key: Any, modulus: Any
) -> Callable[[Column], Column]:
    """Wrap a token function in a pandas UDF that catches exceptions per row.

    Only the exception class name is recorded, because the message may contain the TIN or the key.
    """

    def try_tokenize(tin: str | None) -> tuple[str | None, str]:
        try:
            token = None if pd.isna(tin) else function(tin, key, modulus)
            if token is None:
                return None, NULL_OUTCOME
            # Round-trip through UTF-8 so that invalid Unicode fails this row, not the Arrow batch.
            return str(token).encode().decode(), TOKEN_OUTCOME
        except BaseException as error:
            return None, type(error).__name__

    @pandas_udf("vtin string, outcome string")
    def tokenize_batch(tins: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(try_tokenize, tins), columns=["vtin", "outcome"], dtype=object
        )

    # Prevent pushdown of a non-null token filter, which would call the UDF for every claim.
    return tokenize_batch.asNondeterministic()

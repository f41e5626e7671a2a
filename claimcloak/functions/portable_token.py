"""Pure-Python implementation of the built-in token algorithm, for key holders without Spark.

It also serves as the reference signature for custom token functions.
"""

import hmac


def python_token(tin: str, key: str, modulus: int) -> str:
    """Return the token for a TIN, raising `ValueError` unless the TIN is nine ASCII digits."""
    if not (len(tin) == 9 and tin.isascii() and tin.isdigit()):
        raise ValueError("An identifier is exactly nine ASCII digits.")
    digest = hmac.new(key.encode(), tin.encode(), "sha256").hexdigest()
    return f"V{int(digest[:15], 16) % modulus:019d}"

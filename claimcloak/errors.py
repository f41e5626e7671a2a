"""Exceptions that abort a job. Error messages never contain a TIN or a key."""


class ReleaseError(Exception):
    """A job aborted before modifying any of its outputs."""


class SourceError(ReleaseError):
    """An input table can't be unioned with the others without distorting the counts."""


class TokenKeyError(ReleaseError):
    """The key or modulus is missing, out of range, or inconsistent with the saved tokens."""


class TokenCollisionError(ReleaseError):
    """Two TINs would be released under the same token."""


class TokenFunctionError(ReleaseError):
    """A custom token function produced no tokens.

    Attributes:
        outcomes: The number of TINs for each exception class and for `null_result`.
    """

    def __init__(self, message: str, outcomes: dict[str, int]) -> None:
        super().__init__(message)
        self.outcomes = outcomes

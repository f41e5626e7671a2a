"""The disclosure policy that determines which identifiers and cells may be released."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from claimcloak.functions.identifiers import is_well_formed


@dataclass(frozen=True)
class Policy:
    """A small-cell suppression threshold and the sentinel identifiers to exclude.

    Attributes:
        threshold: A group is released only if its beneficiary count is strictly greater than this.
        sentinels: Placeholder values that billing systems write when the identifier is missing.
    """

    threshold: int = 10
    sentinels: tuple[str, ...] = ("000000000",)

    def __post_init__(self) -> None:
        if self.threshold < 0:
            raise ValueError("The threshold can't be negative.")
        if isinstance(self.sentinels, str):
            raise ValueError(
                "Give the sentinels as a tuple of strings, not as one string."
            )

    def to_text(self) -> str:
        """Serialise the policy to JSON for storage with a release."""
        return json.dumps(asdict(self))

    @classmethod
    def from_text(cls, text: str) -> Self:
        """Deserialise a policy from the JSON produced by `to_text`."""
        fields = json.loads(text)
        return cls(fields["threshold"], tuple(fields["sentinels"]))

    def is_sentinel(self, tin_col: str = "tin") -> Column:
        """Return whether the identifier is a sentinel value."""
        return col(tin_col).isin(list(self.sentinels))

    def is_large(self, count_col: str = "cnt_bene_id") -> Column:
        """Return whether the beneficiary count exceeds the suppression threshold."""
        return col(count_col) > self.threshold

    def is_listed(self, count_col: str = "cnt_bene_id") -> Column:
        """Return whether the count exceeds the threshold and `tin` is not a sentinel."""
        return self.is_large(count_col) & ~self.is_sentinel()

    def is_organisation(self, tin_col: str = "tin") -> Column:
        """Return whether the identifier is well-formed and not a sentinel."""
        return is_well_formed(col(tin_col)) & ~self.is_sentinel(tin_col)

    def outcome(self, has_token: Column) -> Column:
        """Classify each row's release outcome from `tin`, `cnt_bene_id` and `has_token`."""
        return (
            when(self.is_sentinel(), "sentinel")
            .when(~self.is_large(), "too_small")
            .when(~has_token, "no_token")
            .otherwise("released")
        )


DEFAULT_POLICY = Policy()

"""Row builders for small test warehouses whose expected results can be computed by hand.

All identifiers are synthetic.
"""

from collections.abc import Iterable
from datetime import date, datetime

A = "000000001"
B = "000000002"
C = "000000003"
D = "000000004"
PLACEHOLDER_TIN = "000000000"


def billed(tin: str | None, people: Iterable[int | None], **overrides) -> list[dict]:
    """Build one row per beneficiary with `tin` in `tax_num`. `clm_id` defaults to `bene_id`."""
    defaults = {"clm_thru_dt": date(2025, 1, 15), "load_ts": datetime(2025, 2, 1)}
    return [
        {"tax_num": tin, "bene_id": bene_id, "clm_id": bene_id, **defaults, **overrides}
        for bene_id in people
    ]


def owned(tin: str | None, people: Iterable[int | None], **overrides) -> list[dict]:
    """Build the same rows as `billed`, with `tin` in `owng_prvdr_tin_num` instead."""
    return billed(None, people, owng_prvdr_tin_num=tin, **overrides)

"""Release table names and stage statuses."""

from enum import StrEnum

# The three output tables, in build order. All contain raw identifiers and are restricted;
# only the public file leaves the secure environment.
SUMMARY_TABLE = "x_tin_list"
ID_LIST_TABLE = "puf_tin_list"
TOKEN_LIST_TABLE = "puf_vtin_list"
RELEASE_TABLES = (SUMMARY_TABLE, ID_LIST_TABLE, TOKEN_LIST_TABLE)


class StageStatus(StrEnum):
    """The completion status of a pipeline stage."""

    SAVED = "saved"
    PREVIEWED = "previewed"
    SKIPPED = "skipped"

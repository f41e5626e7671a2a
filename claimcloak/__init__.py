"""Turn record-level health claims into pseudonymised, threshold-protected releases on Spark."""

from claimcloak.functions.tokens import Tokenizer
from claimcloak.plans.id_list import build_id_list
from claimcloak.plans.release import resume_release, run_release
from claimcloak.plans.token_list import build_token_list
from claimcloak.policy import Policy
from claimcloak.reporting import Reporter
from claimcloak.sinks.database import Database
from claimcloak.sources.catalog import ColumnMetadata
from claimcloak.sources.discovery import Layout

__all__ = [
    "ColumnMetadata",
    "Database",
    "Layout",
    "Policy",
    "Reporter",
    "Tokenizer",
    "build_id_list",
    "build_token_list",
    "resume_release",
    "run_release",
]

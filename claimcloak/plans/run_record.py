"""Run metadata saved to the output database before a release starts, so it can be resumed."""

import hashlib
import json
from dataclasses import asdict, dataclass
from typing import Any, Self
from uuid import uuid4

from claimcloak.errors import TokenKeyError
from claimcloak.functions.tokens import FULL_MODULUS, TokenFunction, Tokenizer
from claimcloak.plans.tables import ID_LIST_TABLE, RELEASE_TABLES, SUMMARY_TABLE
from claimcloak.policy import Policy
from claimcloak.sinks.database import Database

RUN_PROPERTY = "run"


@dataclass(frozen=True)
class RunRecord:
    """Settings of the latest run that started writing to a database. The key is never stored.

    Attributes:
        run_id: Unique identifier of the run.
        policy: The disclosure policy, serialised by `Policy.to_text`.
        superseded: Maps each stage-one table to its version before the run.
        table_format: The output table format, or None for the catalog default.
        modulus: The token modulus, if it is an integer or string.
        token_settings: A salted digest of the key, modulus and token function, or None if only
            stage one was run.
    """

    run_id: str
    policy: str
    superseded: dict[str, str | None]
    table_format: str | None
    modulus: int | str | None
    token_settings: str | None

    @classmethod
    def begin(
        cls, output: Database, policy: Policy, tokenizer: Tokenizer | None
    ) -> None:
        """Recover any interrupted writes from a previous run, then record the new run."""
        for table in RELEASE_TABLES:
            output.recover(table)
        run_id = uuid4().hex
        previous_versions = {
            table: output.version(table) for table in (SUMMARY_TABLE, ID_LIST_TABLE)
        }
        modulus = settings_digest = None
        if tokenizer is not None:
            modulus = (
                tokenizer.modulus if isinstance(tokenizer.modulus, int | str) else None
            )
            settings_digest = _digest(tokenizer, run_id)
        record = cls(
            run_id,
            policy.to_text(),
            previous_versions,
            output.table_format,
            modulus,
            settings_digest,
        )
        output.remember(RUN_PROPERTY, json.dumps(asdict(record)))

    @classmethod
    def saved_in(cls, output: Database) -> Self | None:
        """Load the latest run record, or return None if no run has started."""
        record_json = output.recall(RUN_PROPERTY)
        return cls(**json.loads(record_json)) if record_json else None

    def has_replaced(self, output: Database, table: str) -> bool:
        """Return whether a stage-one table has been written since this run started."""
        return output.version(table) not in (None, self.superseded[table])

    def tokenizer(
        self, key: Any, modulus: Any, token_function: TokenFunction | None
    ) -> Tokenizer:
        """Rebuild the run's tokenizer, falling back to the saved modulus if none is given.

        Raises:
            TokenKeyError: If the key, modulus or function doesn't match the original run.
        """
        if modulus is None:
            modulus = FULL_MODULUS if self.token_settings is None else self.modulus
        tokenizer = Tokenizer(key, modulus, token_function)
        if self.token_settings not in (None, _digest(tokenizer, self.run_id)):
            raise TokenKeyError(
                "The stopped run had another key, modulus or token function."
            )
        return tokenizer


def read_saved_policy(database: Database, table: str) -> Policy | None:
    """Return the policy used to build a saved ID list or token list, or None if not recorded."""
    policy_json = database.properties(table).get("policy")
    return Policy.from_text(policy_json) if policy_json else None


def _digest(tokenizer: Tokenizer, salt: str) -> str:
    """Return a salted SHA-256 digest of the tokenizer settings.

    Values whose repr may differ between processes are represented by their name or type.
    """
    settings = [
        (
            value
            if isinstance(value, str | bytes | int | None)
            else getattr(value, "__qualname__", type(value).__qualname__)
        )
        for value in (tokenizer.key, tokenizer.modulus, tokenizer.function)
    ]
    return hashlib.sha256(repr([salt, *settings]).encode()).hexdigest()

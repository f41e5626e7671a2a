"""Evaluate candidate token moduli and rotate the key of a saved release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from claimcloak.errors import TokenKeyError
from claimcloak.functions.identifiers import is_well_formed
from claimcloak.functions.tokens import Tokenizer, token_number
from claimcloak.operators.frames import explode_literals, fill_missing_levels
from claimcloak.operators.tokenize import require_unique_tokens, with_tokens
from claimcloak.plans.tables import TOKEN_LIST_TABLE
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import cached

BRIDGE_TABLE = "vtin_bridge"


def count_collisions_by_modulus(
    id_list: DataFrame, key: str | bytes, moduli: Sequence[int]
) -> DataFrame:
    """Count the listed identifiers that would share a token under each candidate modulus."""
    token = (col("number") % col("modulus")).alias("token")
    token_counts = (
        id_list.where(is_well_formed(col("tin")))
        .select(token_number(key, col("tin")).alias("number"))
        .withColumn("modulus", explode_literals(moduli, "bigint"))
        .groupBy("modulus", token)
        .agg(count("*").alias("size"))
    )
    collision_stats = token_counts.groupBy("modulus").agg(
        F.sum("size").alias("tins"),
        count("*").alias("distinct_tokens"),
        F.sum(when(col("size") > 1, col("size"))).alias("colliding_tins"),
        F.max("size").alias("largest_group"),
    )
    return fill_missing_levels(collision_stats, "modulus", moduli)


def rotate_key(
    database: Database, old_tokenizer: Tokenizer, new_tokenizer: Tokenizer
) -> DataFrame:
    """Re-tokenize the saved token list with a new key and return the saved bridge table.

    The bridge table maps `old_vtin` to `new_vtin` and contains no raw identifiers. It is written
    first, so an interrupted rotation can be retried. The old token table is deleted on replacement.

    Raises:
        TokenKeyError: If `old_tokenizer` doesn't reproduce the saved tokens, or `new_tokenizer`
            returns null for a released identifier.
        TokenCollisionError: If two identifiers share a token under either key.
    """
    database.recover(TOKEN_LIST_TABLE)
    token_list = database.read(TOKEN_LIST_TABLE)
    with cached(
        with_tokens(token_list.withColumn("old_vtin", col("vtin")), new_tokenizer)
    ) as retokenized:
        error_flags = retokenized.select(
            (~old_tokenizer.token(col("tin")).eqNullSafe(col("old_vtin"))).alias(
                "foreign"
            ),
            (col("old_vtin").isNotNull() & col("vtin").isNull()).alias("lost"),
        )
        mismatch_count, missing_count = error_flags.agg(
            count_if("foreign"), count_if("lost")
        ).first()
        if mismatch_count:
            raise TokenKeyError(
                f"The old key doesn't reproduce {mismatch_count} saved tokens."
            )
        if missing_count:
            raise TokenKeyError(
                f"The new key gives no token for {missing_count} released identifiers."
            )
        require_unique_tokens(retokenized, ["old_vtin", "vtin"])

        bridge = retokenized.where(col("old_vtin").isNotNull()).select(
            "old_vtin", col("vtin").alias("new_vtin"), "cnt_bene_id", "cnt_clm_id"
        )
        saved_bridge = database.replace(BRIDGE_TABLE, bridge.orderBy("old_vtin"))
        table_properties = database.properties(TOKEN_LIST_TABLE)
        database.replace(
            TOKEN_LIST_TABLE, retokenized.drop("old_vtin"), **table_properties
        )
    return saved_bridge

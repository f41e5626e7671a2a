"""Find and redact raw identifiers in free text, which would defeat tokenisation if released."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_count,
    regexp_replace,
)

from claimcloak.functions.identifiers import EMBEDDED_TIN, mentions
from claimcloak.operators.counts import count_people
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.session import temporarily
from claimcloak.sinks.scratch import materialize

REDACTION = "[TIN]"
# Gives a Bloom filter false positive rate of about 1%.
FILTER_BITS_PER_KEY = 10


def count_identifier_mentions(
    claims: DataFrame,
    records: DataFrame,
    text_column: str = "remarks",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the mentions and distinct claims for each known identifier found in the text.

    Identifier-like numbers that match no record are excluded. To avoid counting people for
    unmentioned identifiers, a Bloom filter of the extracted numbers drops their records before
    the shuffle. The join then removes any false positives.
    """
    mentions_df = (
        claims.where(col(text_column).isNotNull())
        .select("clm_id", explode(mentions(col(text_column))).alias("tin"))
        .groupBy("tin")
        .agg(count("*").alias("mentions"), count_distinct("clm_id").alias("claims"))
    )
    # Spark only builds a runtime Bloom filter from a join side that is a scan with a predicate.
    mentions_df = materialize(mentions_df, "written-numbers").where(
        ~policy.is_sentinel()
    )
    known_tins = count_people(records.where(~policy.is_sentinel()))
    matches = mentions_df.join(
        known_tins.select("tin", policy.is_large().alias("listed")), "tin"
    )
    with temporarily(claims.sparkSession, _bloom_filter_settings(mentions_df.count())):
        return materialize(matches, "mentions")


def redacted_text(claims: DataFrame, text_column: str = "remarks") -> DataFrame:
    """Return each full text with identifier-like numbers redacted, plus a `redactions` count.

    Unknown numbers are redacted too, since they may identify organisations without claims.
    """
    return claims.where(col(text_column).isNotNull()).select(
        "clm_id",
        regexp_replace(text_column, EMBEDDED_TIN, REDACTION).alias("redacted_text"),
        regexp_count(text_column, lit(EMBEDDED_TIN)).alias("redactions"),
    )


def _bloom_filter_settings(num_keys: int) -> dict[str, str]:
    """Return settings that allow a runtime Bloom filter at any join size. Spark caps it at 8 MB."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    expected_items = max(num_keys, 1)
    return {
        f"{prefix}.applicationSideScanSizeThreshold": "0",
        f"{prefix}.creationSideThreshold": str(sys.maxsize),
        f"{prefix}.expectedNumItems": str(expected_items),
        f"{prefix}.numBits": str(FILTER_BITS_PER_KEY * expected_items),
    }

"""Build the utilisation and payment file, aggregated by pseudonymised organisation and service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.counts import with_rollup_rows
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.medians import compute_lower_medians
from claimcloak.operators.tokenize import require_unique_tokens, tokenized, with_tokens
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize
from claimcloak.sinks.versions import VersionedFolder

GROUP_KEY = ["tin", "service_cd"]
ALL_ORGANISATIONS = "*"
PUBLIC_COLUMNS = (
    "vtin",
    "service_cd",
    "cnt_bene_id",
    "line_count",
    "total_amt",
    "median_amt",
    "overall_median_amt",
)


def aggregate_payments_by_service(
    lines_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute beneficiary and line counts, total and median payment per organisation and service.

    Claim lines are deduplicated on all columns except `load_ts`, and small groups are suppressed.
    `overall_median_amt` covers the service's lines across all organisations, including suppressed
    ones. All aggregates are exact.
    """
    deduplicated_df = (
        lines_df.withColumnRenamed("tax_num", "tin")
        .where(policy.is_organisation() & col("service_cd").isNotNull())
        .drop("load_ts")
        .distinct()
    )
    deduplicated_df = materialize(
        deduplicated_df.select(*GROUP_KEY, "bene_id", "pmt_amt"), "billed-lines"
    )
    aggregates_df = deduplicated_df.groupBy(*GROUP_KEY).agg(
        count_distinct("bene_id").alias("cnt_bene_id"),
        count("*").alias("line_count"),
        F.sum("pmt_amt").alias("total_amt"),
    )
    aggregates_df = materialize(
        aggregates_df.where(policy.is_large()), "service-groups"
    )

    rollup_df = with_rollup_rows(deduplicated_df, "tin").fillna(
        {"tin": ALL_ORGANISATIONS}
    )
    medians_df = materialize(
        compute_lower_medians(rollup_df, GROUP_KEY, "pmt_amt"), "medians"
    )
    overall_medians_df = medians_df.where(col("tin") == ALL_ORGANISATIONS).select(
        "service_cd", col("median").alias("overall_median_amt")
    )
    group_medians_df = medians_df.withColumnRenamed("median", "median_amt")
    return lookup_join(aggregates_df, overall_medians_df, "service_cd", "left").join(
        group_medians_df, GROUP_KEY, "left"
    )


def publish_payments(
    lines_df: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the tokenised payments as a new version in `folder` and return the rows read back.

    Rows are sorted by token so that their order leaks nothing about the raw identifiers.

    Raises:
        TokenCollisionError: If two organisations share a token. The previous version stays current.
    """
    payments_df = materialize(
        aggregate_payments_by_service(lines_df, policy), "service-payments"
    )
    tokens_df = materialize(
        with_tokens(payments_df.select("tin").distinct(), tokenizer), "tokens"
    )
    require_unique_tokens(tokens_df)
    public_df = lookup_join(payments_df, tokenized(tokens_df), "tin").select(
        *PUBLIC_COLUMNS
    )
    with VersionedFolder(lines_df.sparkSession, folder).new_version() as path:
        public_df.orderBy("vtin", "service_cd").write.parquet(path)
    return lines_df.sparkSession.read.schema(public_df.schema).parquet(path)

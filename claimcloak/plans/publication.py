"""Write and read the public-use file, a CSV containing only tokens and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from claimcloak.errors import ReleaseError
from claimcloak.functions.identifiers import is_well_formed
from claimcloak.operators.tokenize import require_unique_tokens, tokenized
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.versions import VersionedFolder

PUBLIC_COLUMNS = ("vtin", "cnt_bene_id", "cnt_clm_id")
PUBLIC_SCHEMA = "vtin string, cnt_bene_id bigint, cnt_clm_id bigint"


def publish(
    token_list: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    reporter: Reporter = CONSOLE_REPORTER,
) -> DataFrame:
    """Write a saved token list as a new version of the public file and return the rows read back.

    The version is committed only after its files are read back and the row count is verified, so
    the previous version stays current on failure. Rows are sorted by token because the input's
    row order and file partitioning are derived from the raw identifiers.

    Raises:
        TokenCollisionError: If two identifiers share a token.
        ReleaseError: If a row violates the policy, no well-formed identifier has a token, or the
            written files don't have the expected row count.
    """
    require_unique_tokens(token_list)
    has_token = col("vtin").isNotNull()
    is_safe = policy.is_listed() & (col("vtin") != col("tin"))
    counts = token_list.agg(
        count_if(has_token).alias("expected"),
        count_if(~has_token).alias("withheld"),
        count_if(is_safe).alias("safe"),
        count_if(is_well_formed(col("tin"))).alias("well_formed"),
    ).first()
    if counts.well_formed and not counts.expected:
        raise ReleaseError(
            f"None of {counts.well_formed} well-formed identifiers has a token."
        )
    if counts.safe != counts.expected:
        unsafe_count = counts.expected - counts.safe
        raise ReleaseError(
            f"{unsafe_count} rows are small groups, placeholders or not pseudonymised."
        )

    with VersionedFolder(token_list.sparkSession, folder).new_version() as path:
        tokenized(token_list).select(*PUBLIC_COLUMNS).orderBy("vtin").write.csv(
            path, header=True
        )
        published_df = _read_files(token_list.sparkSession, path)
        actual_count = published_df.dropna().count()
        if actual_count != counts.expected:
            raise ReleaseError(
                f"Wrote {counts.expected} rows but read back {actual_count}."
            )
    reporter.note(
        f"Published {actual_count} rows to {path}; withheld {counts.withheld} without a token."
    )
    return published_df


def read_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the public-use file."""
    return _read_files(spark, VersionedFolder(spark, folder).current_path())


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path, PUBLIC_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )

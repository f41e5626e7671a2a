"""Update the list incrementally, one delivery at a time, without rereading earlier claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull
from pyspark.sql.types import IntegralType

from claimcloak.errors import ReleaseError
from claimcloak.operators.counts import SUMMARY_SCHEMA, split_ids
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sinks.keyed_table import KeyedTable
from claimcloak.sinks.ledger import Ledger
from claimcloak.sinks.scratch import materialize

LEDGER_TABLE = "seen_ids"


class IncrementalList:
    """An identifier list with exact counts, updated by each numbered delivery of claims.

    A ledger tracks the people and claims already seen for each identifier, so a delivery adds only
    unseen ones to the counts, and only the delivery is shuffled. Suppressed identifiers are also
    counted, since they may qualify later. The ledger is written first and the counts are derived
    from it, so a failure between the two writes loses no data.

    Args:
        database: Persists the ledger and the counts between runs.
        policy: Determines which identifiers are listed.
        buckets: See `Ledger`.
    """

    def __init__(
        self,
        database: Database,
        policy: Policy = DEFAULT_POLICY,
        buckets: int | None = None,
    ) -> None:
        self.policy = policy
        self.ledger = Ledger(database, LEDGER_TABLE, buckets)
        self.counts = KeyedTable(
            database.spark,
            f"{database.location}/{LEDGER_TABLE}.counts",
            f"{SUMMARY_SCHEMA}, listed_since int",
            key=["tin"],
        )

    def apply(self, delivery_id: int, records: DataFrame) -> None:
        """Add a delivery's records. Reapplying a delivery is idempotent.

        Raises:
            ReleaseError: If the delivery is new but has a lower id than one already applied.
        """
        recorded_ids = self.ledger.parts()
        if delivery_id not in recorded_ids:
            if delivery_id < max(recorded_ids, default=0):
                raise ReleaseError(
                    f"Delivery {delivery_id} is out of order; renumber it."
                )
            self.ledger.add(delivery_id, _unpivot_ids(records))
            recorded_ids.append(delivery_id)
        last_batch_id = self.counts.last_batch()
        for batch_id in recorded_ids:
            if last_batch_id is None or batch_id > last_batch_id:
                self.counts.upsert(self._changed_counts(batch_id), batch_id)

    def id_list(self) -> DataFrame:
        """Return the listed identifiers, their counts and the delivery that first listed them."""
        return self.counts.read().where(self.policy.is_listed())

    def _changed_counts(self, delivery_id: int) -> DataFrame:
        is_person = col("is_person")
        deltas = (
            self.ledger.read(delivery_id)
            .groupBy("tin")
            .agg(
                count_if(is_person).alias("people"),
                count_if(~is_person).alias("claims"),
            )
        )
        deltas = materialize(deltas, "gains")
        totals = deltas.join(self.counts.lookup(deltas), "tin", "left").withColumns(
            {
                "cnt_bene_id": zeroifnull("cnt_bene_id") + col("people"),
                "cnt_clm_id": zeroifnull("cnt_clm_id") + col("claims"),
            }
        )
        delivery_if_listed = when(self.policy.is_listed(), delivery_id)
        return totals.withColumn(
            "listed_since", coalesce("listed_since", delivery_if_listed)
        )


def _unpivot_ids(records: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null person or claim id, as a string unless both are integral.

    `id` comes first because the ledger sorts much faster by it than by the often repeated `tin`.
    """
    dtypes = [records.schema[column].dataType for column in ("bene_id", "clm_id")]
    id_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "string"
    )
    bene_id = col("bene_id").cast(id_type)
    clm_id = col("clm_id").cast(id_type)
    id_col = coalesce(bene_id, clm_id).alias("id")
    return (
        split_ids(records)
        .select(id_col, bene_id.isNotNull().alias("is_person"), "tin")
        .dropna()
    )

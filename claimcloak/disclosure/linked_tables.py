"""Apply cell suppression jointly to the linked tables by TIN, state, period and state-period.

Suppressing each table independently is unsafe, because a cell suppressed in one can be recovered
by differencing cells published in the others. Person counts are never summed across TINs, so no
margin links two TINs and each TIN's cells can be processed independently.
"""

from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from claimcloak.disclosure import hiding
from claimcloak.disclosure.cells import (
    explode_periods,
    get_service_quarters,
    with_home_state,
)
from claimcloak.operators.counts import count_panel_sizes, with_rollup_rows
from claimcloak.policy import DEFAULT_POLICY, Policy

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(hiding)

ALL_STATES = "*"


def suppress_linked_cells(
    records: DataFrame, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count people per listed TIN by `state_cd` and `period`, with margins and cell suppression.

    Margin rows have state `*` or period `all`. `status` is `shown`, `primary` for a small cell,
    or `secondary` for a cell suppressed to protect a small cell or a small difference between two
    cells. Suppressed counts are null. Publish only the `shown` rows, so that suppressed cells
    are indistinguishable from empty ones.
    """
    eligible = records.where(col("bene_id").isNotNull() & ~policy.is_sentinel())
    people = with_home_state(get_service_quarters(eligible, "bene_id"), members)
    state_counts = count_panel_sizes(explode_periods(people), "state_cd", "period")
    # A TIN has at most one cell per state and period. Set the partition count explicitly: Spark
    # sizes partitions by bytes, but the suppression search is expensive even on small inputs.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = struct("cnt_bene_id", "state_cd", "period")
    cells_by_tin = (
        with_rollup_rows(state_counts.repartition(num_partitions, "tin"), "state_cd")
        .groupBy("tin", "state_cd", "period")
        .agg(F.sum("cnt_bene_id").alias("cnt_bene_id"))
        .groupBy("tin")
        .agg(
            F.max("cnt_bene_id").alias("total"),
            sort_array(collect_list(cell)).alias("cells"),
        )
        .where(policy.is_large("total"))
        .select("tin", "cells.state_cd", "cells.period", "cells.cnt_bene_id")
    )
    suppression_flags = _make_suppression_udf(policy.threshold)(
        "state_cd", "period", "cnt_bene_id"
    )
    flagged_cells = cells_by_tin.withColumn("hidden", suppression_flags).select(
        "tin", inline(arrays_zip("state_cd", "period", "cnt_bene_id", "hidden"))
    )
    status = when(~policy.is_large(), "primary").when(col("hidden"), "secondary")
    return flagged_cells.select(
        "tin",
        coalesce("state_cd", lit(ALL_STATES)).alias("state_cd"),
        "period",
        status.otherwise("shown").alias("status"),
        when(~col("hidden"), col("cnt_bene_id")).alias("cnt_bene_id"),
    )


def _make_suppression_udf(threshold: int) -> Callable[..., Column]:
    """Build a pandas UDF that flags the cells to suppress.

    Each row holds one TIN's cells as arrays, so many TINs share an Arrow batch.
    """

    @pandas_udf("array<boolean>")
    def flag_cells(
        states: pd.Series, periods: pd.Series, counts: pd.Series
    ) -> pd.Series:
        tables = zip(states, periods, counts, strict=True)
        return pd.Series([hiding.hidden_flags(*table, threshold) for table in tables])

    return flag_cells

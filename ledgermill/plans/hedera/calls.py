"""Reconstruct call trees from flat contract execution traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from ledgermill.functions.columns import zero_if_null, integer_divide
from ledgermill.operators.keys import skew_safe_join
from ledgermill.operators.windows import SplitWindow, running_max
from ledgermill.plans.hedera.lookups import CONTRACT_ACTIONS
from ledgermill.workspace import materialize

_CALL_KEY = ["transaction_id", "position"]
_CALLS_PER_PART = 65_536


def hedera_call_trees(spark: SparkSession, source: str) -> DataFrame:
    """Compute each call's parent, descendant count, gas used excluding subcalls and revert status.

    A call's parent is the nearest preceding call at a smaller depth. A call is ``reverted`` if it
    or any ancestor has a non-null result type other than ``OUTPUT``.
    """
    actions = CONTRACT_ACTIONS.serve_all(spark, source).found
    is_failed = coalesce(col("result_data_type") != "OUTPUT", lit(False)).alias(
        "failed"
    )
    calls = materialize(
        actions.select(*_CALL_KEY, "call_depth", "recipient", "gas_used", is_failed)
    )
    calls_with_ancestors = materialize(
        _with_ancestors(calls.dropna(subset="call_depth"))
    )

    ancestors = col("ancestors")
    ancestor_summary = calls_with_ancestors.select(
        *_CALL_KEY,
        array_max(ancestors["position"]).alias("parent_position"),
        array_contains(ancestors["failed"], True).alias("undone"),
    )
    is_parent = col("ancestor") == array_max(ancestors["position"])
    descendant_summary = (
        calls_with_ancestors.withColumn("ancestor", explode(ancestors["position"]))
        .groupBy("transaction_id", col("ancestor").alias("position"))
        .agg(
            count("*").alias("below"),
            F.sum(when(is_parent, col("gas_used"))).alias("passed"),
        )
    )
    return (
        calls.join(ancestor_summary, _CALL_KEY, "left")
        .join(descendant_summary, _CALL_KEY, "left")
        .select(
            *calls.drop("failed").columns,
            "parent_position",
            zero_if_null("below").alias("descendants"),
            (col("gas_used") - zero_if_null("passed")).alias("own_gas"),
            (col("failed") | col("undone").eqNullSafe(True)).alias("reverted"),
        )
    )


def _with_ancestors(calls: DataFrame) -> DataFrame:
    """Find each call's ``ancestors``: for each smaller depth, the last preceding call at or above it.

    The call stack is limited to 1,024 frames, which bounds the number of depths in a trace.
    """
    levels = calls.select("transaction_id", col("call_depth").alias("level")).distinct()
    is_deeper = col("call_depth") > col("level")
    position_bucket = integer_divide("position", _CALLS_PER_PART)
    ancestors_by_level = SplitWindow(
        ["transaction_id", "level"], ["position"], position_bucket
    ).apply(
        skew_safe_join(calls, levels, ["transaction_id"]),
        ancestor=running_max(when(~is_deeper, struct("position", "failed"))),
    )
    by_call = ancestors_by_level.filter(is_deeper).groupBy(*_CALL_KEY, "gas_used")
    return by_call.agg(collect_set("ancestor").alias("ancestors"))

"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from answermill.workspace import get_task_count


def shuffled_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    weight_col: str,
    shuffle_by: Sequence[Column | str],
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `weight_col` within each group in pseudo-random order.

    Rows are ordered by the `first_by` columns, which should have low cardinality, then by the hash of `shuffle_by`.
    The leading hash bits split each group into buckets. Buckets are summed independently, so the group-wide window
    only sees bucket totals. The result does not depend on the number of buckets. Referenced columns must not be null.
    """
    bits = (4 * get_task_count(df.sparkSession)).bit_length()
    df = df.withColumn("_draw", xxhash64(*shuffle_by)).withColumn(
        "_stretch", shiftright("_draw", 64 - bits)
    )
    bucket_keys = [*group_by, *first_by, "_stretch"]

    def exclusive_prefix_sum(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(weight_col).over(window) - col(weight_col)

    totals = df.groupBy(*bucket_keys).agg(F.sum(weight_col).alias(weight_col))
    bucket_starts = totals.select(
        *bucket_keys,
        exclusive_prefix_sum(group_by, [*first_by, "_stretch"]).alias("_start")
    )
    offset = col("_start") + exclusive_prefix_sum(bucket_keys, ["_draw", *shuffle_by])
    return (
        df.join(bucket_starts, bucket_keys)
        .withColumn("offset", offset)
        .drop("_draw", "_stretch", "_start")
    )

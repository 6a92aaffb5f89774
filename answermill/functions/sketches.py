"""Approximate aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

# 2**14 buckets give a standard error of 0.8%. Estimates are nearly exact at low cardinality.
_LOG2_BUCKETS = 14


def estimated_distinct(column: str, where: Column | None = None) -> Column:
    """Estimate the number of distinct non-null values with HyperLogLog, over the rows matching `where`."""
    condition = isnotnull(column) if where is None else isnotnull(column) & where
    return hll_sketch_estimate(
        hll_sketch_agg(when(condition, xxhash64(column)), _LOG2_BUCKETS)
    )

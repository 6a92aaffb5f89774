"""Aggregations, joins and row numbering that stay distributed when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
)

from answermill.workspace import stage, get_task_count

SortColumns = Sequence[Column | str]

# Minimum target size of a salt bucket. Smaller buckets would cost more than they save.
MIN_ROWS_PER_SALT_BUCKET = 256

# The average workload per task is divided into this many buckets. A key is hot if it exceeds one bucket.
_SALT_BUCKETS_PER_TASK = 4

# Maximum size of the Bloom filter in 64-bit rows, regardless of the number of keys.
_HASH_BUCKETS = 2**20


def keep_max_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortColumns
) -> DataFrame:
    """Return the entire row with the highest `order_by` value for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles only one row per key, however many it reads.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    max_row = max_by(struct(*value_cols), struct(*order_by)).alias("_best")
    return (
        df.groupBy(*key_cols)
        .agg(max_row)
        .select(*(name if name in key_cols else f"_best.{name}" for name in df.columns))
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match a row of `keys` and rows that definitely do not.

    Rows are matched on the columns of `keys`, and rows with equal keys go to the same output. Only a Bloom filter of
    bounded size is broadcast, so the first output includes false positives: a few percent at ten million `keys`.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    bucket = expr(f"pmod({key_hash}, {_HASH_BUCKETS}) AS _slot")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = broadcast(keys.groupBy(bucket).agg(bit_or(bitmask).alias("_seen")))
    joined = df.select("*", bucket).join(bloom_filter, "_slot", "left")
    may_match = bitmask.bitwiseAND(col("_seen")).eqNullSafe(bitmask)
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: SortColumns,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted equi-join where `left` may be heavily skewed on the join key.

    Rows with a hot key are assigned to salt buckets by the hash of `spread_by`, and only that key's rows in `right`
    are replicated to each bucket. Finding hot keys takes an extra pass over the key columns of `left`, unless the
    caller provides `sizes`: one row per key with its `count`, covering at least the frequent keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the repeated rows")
    sizes = left.groupBy(*on).count() if sizes is None else sizes
    hot_keys = broadcast(_find_hot_keys(sizes, col("count")).select(*on, "_slices"))
    left = left.join(hot_keys, list(on), "left").withColumn(
        "_salt", _assign_salt(on, spread_by, "_slices")
    )
    right = right.join(hot_keys, list(on), "left").withColumn(
        "_salt", _explode_salts("_slices")
    )
    return (
        left.drop("_slices")
        .join(right.drop("_slices"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_left_by: SortColumns,
    spread_right_by: SortColumns,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting each hot key into a grid of roughly square buckets.

    The partition count is explicit because Spark would coalesce partitions by input size rather than output size.
    Providing `sizes` (one row per key with its `left_rows` and `right_rows`) saves a pass over both sides.
    """
    on = list(on)
    if sizes is None:
        all_keys = left.select(*on, lit(True).alias("_left")).union(
            right.select(*on, lit(False))
        )
        sizes = all_keys.groupBy(*on).agg(
            expr("count_if(_left) left_rows"), expr("count_if(NOT _left) right_rows")
        )
    salt_grid = _find_hot_keys(
        sizes, expr("(left_rows + 1D) * (right_rows + 1D)")
    ).selectExpr(
        *on,
        "int(least(_slices, ceil(sqrt(_slices * (left_rows + 1D) / (right_rows + 1D))))) AS _rows",
        "int(ceil(_slices / _rows)) AS _columns",
    )

    def salt_and_repartition(
        df: DataFrame, spread_by: SortColumns, salt_col: str, replica_col: str
    ) -> DataFrame:
        df = df.join(broadcast(salt_grid), on, "left")
        df = df.withColumn(salt_col, _assign_salt(on, spread_by, salt_col)).withColumn(
            replica_col, _explode_salts(replica_col)
        )
        return df.repartition(get_task_count(df.sparkSession), *on, "_rows", "_columns")

    left = salt_and_repartition(left, spread_left_by, "_rows", "_columns")
    right = salt_and_repartition(right, spread_right_by, "_columns", "_rows")
    return left.join(right, [*on, "_rows", "_columns"]).drop("_rows", "_columns")


def _find_hot_keys(sizes: DataFrame, cost: Column) -> DataFrame:
    """Return the keys whose `cost` exceeds one salt bucket, with the number of buckets each needs in `_slices`.

    There are always fewer hot keys than total buckets, regardless of data size, so they are safe to broadcast.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_task_count(sizes.sparkSession)
    bucket_size = sizes.select(
        greatest(F.sum(cost) / num_buckets, lit(MIN_ROWS_PER_SALT_BUCKET))
    ).scalar()
    return sizes.withColumn("_slices", ceil(cost / bucket_size).cast("int")).filter(
        "_slices > 1"
    )


def _assign_salt(
    on: Sequence[str], spread_by: SortColumns, bucket_count_col: str
) -> Column:
    """Compute each row's salt from the hash of `spread_by`. Null keys never match, so they can take any salt."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in on)
    return pmod(
        F.hash(*spread_by),
        expr(f"IF({has_null_key}, {2**31 - 1}, nvl({bucket_count_col}, 1))"),
    )


def _explode_salts(bucket_count_col: str) -> Column:
    return expr(f"explode(sequence(0, nvl({bucket_count_col}, 1) - 1))")


def add_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortColumns = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based `row_index` within each group, and the `group_size`.

    With a `weight` column, each row reserves that many indexes and is assigned the first.

    A window would move each group into a single partition. Instead, rows are range-partitioned so a large group
    spans many partitions, and the group-wide window runs only over per-partition counts. Without `order_by`, rows
    are numbered in their existing partitions. The group columns must not be null.
    """
    group_cols = list(group_cols)
    if order_by:
        df = df.repartitionByRange(*group_cols, *order_by)
    sorted_df = df.sortWithinPartitions(*group_cols, *order_by)
    staged_df = stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _place",
        )
    )

    partition_sizes = staged_df.groupBy(*group_cols, "_task").agg(
        expr("min(_place) AS _first"), expr(f"sum({weight or 1}) AS size")
    )
    group_window = Window.partitionBy(*group_cols)
    partition_offsets = partition_sizes.select(
        *(*group_cols, "_task", "_first"),
        (F.sum("size").over(group_window.orderBy("_task")) - col("size")).alias(
            "_start"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    local_index = expr("_place - _first")
    if weight:
        local_index = F.sum(weight).over(
            Window.partitionBy(*group_cols, "_task").orderBy("_place")
        ) - col(weight)
    return staged_df.join(partition_offsets, [*group_cols, "_task"]).select(
        *df.columns, (col("_start") + local_index).alias("row_index"), "group_size"
    )

"""Match object keys against literal prefixes, which may overlap and need not end at a slash."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from answermill.operators.grouping import join_skewed
from answermill.workspace import stage

# Maximum total size of the prefixes for a broadcast join.
BROADCAST_THRESHOLD_BYTES = 4 * 2**20


def starts_with_any(prefixes: Sequence[str]) -> Column:
    """Check whether `object_key` starts with any prefix in a short list. Supports Parquet predicate pushdown."""
    return reduce(operator.or_, map(col("object_key").startswith, prefixes), lit(False))


def distinct_prefixes(destinations: DataFrame) -> DataFrame:
    """Deduplicate the `prefix` values of a manually maintained list, dropping null and empty ones."""
    return destinations.filter("prefix <> ''").select("prefix").distinct()


def join_on_prefix(
    objects: DataFrame,
    prefixes: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per object and matching prefix. `prefixes` must be distinct.

    A "starts with" join would compare every prefix with every key. Instead, each key is truncated to every distinct
    prefix length and the candidates are equi-joined, so the work per key does not grow with the number of prefixes.
    Small prefix lists are broadcast. Otherwise the join is salted, since all keys may share one candidate prefix.
    """
    lengths, total_bytes = prefixes.selectExpr(
        "collect_set(length(prefix))", "nvl(sum(octet_length(prefix)), 0)"
    ).first()
    candidates = (
        objects.withColumn(
            "_length",
            expr(f"explode(CAST(array({', '.join(map(str, lengths))}) AS array<int>))"),
        )
        .filter("_length <= length(object_key)")
        .selectExpr("left(object_key, _length) AS prefix", *objects.columns)
    )
    if total_bytes <= broadcast_bytes:
        return candidates.join(broadcast(prefixes), "prefix", "left_semi")
    return join_skewed(
        stage(candidates), prefixes, ["prefix"], ["object_key"], "left_semi"
    )


def drop_nested_prefixes(prefixes: DataFrame) -> DataFrame:
    """Drop prefixes nested under another prefix, so that listing the remaining ones visits each object once."""
    matches = join_on_prefix(prefixes.selectExpr("prefix AS object_key"), prefixes)
    return (
        matches.groupBy("object_key")
        .count()
        .filter("count = 1")
        .selectExpr("object_key AS prefix")
    )

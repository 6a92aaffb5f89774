"""Match source documents to their rewrites, which are stored as sibling objects.

A source counts as done once an object exists at its sibling key, regardless of content. The inputs have one row per
`object_key`, so every join here is one-to-one.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    try_validate_utf8,
)

from answermill.functions import json_text
from answermill.functions.arrow import in_python
from answermill.functions.keys import is_output, is_source, rewrite_key, tag_of, user_of
from answermill.functions.strict_json import is_valid_json
from answermill.layout import REWRITE_MARKER

# The relative rank error of the size quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_FIELD_CHANGE = pa.struct(
    {
        "field_name": pa.string(),
        "effect": pa.string(),
        "source_chars": pa.int32(),
        "rewrite_chars": pa.int32(),
    }
)


def sources(objects: DataFrame, marker: str = REWRITE_MARKER) -> DataFrame:
    """Filter to source objects and add the `output_key` of each one's rewrite."""
    return objects.filter(is_source(marker=marker)).withColumn(
        "output_key", rewrite_key(marker=marker)
    )


def select_outputs(objects: DataFrame, marker: str = REWRITE_MARKER) -> DataFrame:
    """Filter to rewrites, renaming `object_key` to `output_key` and prefixing the other columns with "output_"."""
    output_columns = [
        f"output_{name.removeprefix('object_')}" for name in objects.columns
    ]
    return objects.filter(is_output(marker=marker)).toDF(*output_columns)


def pending(objects: DataFrame, marker: str = REWRITE_MARKER) -> DataFrame:
    """Return the sources that have no rewrite in `objects`."""
    output_keys = select_outputs(objects.select("object_key"), marker)
    return (
        sources(objects, marker)
        .join(output_keys, "output_key", "left_anti")
        .select(*objects.columns, "output_key")
    )


def compute_progress_counts(objects: DataFrame) -> DataFrame:
    """Count objects, sources, rewrites, and done and pending sources per user and tag."""
    keys = objects.select("object_key")
    output_keys = select_outputs(keys).withColumn("done", lit(True))
    flagged_keys = keys.withColumn("output_key", rewrite_key()).join(
        output_keys, "output_key", "left"
    )
    counts = flagged_keys.groupBy(user_of(), tag_of()).agg(
        count("*").alias("object_count"),
        count_if(is_source()).alias("source_count"),
        count_if(is_output()).alias("output_count"),
        count_if(is_source() & col("done")).alias("done_count"),
    )
    return counts.selectExpr(
        "*",
        "source_count - done_count AS pending_count",
        "try_divide(done_count, source_count) AS done_share",
    )


def summarize_pending_sizes(objects: DataFrame) -> DataFrame:
    """Compute exact totals and approximate quantiles of the pending sources' `size_bytes` per tag."""
    sizes_by_tag = pending(objects.select("object_key", "size_bytes")).groupBy(tag_of())
    size_stats = sizes_by_tag.agg(
        count("*").alias("documents"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        percentile_approx("size_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return size_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_bytes",
        "quantiles[1] AS p90_bytes",
        "quantiles[2] AS p99_bytes",
    )


def check_rewrite_health(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each stored rewrite as "orphan", "damaged", "stale" or "current", in that order of precedence.

    Rewrites and their content come from `files`. Their sources come from `listing`, which must include `modified_at`.
    """
    rewrites = select_outputs(files).select(
        "output_key",
        "output_modified_at",
        is_valid_json(col("output_content")).alias("intact"),
    )
    return rewrites.join(
        sources(listing.select("object_key", "modified_at")), "output_key", "left"
    ).selectExpr(
        "output_key AS object_key",
        "object_key AS source_key",
        """CASE WHEN object_key IS NULL THEN 'orphan'
                WHEN NOT intact THEN 'damaged'
                WHEN modified_at > output_modified_at THEN 'stale'
                ELSE 'current' END AS status""",
    )


def build_current_corpus(documents: DataFrame) -> DataFrame:
    """Return one row per source, substituting its rewrite if that is a non-empty JSON object and at least as recent.

    The input has `modified_at`, `content` and `member_count`, which is null unless the file is a JSON object.
    """
    rewrites = select_outputs(documents.filter("member_count > 0"))
    joined = sources(documents.filter("member_count IS NOT NULL")).join(
        rewrites, "output_key", "left"
    )
    return joined.selectExpr(
        "object_key",
        "nvl(output_modified_at >= modified_at, false) AS is_rewritten",
        "IF(is_rewritten, output_key, object_key) AS served_key",
        "IF(is_rewritten, output_content, content) AS content",
    )


def compute_field_changes(files: DataFrame) -> DataFrame:
    """Classify each field as kept, changed, added or dropped, where source and rewrite are both JSON objects.

    Values are compared after decoding: numbers by value, and objects ignoring key order at every depth. Spark has
    no such equality for values of unknown schema, so each pair is compared in Python on the executors.
    """
    texts = files.select("object_key", "content")
    changes = in_python(
        _diff_fields,
        pa.list_(_FIELD_CHANGE),
        *map(try_validate_utf8, ("content", "output_content")),
    )
    return (
        sources(texts)
        .join(select_outputs(texts), "output_key")
        .select("object_key", inline(changes))
    )


def _diff_fields(source_text: str | None, rewrite_text: str | None) -> list[tuple]:
    try:
        source = json_text.decode(source_text)
        rewrite = json_text.decode(rewrite_text)
    except ValueError:
        return []
    if not (isinstance(source, dict) and isinstance(rewrite, dict)):
        return []

    def classify_change(name: str) -> str:
        if name not in source:
            return "added"
        if name not in rewrite:
            return "dropped"
        return (
            "kept" if json_text.deep_equal(source[name], rewrite[name]) else "changed"
        )

    def count_chars(value: object) -> int | None:
        return len(value) if isinstance(value, str) else None

    return [
        (
            json_text.printable(name),
            classify_change(name),
            count_chars(source.get(name)),
            count_chars(rewrite.get(name)),
        )
        for name in source | rewrite
    ]

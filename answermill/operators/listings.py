"""Analyze recorded listing responses, for stores that are too large to list again or whose files are costly to open."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from answermill.functions.keys import is_output, is_source, user_of
from answermill.functions.sketches import estimated_distinct
from answermill.operators.grouping import join_skewed
from answermill.operators.reachability import find_reachable_nodes


def entries(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into one row per listed key, with `size_bytes`, `modified_at` and the given page columns."""
    return pages.selectExpr(*page_columns, "inline(entries)").filter(
        "object_key IS NOT NULL"
    )


def extract_listed_keys(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages like `entries`, but read only the key of each entry."""
    keys = pages.selectExpr(*page_columns, "explode(entries.object_key) AS object_key")
    return keys.filter("object_key IS NOT NULL")


def inventory(pages: DataFrame) -> DataFrame:
    """Return one row per key, with the size and timestamps of its latest entry and the number of pages listing it."""
    per_page = (
        entries(pages, "page_id", "listed_at")
        .groupBy("object_key", "page_id")
        .agg(expr("max(struct(listed_at, modified_at, size_bytes)) AS seen"))
    )
    per_key = per_page.groupBy("object_key").agg(
        expr("max(seen) AS seen"), expr("count(*) AS page_count")
    )
    return per_key.selectExpr(
        "object_key",
        "seen.size_bytes",
        "seen.modified_at",
        "seen.listed_at AS last_listed_at",
        "page_count",
    )


def diff_inventory(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys that differ between an inventory and the store, labeled "unlisted", "gone" or "changed".

    Both inputs need `size_bytes` and `modified_at`. A null size or timestamp does not count as a change.
    """

    def nest_metadata(objects: DataFrame, alias: str) -> DataFrame:
        return objects.selectExpr(
            "object_key", f"struct(size_bytes, modified_at) AS {alias}"
        )

    joined = nest_metadata(listed, "listed").join(
        nest_metadata(stored, "stored"), "object_key", "full"
    )
    return joined.selectExpr(
        "object_key",
        """CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN stored IS NULL THEN 'gone'
                WHEN listed.size_bytes <> stored.size_bytes OR listed.modified_at <> stored.modified_at THEN 'changed'
           END AS finding""",
        "listed.size_bytes AS listed_bytes",
        "stored.size_bytes AS stored_bytes",
    ).filter("finding IS NOT NULL")


def estimate_user_counts(pages: DataFrame) -> DataFrame:
    """Estimate distinct object, source and output counts per user, in one pass without shuffling object keys."""
    return (
        extract_listed_keys(pages)
        .groupBy(user_of())
        .agg(
            estimated_distinct("object_key").alias("object_count"),
            estimated_distinct("object_key", where=is_source()).alias("source_count"),
            estimated_distinct("object_key", where=is_output()).alias("output_count"),
        )
    )


def check_listing_completeness(pages: DataFrame) -> DataFrame:
    """Follow each listing's pagination tokens, counting reachable pages and keys and checking for a last page."""
    edges = pages.filter("next_token IS NOT NULL").selectExpr(
        "listing_id", "page_token AS via", "next_token AS node"
    )
    tokens = find_reachable_nodes(edges, "listing_id").selectExpr(
        "listing_id", "node AS page_token", "true AS handed_out"
    )
    flagged = join_skewed(
        pages,
        tokens,
        ["listing_id", "page_token"],
        ["page_id", spark_partition_id()],
        "left",
    )
    flagged = flagged.selectExpr(
        "*", "page_token IS NULL OR handed_out IS NOT NULL AS reached"
    )

    distinct_pages = flagged.selectExpr(
        "listing_id", "page_id", "reached", "next_token IS NULL AS is_last"
    ).distinct()
    page_stats = distinct_pages.groupBy("listing_id").agg(
        expr("count(*) AS page_count"),
        expr("count_if(reached) AS reached_pages"),
        expr("bool_or(reached AND is_last) AS is_complete"),
    )
    key_counts = (
        extract_listed_keys(flagged.filter("reached"), "listing_id")
        .distinct()
        .groupBy("listing_id")
        .count()
    )
    return page_stats.join(key_counts, "listing_id", "left").selectExpr(
        "listing_id",
        "page_count",
        "reached_pages",
        "nvl(count, 0) AS reached_keys",
        "is_complete",
    )

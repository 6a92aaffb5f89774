"""Reports built from recorded listings of the cleaned zone. None of them needs to open the listed files."""

from pyspark.sql import DataFrame, SparkSession

from answermill.operators import listings
from answermill.operators.audits import prefix_layout
from answermill.operators.prefixes import distinct_prefixes
from answermill.operators.siblings import pending
from answermill.sources.snapshot import load, load_inventory


def distinct_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the distinct object keys across all listings."""
    return listings.extract_listed_keys(
        load(spark, snapshot, "listing_pages")
    ).distinct()


def merge_listing_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge overlapping listings into one inventory, keeping the latest entry for each object."""
    return listings.inventory(load(spark, snapshot, "listing_pages"))


def pending_rewrite_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the documents that still need a rewrite, using only the listings."""
    return pending(distinct_keys(spark, snapshot))


def audit_prefix_layout(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify the layout of each destination prefix as `missing`, `no_json`, `single_file` or `ok`."""
    prefixes = distinct_prefixes(load(spark, snapshot, "destinations"))
    return prefix_layout(distinct_keys(spark, snapshot), prefixes).drop("first_key")


def reconcile_listing_with_store(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report mismatches between the listings and the store, before a resumed run relies on the listings."""
    return listings.diff_inventory(
        merge_listing_pages(spark, snapshot), load_inventory(spark, snapshot)
    )


def follow_listing_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Follow each listing's pagination tokens from its first page to detect truncated listings."""
    return listings.check_listing_completeness(load(spark, snapshot, "listing_pages"))


def approx_listing_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate object, source and rewrite counts per user from overlapping listings."""
    return listings.estimate_user_counts(load(spark, snapshot, "listing_pages"))

"""Line-level deduplication: a line found on many distinct sites is boilerplate, regardless of its frequency per site.

Lines are split on line feeds, trimmed of whitespace and compared by a 128-bit hash. Blank lines are always kept.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    nullif,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from answermill.llm.corpus import (
    WHITE_SPACE,
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
)
from answermill.operators.grouping import MIN_ROWS_PER_SALT_BUCKET, join_skewed
from answermill.workspace import stage

# Skip the exact count only if the estimate is this many standard errors, and more than one site, from the threshold.
_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", min_sites: int = 3, sketch_bits: int = 12
) -> DataFrame:
    """Return `key`, zero-based `line_number` and `line_hash` per occurrence of a line on at least `min_sites` sites.

    Distinct sites are estimated with one HyperLogLog sketch of 2 ** `sketch_bits` registers per line, with map-side
    aggregation, so a line on a million sites costs at most a few kilobytes. Exact counts are computed only for lines
    whose estimate is near the threshold. A null site counts as one site.
    """
    lines = stage(_hash_lines(docs, site_col))
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    line_stats = lines.groupBy("line_hash").agg(
        estimate.alias("sites"), count("*").alias("count")
    )

    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits))
    is_candidate = (col("sites") >= min_sites - margin) & (col("count") >= min_sites)
    frequent = stage(
        line_stats.filter(is_candidate | (col("count") > MIN_ROWS_PER_SALT_BUCKET))
    )
    candidates = frequent.filter(is_candidate).select(
        "line_hash", (col("sites") > min_sites + margin).alias("certain")
    )
    position_cols = ["key", "line_number"]
    candidate_lines = stage(
        join_skewed(lines, candidates, ["line_hash"], position_cols, sizes=frequent)
    )

    borderline_lines = candidate_lines.filter("NOT certain")
    exact_counts = (
        borderline_lines.select("line_hash", "site")
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    confirmed_hashes = exact_counts.filter(col("count") >= min_sites).select(
        "line_hash"
    )
    confirmed_lines = join_skewed(
        borderline_lines,
        confirmed_hashes,
        ["line_hash"],
        position_cols,
        "left_semi",
        sizes=frequent,
    )
    return (
        candidate_lines.filter("certain")
        .unionByName(confirmed_lines)
        .select(*position_cols, "line_hash")
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    def hash_line(line: Column) -> Column:
        return unhex(md5(nullif(btrim(line, lit(WHITE_SPACE)), lit(""))))

    hashes = transform(split(text_or_empty(), "\n"), hash_line)
    hashed = docs.select(
        document_key(), col(site_col).alias("site"), hashes.alias("hashes")
    )
    lines = hashed.select(
        "key", "site", posexplode_outer("hashes").alias("line_number", "line_hash")
    )
    return lines.filter("line_hash IS NOT NULL")


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 3, sketch_bits: int = 12
) -> DataFrame:
    """Remove boilerplate lines from `text` and add `removed_lines`, their zero-based line numbers in ascending order.

    Text that is null or entirely boilerplate becomes empty. That includes documents copied in full to many sites, so
    deduplicate first to keep one copy. Duplicate rows do not increase the site count, and all rows are returned.
    """
    occurrences = find_boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    removals = stage(
        occurrences.groupBy("key").agg(
            array_sort(collect_set("line_number")).alias("removed_lines")
        )
    )
    removed = col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = when(removed.isNull(), text_or_empty()).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return join_on_document_key(docs, removals, "left").withColumns(
        {"text": text, "removed_lines": coalesce(removed, array())}
    )

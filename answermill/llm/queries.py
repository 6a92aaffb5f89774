"""Predefined queries over the corpus operators. Each takes a session and a table directory, and reads full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from answermill.llm import bpe, warc_reader, warc_writer
from answermill.llm.boilerplate import remove_boilerplate
from answermill.llm.corpus import load
from answermill.llm.exact_dedup import StreamingDeduplicator
from answermill.llm.mixing import sample_mixture
from answermill.llm.pii import detect_pii, filter_pattern_spans
from answermill.llm.pii_patterns import PATTERN_KINDS
from answermill.llm.quality import sample_by_quality
from answermill.llm.sharding import assign_shards
from answermill.llm.simhash import near_duplicate_groups
from answermill.workspace import scratch

SHARDS = 8


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, resolving revisit records to their original payloads."""
    archives = warc_writer.write_archives(
        load(spark, folder, "pages"), scratch(spark, "archives")
    )
    records = warc_reader.read_records(warc_reader.locate_records(archives)).select(
        *("record_type", "record_id", "refers_to_id"),
        col("headers")[warc_writer.PAGE_ID_HEADER.lower()]
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    return warc_reader.resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "IF(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: pattern match counts by kind, their digest, and pattern and model spans as text."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(load(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(filter_pattern_spans("spans")), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def temperature_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents with temperature-scaled source weights, returning one row per sampled occurrence."""
    return (
        sample_mixture(load(spark, folder, "documents"))
        .select("key.doc_id", "*")
        .drop("key")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to text labelled good, its sampling rank and `kept` flag."""
    sample = sample_by_quality(
        load(spark, folder, "documents"), load(spark, folder, "labels")
    )
    return sample.verdicts.select(
        "key.doc_id", "log_weight", "priority", "rank", "kept"
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in three or more sources, and count the removed lines per document."""
    cleaned = remove_boilerplate(load(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(load(spark, folder, "documents"))
    return groups.selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
        "kept",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(load(spark, folder, "documents"), and_decode=True)
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming deduplication from empty state, and return each document's duplicate group and its retained id."""
    job = StreamingDeduplicator(
        spark, f"{folder}/documents.parquet", scratch(spark, "dedup")
    ).catch_up()
    return job.verdicts().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating duplicates.

    Assignments depend on the whole corpus rather than the id alone, so `grown_shard` (the predicted assignment after
    adding shards) is null.
    """
    return assign_shards(load(spark, folder, "documents"), SHARDS).selectExpr(
        "key.doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )

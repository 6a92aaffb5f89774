"""Materialized views for monitoring a rewrite job, updated from streams of listing pages and model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from answermill.functions.keys import is_output, is_source, rewrite_key
from answermill.operators.call_log import hourly_error_rates
from answermill.operators.listings import extract_listed_keys
from answermill.sources.tables import KeyedTable
from answermill.streaming.feeds import create_foreach_batch_writer


class _MaterializedAggregate:
    """A streaming aggregate whose updated rows are upserted into a table after each micro-batch."""

    def __init__(self, spark: SparkSession, state: str, schema: str, key: str):
        self.state = state
        self._table = KeyedTable(
            spark, f"{state}/table", f"{schema}, batch_id bigint", [key], ["batch_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _store(self, aggregate_df: DataFrame) -> DataStreamWriter:
        return create_foreach_batch_writer(
            aggregate_df, self.state, self._upsert, "update"
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)


class RewriteBacklog(_MaterializedAggregate):
    """Tracks the status of every listed source document, and when it and its rewrite were first seen."""

    def __init__(self, spark: SparkSession, state: str):
        schema = "object_key string, status string, first_seen_at timestamp, done_seen_at timestamp"
        super().__init__(spark, state, schema, "object_key")

    def writer(self, listing_pages: DataFrame) -> DataStreamWriter:
        """Build the stream writer, grouping each source with its rewrite by output key to avoid a join."""
        key = col("object_key")
        listed_at = col("listed_at")
        first_seen = (
            extract_listed_keys(listing_pages, "listed_at")
            .filter(is_source() | is_output())
            .groupBy(
                when(is_output(), key).otherwise(rewrite_key()).alias("output_key")
            )
            .agg(
                F.max(when(is_source(), key)).alias("object_key"),
                F.min(when(is_source(), listed_at)).alias("first_seen_at"),
                F.min(when(is_output(), listed_at)).alias("done_seen_at"),
            )
        )
        status_expr = "IF(done_seen_at IS NULL, 'pending', 'done') AS status"
        return self._store(
            first_seen.filter("object_key IS NOT NULL").selectExpr("*", status_expr)
        )


class ErrorRates(_MaterializedAggregate):
    """Tracks model call and error counts per UTC hour."""

    def __init__(self, spark: SparkSession, state: str):
        schema = (
            "hour_start timestamp, calls bigint, rate_limited bigint, api_errors bigint, other_errors bigint, "
            "error_share double"
        )
        super().__init__(spark, state, schema, "hour_start")

    def writer(self, calls: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Every call id stays in state unless the caller sets a watermark on `called_at`."""
        return self._store(hourly_error_rates(calls))

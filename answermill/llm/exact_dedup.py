"""Exact deduplication as a stateful stream over an append-only Parquet table. No Python runs on the executors.

Texts are duplicates if they are identical after removing ASCII whitespace. The RocksDB state store has no TTL and
holds one entry per digest: the id and locator (file and row) of the first document with that digest. It stores no
text. When a later row matches an entry, both texts are fetched by locator and compared in full, so a hash collision
never merges different texts.

Each micro-batch is appended to a ledger, from which deduplication results are computed. Source files must not change.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    length,
    lit,
    nvl,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from answermill.llm.corpus import WHITE_SPACE, text_or_empty
from answermill.llm.locators import LOCATOR_TYPE, fetch_rows, escape_glob, locator
from answermill.operators.grouping import join_skewed
from answermill.streaming.feeds import Feed, catch_up, create_foreach_batch_writer
from answermill.workspace import qualify_path, scratch, scratch_scope, stage

_LEDGER_SCHEMA = f"doc_id bigint, locator {LOCATOR_TYPE}, n_chars int, digest binary, first_seen {LOCATOR_TYPE}, other_text string"


def normalise_text(text: Column | str = "text") -> Column:
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text_or_empty(text)
    )


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


class StreamingDeduplicator:
    """Deduplicates the Parquet file or directory `table` as a stream, storing its checkpoint and ledger under `state`.

    Each micro-batch reads whole files up to `bytes_per_batch`, which bounds reprocessing after a failure. Batches
    are ordered by start time, so the system clock must not move backwards between them.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        state: str,
        schema: str | StructType = "doc_id bigint, text string",
        digest: Callable[[Column], Column] = sha256,
        bytes_per_batch: int = 1 << 40,
    ):
        self.spark = spark
        self.schema = schema
        self.digest = digest
        # By default, the file source skips files more than a week older than the newest file.
        self._source_options = {
            "maxBytesPerTrigger": bytes_per_batch,
            "maxFileAge": "36500d",
        }
        self.table = qualify_path(spark, table)
        self.state = qualify_path(spark, state)
        self._ledger = Feed(spark, f"{self.state}/ledger", _LEDGER_SCHEMA)

    def writer(self) -> DataStreamWriter:
        """Build a stream writer for any trigger. Each batch holds its input rows and the state entries they updated.

        `catch_up` configures the RocksDB state store provider. Callers that start the query directly must set it.
        """
        # The file source accepts a single file only as a glob, so wrap the last character in braces.
        path_glob = f"{escape_glob(self.table[:-1])}{{{escape_glob(self.table[-1])}}}"
        row = struct(
            current_timestamp().alias("batch_time"),
            col("doc_id").cast("long").alias("doc_id"),
            locator(),
            length(text_or_empty()).alias("n_chars"),
        )
        reader = self.spark.readStream.schema(self.schema).options(
            **self._source_options
        )
        stream = reader.parquet(path_glob, recursiveFileLookup=True)
        # Both branches of the union reuse this shuffle, so each text is hashed once.
        rows = stream.select(
            self.digest(normalise_text()).alias("digest"), row.alias("row")
        ).repartition("row")
        state_entries = rows.groupBy("digest").agg(
            F.min("row").alias("row"), count("*").alias("count")
        )
        return create_foreach_batch_writer(
            rows.unionByName(state_entries, allowMissingColumns=True),
            self.state,
            self._record,
            "update",
        )

    def catch_up(self) -> "StreamingDeduplicator":
        """Process the files added since the last call."""
        catch_up(self.spark, self.writer())
        return self

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. A retried batch appends identical rows, which readers deduplicate."""
        with scratch_scope(self.spark):
            # Adaptive query execution is off in the streaming session, so read the batch back in the caller's session.
            batch.write.parquet(path := scratch(self.spark, f"batch-{batch_id}"))
            batch = self.spark.read.schema(batch.schema).parquet(path)
            duplicate_digests = batch.filter("count > 1").select(
                "digest", col("row.locator").alias("first_seen"), "count"
            )
            new_rows = batch.filter("count IS NULL").select(
                "digest", "row.doc_id", "row.locator", "row.n_chars"
            )
            rows = join_skewed(
                new_rows,
                duplicate_digests.drop("count"),
                ["digest"],
                ["locator"],
                "left",
                sizes=duplicate_digests,
            )
            rows = stage(rows.withColumn("first_seen", nvl("first_seen", "locator")))
            collisions = self._collisions(
                rows.filter("locator <> first_seen"), duplicate_digests
            )
            self._ledger.publish(rows.join(collisions, "locator", "left"))

    def _collisions(self, matches: DataFrame, state_entries: DataFrame) -> DataFrame:
        """Return `locator` and `other_text` for rows that match a state entry's digest but not its normalised text."""
        locators = matches.select("locator", lit(False).alias("is_entry")).union(
            state_entries.select("first_seen", lit(True))
        )
        texts = fetch_rows(locators, self.schema).withColumn("text", normalise_text())
        texts = texts.withColumn("digest", self.digest(col("text")))
        originals = texts.filter("is_entry").select(
            "digest", col("text").alias("original")
        )
        joined = join_skewed(
            texts.filter("NOT is_entry"),
            originals,
            ["digest"],
            ["locator"],
            sizes=state_entries,
        )
        return stage(
            joined.filter("text <> original").select(
                "locator", col("text").alias("other_text")
            )
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each row processed so far.

        A group consists of the verified duplicates for one state entry. It keeps the row with the most code points,
        breaking ties by smallest id and then by position in the table, so exactly one duplicate is kept. Results are
        computed on demand because a later batch may contain a longer copy.
        """
        ledger = (
            self._ledger.published()
            .distinct()
            .withColumn("group", struct("first_seen", "other_text"))
        )
        best_row = expr(
            "min(struct(-n_chars AS shortness, doc_id IS NULL AS unnamed, doc_id, locator)) AS best"
        )
        duplicate_groups = stage(
            ledger.groupBy("group")
            .agg(best_row, count("*").alias("count"))
            .filter("count > 1")
        )
        return join_skewed(
            ledger,
            duplicate_groups,
            ["group"],
            ["locator"],
            "left",
            sizes=duplicate_groups,
        ).selectExpr(
            "doc_id",
            "nvl2(best, best.doc_id, doc_id) AS keep_id",
            "nvl(count, 1) AS group_size",
            "nvl(best.locator = locator, true) AS kept",
            "digest",
            "locator",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct normalised text. Rows are first staged to shared storage to give them locators."""
    spark = docs.sparkSession
    table = scratch(docs.sparkSession, "arrivals")
    extra_cols = [
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    aliases = [
        f"column_{extra_cols.index(name)}" if name in extra_cols else name
        for name in docs.columns
    ]
    staged = stage(docs.toDF(*aliases), table)
    deduplicator = StreamingDeduplicator(
        spark, table, scratch(spark, "dedup"), staged.select("doc_id", "text").schema
    )
    unique_docs = fetch_rows(
        deduplicator.catch_up().verdicts().filter("kept").select("locator"),
        staged.schema,
    )
    return unique_docs.drop("locator").toDF(*docs.columns)

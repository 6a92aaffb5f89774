"""Export jobs that keep every question-answer pair, unlike cleaning, which keeps one per question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from answermill.functions.keys import export_key
from answermill.layout import Tags
from answermill.operators.pair_labels import name_pairs, number_pairs
from answermill.operators.pairs import document, pair_posts
from answermill.plans.clean import RunReport
from answermill.sources.pages import read_raw
from answermill.sources.store import ObjectStore
from answermill.sources.tables import (
    overwrite_partitions,
    encode_partition_tags,
    decode_partition_tags,
)
from answermill.workspace import scratch_scope

# Maps each file naming strategy to the operator that labels the pairs and the column it adds.
NAMING_STRATEGIES = {
    "numbered": (number_pairs, "pair_index"),
    "unique": (name_pairs, "pair_name"),
}

_PAIR_TABLE_SCHEMA = (
    "tag string, question_id bigint, answer_id bigint, "
    "title string, question_body string, answer_body string, run_no int, odd_tag string"
)


def export_pairs(
    source: ObjectStore, target: ObjectStore, tags: Tags = None, naming: str = "unique"
) -> RunReport:
    """Write each pair, without its IDs, to output/TAG_dataset/pair_NAME.json.

    NAME is either a zero-based index within the tag or a name derived from the pair. Both are deterministic,
    so task retries and reruns do not create duplicate files.
    """
    label_pairs, label_column = NAMING_STRATEGIES[naming]
    with scratch_scope(source.spark):
        raw = read_raw(source, tags)
        broken_pages = raw.quarantine(source)
        pairs = label_pairs(raw.verbatim_posts)
        file_count = target.write_documents(
            pairs, export_key(col(label_column)), document("anonymous"), "export"
        )
        return RunReport(file_count, broken_pages)


def write_pair_table(posts: DataFrame, path: str, run_no: int) -> None:
    """Write pairs to a table partitioned by tag, overwriting only the partitions that `posts` has pairs for."""
    pairs = encode_partition_tags(pair_posts(posts)).withColumn("run_no", lit(run_no))
    overwrite_partitions(pairs.to(StructType.fromDDL(_PAIR_TABLE_SCHEMA)), path, "tag")


def read_pair_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the pair table with an explicit schema, so a tag such as "007" is not inferred as a number."""
    schema = StructType.fromDDL(_PAIR_TABLE_SCHEMA)
    return decode_partition_tags(spark.read.schema(schema).parquet(path).to(schema))

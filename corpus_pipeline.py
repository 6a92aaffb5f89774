"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve
their input columns. When run as a script, it takes the input directory and a new output directory.

Every stage handles edge cases as `answermill.llm` describes: null text is treated as empty, a null id or source is a
regular value, extra columns pass through, and empty input gives empty output. The second stage removes duplicate rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from answermill.llm import bpe
from answermill.llm.corpus import load, text_or_empty
from answermill.llm.exact_dedup import drop_exact_duplicates
from answermill.llm.mixing import mix_documents
from answermill.llm.quality import sample_by_quality
from answermill.llm.simhash import drop_near_duplicates
from answermill.session import get_or_create_session
from answermill.workspace import scratch, scratch_scope, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using text labelled high quality as the target distribution."""
    return sample_by_quality(docs, load(spark, sf_dir, "labels")).kept_documents()


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice produces two rows."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `round_trip` flags whether the ids decode back to the text."""
    encoded = bpe.encode(docs, and_decode=True)
    return encoded.withColumn(
        "round_trip", col("decoded") == text_or_empty().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = load(spark, sf_dir, "documents")
    for name, transform in STAGES:
        stage_path = scratch(spark, name)
        with scratch_scope(spark):
            docs = stage(transform(spark, docs, sf_dir), stage_path)
    return docs


if __name__ == "__main__":
    corpus, out = sys.argv[1:]
    run(get_or_create_session("corpus-pipeline"), corpus).write.parquet(out)

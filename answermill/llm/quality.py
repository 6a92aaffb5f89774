"""Quality filtering by importance resampling (Xie et al. 2023, "Data Selection for Language Models").

Two hashed bag-of-n-grams models describe the target text and the raw corpus. A document's importance weight is the
ratio of its probabilities under them. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.

The paper uses fixed-length examples. Documents vary in length, so each log ratio is normalised to the example length.
Otherwise a long, slightly atypical text would score lower than a short, low-quality one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, lit, log, xxhash64

from answermill.llm.corpus import (
    document_key,
    hash_sample,
    map_bytes,
    uniform_hash,
    text_or_empty,
)
from answermill.operators.grouping import add_row_index
from answermill.workspace import prepare_workers, stage

_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS

# Additive smoothing per bucket of the target model, scaled proportionally for the raw model, to dampen rare n-grams.
PSEUDO_COUNT = 8.0

# N-gram count of a 256-token example, and the number of neutral n-grams added to keep very short texts near zero.
EXAMPLE_NGRAMS = 512
NEUTRAL_NGRAMS = 8

# Byte classes: whitespace (0), word character (1) or symbol (2). A token is a run of class 1 or of class 2.
_BYTE_CLASS = bytes(
    0 if bytes([b]).isspace() else 1 if b > 127 or bytes([b]).isalnum() else 2
    for b in range(256)
)
_BYTE_PAIR_HASH = np.random.RandomState(0).randint(0, 1 << 32, 1 << 16, np.uint32)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_REPEAT_TOKEN_HASH = 1

# Smoothing bounds the log weights, so this width yields at most a few thousand histogram bins.
_BIN_WIDTH = 4

# Hold out one in N good documents from the target model to estimate the weights of unseen good text.
_HOLDOUT_MODULUS = 4


def ngram_buckets(data: bytes) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in a text.

    A token equal to its predecessor is replaced by a sentinel, so repetition hashes the same regardless of the word.
    """
    padded = b" " + data + b" "
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASS), np.uint8)
    starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    byte_values = np.frombuffer(padded, np.uint8).astype(np.uint16)
    byte_pairs = byte_values[:-1] << 8 | byte_values[1:]
    byte_pairs[starts] &= 0xFF
    tokens = np.add.reduceat(_BYTE_PAIR_HASH.take(byte_pairs), starts, dtype=np.uint32)[
        byte_classes[starts + 1] != 0
    ]
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_TOKEN_HASH
    ngrams = np.concatenate([tokens, tokens[:-1] * _GOLDEN_RATIO ^ tokens[1:]])
    return ngrams * _GOLDEN_RATIO >> 32 - _BUCKET_BITS


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket across all rows. Each task emits at most `BUCKETS` partial counts."""
    prepare_workers(docs.sparkSession)
    partial = docs.select(text_or_empty().cast("binary")).mapInArrow(
        _count_partition_ngrams, "bucket long, ngrams long"
    )
    totals = partial.groupBy("bucket").sum("ngrams").toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch[0]:
            np.add.at(counts, ngram_buckets(text.as_py()), 1)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonzero_buckets, counts[nonzero_buckets]], names=["bucket", "ngrams"]
    )


def fit_log_ratios(raw_docs: DataFrame, target_docs: DataFrame) -> np.ndarray:
    """Return log p(target) - log p(raw) for each bucket, or all zeros if either corpus has no tokens."""
    corpus_counts = [count_ngrams(target_docs), count_ngrams(raw_docs)]
    if not all(counts.any() for counts in corpus_counts):
        return np.zeros(BUCKETS)
    smoothing = PSEUDO_COUNT / corpus_counts[0].sum()
    target_log_probs, raw_log_probs = (
        np.log(counts / counts.sum() + smoothing) for counts in corpus_counts
    )
    return target_log_probs - raw_log_probs


def log_weight(log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of each row's text, or zero if the text has no tokens."""

    def score_text(data: bytes) -> float:
        buckets = ngram_buckets(data)
        return (
            log_ratios.take(buckets).sum()
            * EXAMPLE_NGRAMS
            / (len(buckets) + NEUTRAL_NGRAMS)
        )

    return map_bytes(lambda: score_text, pa.float64(), col("text"))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return `key` and `log_weight` for each distinct document."""
    return stage(
        docs.select(
            document_key(), log_weight(log_ratios).alias("log_weight")
        ).distinct()
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Derive Gumbel noise from a hash of the key and seed, so task retries are deterministic."""
    return -log(-log(uniform_hash(key, lit(seed))))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed `priority`, a zero-based `rank`, and a `kept` flag for the top `k` documents.

    Ties are broken by key.
    """
    noisy = weights.withColumn(
        "priority", col("log_weight") + gumbel_noise(col("key"), seed)
    )
    ranked = add_row_index(noisy, [], [desc("priority"), "key"])
    return ranked.select(
        *noisy.columns,
        col("row_index").alias("rank"),
        (col("row_index") < k).alias("kept"),
    )


def calibrate_sample_size(weights: DataFrame, doc_labels: DataFrame) -> int:
    """Count the documents at or above the weight threshold that best separates `good` from other labelled documents."""
    labelled = weights.select("key.doc_id", "log_weight").join(doc_labels, "doc_id")
    drop_cost = F.sum(
        expr(
            f"CASE WHEN NOT good THEN -1 WHEN held_out THEN {_HOLDOUT_MODULUS} ELSE 1 END"
        )
    )
    bins = sorted(
        labelled.groupBy(floor(col("log_weight") / _BIN_WIDTH)).agg(drop_cost).collect()
    )
    cumulative_costs = [0, *accumulate(cost for _, cost in bins[:-1])]
    split_idx = cumulative_costs.index(min(cumulative_costs))
    threshold = (
        (bins[split_idx - 1][0] + 1 + bins[split_idx][0]) / 2 * _BIN_WIDTH
        if split_idx
        else -math.inf
    )
    return weights.filter(col("log_weight") >= threshold).count()


@dataclass(frozen=True)
class QualitySample:
    """Sampling result. `verdicts` has one row per document: `key`, `log_weight`, `priority`, `rank` and `kept`."""

    docs: DataFrame
    log_ratios: np.ndarray
    seed: int
    verdicts: DataFrame

    def kept_documents(self) -> DataFrame:
        """Return the rows of the sampled documents, including duplicates.

        To avoid shuffling text in a join with `verdicts`, each row's priority is recomputed and compared with the
        midpoint between the lowest kept priority and the highest dropped priority.
        """
        boundary = self.verdicts.selectExpr(
            "min(IF(kept, priority, NULL))", "max(IF(kept, NULL, priority))"
        )
        min_kept, max_dropped = boundary.first()
        if min_kept is None or max_dropped is None:
            return self.docs.filter(lit(min_kept is not None))
        priority = log_weight(self.log_ratios) + gumbel_noise(document_key(), self.seed)
        return self.docs.filter(priority >= (min_kept + max_dropped) / 2)


def sample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_documents: int = 100_000,
    seed: int = 0,
) -> QualitySample:
    """Sample `k` documents, favouring text similar to the documents with `quality` 1 in `labels`.

    The raw model is fitted on every row. The target model is fitted on a hash sample of at most `max_target_documents`
    labelled ids, which bounds the broadcast size. Null labels are ignored, and conflicts resolve to the lowest label.
    `k` defaults to the number of good documents estimated from the labels, or to all documents if the labels do not
    cover both classes.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    doc_labels = stage(
        doc_labels.withColumn("held_out", xxhash64("doc_id") % _HOLDOUT_MODULUS == 0)
    )
    target_ids = hash_sample(
        doc_labels.filter("good AND NOT held_out").select("doc_id"),
        max_target_documents,
    )
    texts = docs.select("doc_id", "text")
    log_ratios = fit_log_ratios(
        texts, texts.join(broadcast(target_ids), "doc_id", "left_semi")
    )
    weights = compute_importance_weights(texts, log_ratios)
    ranked = gumbel_top_k(
        weights, calibrate_sample_size(weights, doc_labels) if k is None else k, seed
    )
    return QualitySample(docs, log_ratios, seed, ranked)

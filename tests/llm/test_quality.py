import math

import numpy as np
import pytest

from answermill.llm import quality, queries
from answermill.llm.corpus import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    numbered,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, sample_snapshot):
    train_labels = load(spark, sample_snapshot, "labels").filter("doc_id % 2 = 0")
    verdicts = quality.sample_by_quality(
        load(spark, sample_snapshot, "documents"), train_labels
    ).verdicts
    is_selected = dict(verdicts.select("key.doc_id", "kept").collect())
    held_out = [
        row for row in read_table_rows(sample_snapshot, "labels") if row["doc_id"] % 2
    ]
    assert (
        np.mean([is_selected[row["doc_id"]] for row in held_out if row["quality"]])
        > 0.98
    )
    assert (
        np.mean([is_selected[row["doc_id"]] for row in held_out if not row["quality"]])
        < 0.1
    )


def test_identical_ngrams_hash_to_same_bucket_regardless_of_position():
    left, right = (
        quality.ngram_buckets(text.encode()).tolist()
        for text in ("más word, go", "\tword,\n más")
    )
    assert (len(left), len(right), len(set(left))) == (4 + 3, 3 + 2, 7)
    assert [left[1], left[2], left[0], left[5]] == right[:4]
    assert quality.ngram_buckets(b" \n").size == 0


def test_weights_match_length_normalized_log_ratios(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(10))]
    counts = [
        np.bincount(
            quality.ngram_buckets((text or "").encode()), minlength=quality.BUCKETS
        )
        for text in texts
    ]
    target, raw = sum(counts[10:]), sum(counts)
    smoothing = quality.PSEUDO_COUNT / target.sum()
    log_ratios = np.log(
        (target / target.sum() + smoothing) / (raw / raw.sum() + smoothing)
    )
    docs = numbered(spark, texts).repartition(3)
    weights = quality.compute_importance_weights(
        docs, quality.fit_log_ratios(docs, docs.filter("doc_id >= 10"))
    )
    expected = [
        doc_counts
        @ log_ratios
        * quality.EXAMPLE_NGRAMS
        / (doc_counts.sum() + quality.NEUTRAL_NGRAMS)
        for doc_counts in counts
    ]
    assert [row.log_weight for row in sorted(weights.collect())] == pytest.approx(
        expected
    )


def test_gumbel_top_k_samples_in_proportion_to_weights(spark, shuffled_as_at_scale):
    weights = spark.range(40_000).selectExpr(
        "id AS key", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    ranked = quality.gumbel_top_k(weights, 1000).toArrow().sort_by("rank").to_pydict()
    assert ranked["rank"] == list(range(40_000)) and ranked["priority"] == sorted(
        ranked["priority"], reverse=True
    )
    assert ranked["kept"] == [True] * 1000 + [False] * 39_000
    assert 700 < sum(key % 2 for key in ranked["key"][:1000]) < 800


def test_drops_low_quality_documents_and_keeps_all_clean_rows(spark):
    # Synthetic low-quality documents: prose with symbols after every word.
    rows = [
        (n, prose(n, 200).replace(" ", "$$$ ") if n % 4 == 0 else prose(n, 200), None)
        for n in range(80)
    ]
    rows += [rows[1], (None, prose(100, 200), None)]
    labels = make_df(
        spark,
        [*((n, int(n % 4 > 0)) for n in range(40)), (0, 1), (None, 1), (2, None)],
        LABELS_SCHEMA,
    )
    selected_docs = quality.sample_by_quality(
        with_clashing_columns(make_df(spark, rows)), labels
    ).kept_documents()
    assert_same_rows(
        selected_docs.select("doc_id", "text", "source"),
        [row for row in rows if "$" not in row[1]],
    )
    assert_clashing_columns_survive(selected_docs)


@pytest.mark.parametrize("k", [0, 333])
def test_kept_documents_returns_sampled_rows_without_shuffle(spark, sample_snapshot, k):
    sample = quality.sample_by_quality(
        load(spark, sample_snapshot, "documents"),
        load(spark, sample_snapshot, "labels"),
        k,
    )
    selected_docs = sample.kept_documents()
    assert_same_rows(
        selected_docs.select("doc_id"),
        sample.verdicts.filter("kept").select("key.doc_id"),
    )
    assert selected_docs.count() == k and "Exchange" not in get_executed_plan(
        selected_docs
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    sample = quality.sample_by_quality(
        numbered(spark, map(prose, range(9))), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert sample.kept_documents().count() == 9


def test_every_edge_case_document_has_non_null_result(spark, odd_corpus):
    verdicts = queries.quality_verdicts(spark, odd_corpus).dropna().select("doc_id")
    assert_same_rows(
        verdicts, [(row["doc_id"],) for row in read_table_rows(odd_corpus, "documents")]
    )

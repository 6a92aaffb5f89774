from collections import Counter

import pytest

import corpus_pipeline
from answermill.llm.corpus import load
from answermill.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    prose,
    with_clashing_columns,
    write_corpus,
)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean = {n: prose(n, 150) for n in range(120)} | {120: prose(120, 2500)}
    # Synthetic low-quality documents: prose with symbols after every word.
    low_quality = {200 + n: prose(200 + n, 150).replace(" ", "### ") for n in range(30)}
    duplicates = {300 + n: clean[n].replace("\n", " ") for n in range(10)}
    texts = clean | low_quality | duplicates | {400: f"{clean[120]} me"}
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", "small" if n % 6 == 1 else "large", len(text))
            for n, text in texts.items()
        ],
        labels=[(n, int(n not in low_quality), 0) for n in texts if n % 2],
    )
    docs, id_counts = load(spark, corpus_dir, "documents"), []
    for _, apply in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = stage(apply(spark, docs, corpus_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert id_counts[:3] == [
        Counter([*clean, *duplicates, 400]),
        Counter([*clean, 400]),
        Counter(list(clean)),
    ]
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3][1] >= 2
        and 40 < len(id_counts[3]) < len(clean)
    )
    assert docs.filter("round_trip AND n_tokens > 0").count() == id_counts[4].total()


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert {
        row.round_trip for row in corpus_pipeline.run(spark, odd_corpus).collect()
    } == {True}
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_ids_duplicate_rows_and_clashing_columns(
    spark, empty_corpus, name, apply
):
    rows = [
        (None if n % 3 else n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = with_clashing_columns(make_df(spark, rows)).selectExpr(
        "*", "map('a', 1) AS notes", "1 AS epoch", "2 AS kept"
    )
    result = stage(apply(spark, docs, empty_corpus))
    # Four of the ten texts contain no words, so they count as duplicates of each other.
    expected_counts = {
        "exact_dedup": [7],
        "simhash_near_dedup": [7],
        "source_mixing": range(1, 10),
    }.get(name, [20])
    assert result.count() in expected_counts
    assert result.columns == docs.columns or name == "bpe_encoding"
    assert_clashing_columns_survive(result)

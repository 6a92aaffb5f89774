import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from answermill.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    find_exponent,
    mix_documents,
)
from answermill.llm.running_totals import shuffled_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TOKENS = [1_000_000, 50_000, 20_000, 3000]
ROWS = [
    (n, "word " * (n % 17), "big" if n % 10 < 8 else None if n % 10 == 8 else "small")
    for n in range(1500)
]


def weights(exponent):
    return [
        token_count**exponent / sum(count**exponent for count in TOKENS)
        for token_count in TOKENS
    ]


@pytest.fixture
def sources(spark):
    return make_df(spark, zip(TOKENS), "source_tokens long")


def test_bisection_converges_to_target_entropy(sources):
    exponent = find_exponent(
        sources, MixtureConfig(target_entropy=0.8, max_epochs=1000)
    )
    assert -sum(w * math.log(w) for w in weights(exponent)) == pytest.approx(
        0.8 * math.log(4), abs=1e-5
    )


def test_max_epochs_takes_precedence_over_target_entropy(sources):
    exponent = find_exponent(
        sources, MixtureConfig(budget_share=2, target_entropy=1, max_epochs=5)
    )
    assert 4.999 < weights(exponent)[-1] * 2 * sum(TOKENS) / TOKENS[-1] <= 5


def test_exponent_stays_between_zero_and_one(sources):
    assert find_exponent(sources, MixtureConfig(target_entropy=0)) == 1
    assert find_exponent(sources, MixtureConfig(target_entropy=1, max_epochs=1000)) == 0


def test_sampling_fills_each_quota_with_full_epochs_of_permuted_blocks(
    spark, shuffled_as_at_scale
):
    config = MixtureConfig(budget_share=1.2, max_epochs=3.5, documents_per_block=8)
    mixture = sample_mixture(make_df(spark, ROWS), config)
    samples = sorted(mixture.collect(), key=lambda row: row.token_offset)
    total_tokens = sum(len(text.split()) + 1 for _, text, _ in ROWS)
    assert sum({row.source: row.weight for row in samples}.values()) == pytest.approx(1)
    for source in ("big", "small", None):
        source_rows = [row for row in samples if row.source == source]
        ends = [row.token_offset + row.n_tokens for row in source_rows]
        assert [row.token_offset for row in source_rows] == [0, *ends[:-1]]
        assert (
            source_rows[0].quota == round(source_rows[0].weight * 1.2 * total_tokens)
            and 0 <= source_rows[0].quota - ends[-1] < 17
        )
        counts_by_id = Counter(row.key.doc_id for row in source_rows)
        counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        blocks = [(row.epoch, row.block) for row in source_rows]
        assert (
            sum(previous != current for previous, current in zip(blocks, blocks[1:]))
            == len(set(blocks)) - 1
        )
    first_epoch, second_epoch = (
        [row.block for row in samples if (row.source, row.epoch) == ("small", epoch)]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert "Python" not in get_executed_plan(mixture)
    assert set(samples) == set(
        sample_mixture(make_df(spark, ROWS).repartition(7), config).collect()
    )


def test_two_proportional_epochs_sample_every_document_twice(spark):
    rows = [
        (None if n < 3 else n, text, None if n % 2 else "a")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    mixed = mix_documents(
        with_clashing_columns(make_df(spark, rows + rows[:5])),
        MixtureConfig(budget_share=2, target_entropy=0),
    )
    assert_same_rows(mixed.select("doc_id", "text", "source"), rows * 2)
    assert_clashing_columns_survive(mixed)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget_share=5, max_epochs=4)


def test_offsets_match_partitioned_window_sum(spark, shuffled_as_at_scale):
    df = spark.range(2000).selectExpr(
        "id", "id % 10 = 0 AS side", "id % 3 AS tier", "id % 7 AS weight"
    )
    expected = expr(
        "sum(weight) OVER (PARTITION BY side ORDER BY tier, xxhash64(id)) - weight"
    )
    offsets = shuffled_offsets(df, ["side"], "weight", ["id"], first_by=["tier"])
    assert_same_rows(offsets.select("id", "offset"), df.select("id", expected))

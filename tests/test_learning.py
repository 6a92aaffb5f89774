import json
import math
from collections import Counter
from datetime import UTC, datetime
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, lit

from answermill.layout import ALL_TAGS
from answermill.learning import corpus_effect
from answermill.learning.answer_choice import choose_answers
from answermill.learning.question_tags import predict_tags
from answermill.queries import learned
from answermill.sources.snapshot import load
from tests.odd_snapshot import write_tables
from tests.support import assert_same_rows, read_table_rows


def get_latest_posts(snapshot, table, id_column):
    return {
        row[id_column]: row
        for row in sorted(
            read_table_rows(snapshot, table), key=lambda row: row["fetched_at"]
        )
    }


def test_chooses_highest_probability_answer_per_question(spark, snapshot):
    rows = learned.learn_answer_choice(spark, snapshot).collect()
    posts = [
        post
        for post in get_latest_posts(snapshot, "answer_posts", "answer_id").values()
        if post["question_id"] is not None
    ]
    expected = [
        (post["answer_id"], post["question_id"], post["question_id"] % 5 == 0)
        for post in posts
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    best_answers = {
        row.question_id: row.answer_id
        for row in sorted(rows, key=lambda row: (row.probability, row.answer_id))
    }
    assert {row.answer_id for row in rows if row.chosen} == set(best_answers.values())


def test_answer_choice_beats_acceptance_rate_baseline_without_label_leakage(
    spark, sample_snapshot
):
    answers_df = load(spark, sample_snapshot, "answer_posts")
    choice = choose_answers(answers_df)
    labels = {
        answer_id: post["is_accepted"]
        for answer_id, post in get_latest_posts(
            sample_snapshot, "answer_posts", "answer_id"
        ).items()
    }
    rows = [
        row for row in choice.answers.collect() if labels[row.answer_id] is not None
    ]
    acceptance_rate = mean(labels[row.answer_id] for row in rows if not row.held_out)
    held_out = {row.answer_id: row.probability for row in rows if row.held_out}
    assert choice.error == pytest.approx(
        mean(
            (probability - labels[answer_id]) ** 2
            for answer_id, probability in held_out.items()
        )
    )
    assert choice.baseline_error == pytest.approx(
        mean((acceptance_rate - labels[answer_id]) ** 2 for answer_id in held_out)
    )
    assert choice.error <= 0.92 * choice.baseline_error

    flipped_df = answers_df.withColumn(
        "is_accepted", col("is_accepted") != col("answer_id").isin(*held_out)
    )
    assert_same_rows(choose_answers(flipped_df).answers, choice.answers)


@pytest.mark.parametrize(("label", "probability"), [(None, 0.5), (False, 0.0)])
def test_null_or_constant_labels_give_equal_probabilities(
    spark, odd_snapshot, label, probability
):
    answers_df = load(spark, odd_snapshot, "answer_posts").withColumn(
        "is_accepted", lit(label).cast("boolean")
    )
    assert_same_rows(
        choose_answers(answers_df).answers.select("probability").distinct(),
        [(probability,)],
    )


def test_predicts_a_supported_tag_for_every_question(spark, snapshot):
    result_df = learned.learn_question_tag(spark, snapshot)
    expected = []
    for question_id, post in get_latest_posts(
        snapshot, "question_posts", "question_id"
    ).items():
        known_tags = set(post["tags"] or ()) & set(ALL_TAGS)
        expected.append(
            (
                question_id,
                known_tags.pop() if len(known_tags) == 1 else None,
                question_id % 5 == 0,
            )
        )
    assert_same_rows(result_df.drop("predicted_tag"), expected)
    assert {row.predicted_tag for row in result_df.collect()} <= set(ALL_TAGS)


def test_tag_prediction_beats_majority_class_baseline_without_label_leakage(
    spark, sample_snapshot
):
    questions_df = load(spark, sample_snapshot, "question_posts")
    prediction = predict_tags(questions_df)
    rows = prediction.questions.filter("held_out AND known_tag IS NOT NULL").collect()
    assert prediction.accuracy == pytest.approx(
        mean(row.known_tag == row.predicted_tag for row in rows)
    )
    assert (
        prediction.accuracy
        >= max(Counter(row.known_tag for row in rows).values()) / len(rows) + 0.2
    )

    retagged_df = questions_df.withColumn(
        "tags", expr("IF(question_id % 5 = 0, array('dbt'), tags)")
    )
    assert_same_rows(
        predict_tags(retagged_df).questions.drop("known_tag"),
        prediction.questions.drop("known_tag"),
    )


def test_corpus_effect_matches_manual_calculation(spark, tmp_path):
    now = datetime(2024, 6, 1, tzinfo=UTC)
    documents = {
        "cleaned/u/sql/a.json": {"question_id": 2, "answer_body": "<p>join join</p>"},
        "cleaned/u/sql/a_better_response.json": {"answer_body": "join weather"},
        "cleaned/u/sql/never_rewritten.json": {"title": "view view"},
        "cleaned/u/c#/b.json": {"answer": "model"},
    }
    bodies = {1: "Join.", 2: "Known already.", 3: "Weather."}
    tables = {
        "stored_objects": [
            {"object_key": key, "modified_at": now, "content": json.dumps(record)}
            for key, record in documents.items()
        ],
        "question_posts": [
            {"question_id": n, "fetched_at": now, "tags": ["sql"], "title": "How?"}
            for n in bodies
        ],
        "answer_posts": [
            {"question_id": n, "answer_id": n, "fetched_at": now, "body": bodies[n]}
            for n in bodies
        ],
    }
    csharp_row, sql_row = sorted(
        learned.measure_corpus_effect_on_model(
            spark, write_tables(tmp_path, tables)
        ).collect()
    )

    def surprisal(word_frequency):
        # The other tag has one word; add-one smoothing covers the four known words and the unknown token.
        return -math.log2(0.9 * (1 / 6 + word_frequency) / 2)

    cleaning_gains = [
        surprisal(1 / 6) - surprisal(1 / 2),
        surprisal(1 / 6) - surprisal(0),
    ]
    rewriting_gains = [surprisal(1) - surprisal(1 / 2), surprisal(0) - surprisal(1 / 2)]
    gain_stats = [
        stat
        for a, b in (cleaning_gains, rewriting_gains)
        for stat in ((a + b) / 2, abs(a - b) / 2)
    ]
    assert tuple(csharp_row) == ("c#", 1, 0, 0, *[None] * 5)
    assert sql_row[:4] == ("sql", 2, 1, 2)
    assert sql_row[4:] == pytest.approx((2 ** surprisal(1 / 6), *gain_stats))


def test_partition_count_scales_with_text_size_and_common_word_limit_preserves_results(
    spark, tmp_path, monkeypatch
):
    # The words are synthetic.
    now = datetime(2024, 6, 1, tzinfo=UTC)
    tags = ["sql", "dbt"]
    bodies = {
        n: " ".join(f"w{n * step % 23:02}" for step in range(25)) for n in range(10)
    }
    documents = {
        f"cleaned/u/{tag}/a.json": json.dumps({"answer": bodies[n]})
        for n, tag in enumerate(tags)
    }
    tables = {
        "stored_objects": [
            {"object_key": key, "modified_at": now, "content": text}
            for key, text in documents.items()
        ],
        "question_posts": [
            {"question_id": n, "fetched_at": now, "tags": tags, "title": ""}
            for n in bodies
        ],
        "answer_posts": [
            {"question_id": n, "answer_id": n, "fetched_at": now, "body": bodies[n]}
            for n in bodies
        ],
    }
    snapshot = write_tables(tmp_path, tables)
    expected = learned.measure_corpus_effect_on_model(spark, snapshot).collect()
    assert [row.questions for row in expected] == [10, 10]

    df_class = type(spark.range(0))
    partition_counts = []
    original_repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda df, *args: partition_counts.append(args[0])
        or original_repartition(df, *args),
    )
    monkeypatch.setattr(corpus_effect, "_TEXT_BYTES_PER_TASK", 200)
    monkeypatch.setattr(corpus_effect, "_COMMON_WORDS", 5)
    assert_same_rows(learned.measure_corpus_effect_on_model(spark, snapshot), expected)
    assert partition_counts == [10]

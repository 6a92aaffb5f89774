"""Train a tag classifier on tagged questions so that untagged questions can be ingested too.

The model is naive Bayes over the words that discriminate between tags. It is a table with one row per word, fitted
by one aggregation and applied by one join, so the vocabulary never has to fit in a single process's memory.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_position,
    array_size,
    col,
    expr,
    get,
    lit,
    when,
)

from answermill.functions.text import words
from answermill.layout import resolve_tags
from answermill.learning.holdout import is_held_out
from answermill.operators.fetches import get_latest_fetches
from answermill.operators.grouping import join_skewed
from answermill.workspace import stage

logger = logging.getLogger(__name__)

# Select a word if the G statistic of its distribution over tags exceeds this multiple of the value expected by chance.
_EVIDENCE_THRESHOLD = 3

# Fixed-point scale for log probabilities. Integer sums do not depend on row order.
_SCALE = 10**6


@dataclass(frozen=True)
class TagPrediction:
    """Each question's `known_tag` and `predicted_tag`, and the accuracy on held-out questions if there are any."""

    questions: DataFrame
    accuracy: float | None


def predict_tags(
    question_posts: DataFrame, tags: str | Sequence[str] = "all"
) -> TagPrediction:
    """Predict tags from title and body, training on questions that have exactly one of `tags` and are not held out."""
    classes = resolve_tags(tags)
    latest = get_latest_fetches(
        question_posts.select("question_id", "fetched_at", "tags", "title", "body"),
        "question_id",
    )
    matching_tags = array_intersect("tags", lit(classes))
    questions = stage(
        latest.select(
            "question_id",
            when(array_size(matching_tags) == 1, get(matching_tags, 0)).alias(
                "known_tag"
            ),
            is_held_out().alias("held_out"),
            array_distinct(words("title", "body")).alias("words"),
        )
    )
    training = questions.filter("known_tag IS NOT NULL AND NOT held_out")
    training = training.select(
        "words", (array_position(lit(classes), col("known_tag")) - 1).alias("label")
    )

    labels = range(len(classes))
    label_counts = dict(training.groupBy("label").count().collect())
    priors = [int(_SCALE * math.log1p(label_counts.get(label, 0))) for label in labels]
    question_words = questions.selectExpr("question_id", "explode(words) AS word")
    log_likelihoods = (
        join_skewed(
            question_words,
            _fit_word_weights(training, labels),
            ["word"],
            spread_by=["question_id"],
        )
        .groupBy("question_id")
        .agg(*(expr(f"sum(weight_{label}) AS weight_{label}") for label in labels))
    )
    scores = ", ".join(
        f"struct(nvl(weight_{n}, 0) + {priors[n]} AS score, {n} AS label)"
        for n in labels
    )
    predicted_tag = get(lit(classes), expr(f"array_max(array({scores})).label")).alias(
        "predicted_tag"
    )
    scored = questions.join(log_likelihoods, "question_id", "left")
    predictions = stage(
        scored.select("question_id", "known_tag", "held_out", predicted_tag)
    )

    accuracy = (
        predictions.filter("held_out")
        .selectExpr("avg(double(predicted_tag = known_tag))")
        .first()[0]
    )
    logger.info("held-out accuracy %s", accuracy)
    return TagPrediction(predictions, accuracy)


def _fit_word_weights(training: DataFrame, labels: range) -> DataFrame:
    """Return the smoothed log probability of each discriminative word under each label."""
    counts = stage(
        training.selectExpr("label", "explode(words) AS word")
        .groupBy("word")
        .agg(
            expr("count(*) AS uses"),
            *(expr(f"count_if(label = {n}) AS uses_{n}") for n in labels),
        )
    )
    proportions = counts.selectExpr(
        *(f"nvl(sum(uses_{n}) / sum(uses), 0D)" for n in labels)
    ).first()
    log_likelihood_ratio = " + ".join(
        f"IF(uses_{n} = 0, 0, uses_{n} * ln(uses_{n} / (uses * {proportions[n]}D)))"
        for n in labels
    )
    selected_words = counts.filter(
        f"2 * ({log_likelihood_ratio}) > {_EVIDENCE_THRESHOLD * (len(labels) - 1)}"
    )

    totals = selected_words.selectExpr(
        *(f"nvl(sum(uses_{n} + 1), 1)" for n in labels)
    ).first()
    weights = (
        f"bigint({_SCALE} * ln((uses_{n} + 1) / {totals[n]})) AS weight_{n}"
        for n in labels
    )
    return selected_words.selectExpr("word", *weights)

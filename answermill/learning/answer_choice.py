"""Train a model on accepted answers to select the best answer for questions that have no accepted answer."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from answermill.learning.holdout import is_held_out
from answermill.operators.fetches import get_latest_fetches
from answermill.operators.grouping import join_skewed
from answermill.workspace import stage

logger = logging.getLogger(__name__)

# Per-answer features. Long-tailed values are log-scaled so that outliers do not dominate.
_ANSWER_FEATURES = {
    "votes": "sign(score) * log1p(abs(double(score)))",
    "votes_unknown": "score IS NULL",
    "reputation": "log1p(greatest(author.reputation, 0))",
    "reputation_unknown": "author.reputation IS NULL",
    "body_length": "log1p(length(body))",
    "has_code": "contains(body, '<code>')",
}

# Features relative to the other answers to the same question.
_RELATIVE_FEATURES = {
    "rivals": "ln(answers)",
    "is_alone": "answers = 1",
    "votes_behind": "top_votes - votes",
    "has_top_votes": "votes = top_votes",
    "reputation_behind": "top_reputation - reputation",
    "is_first": "created = first_created",
    "delay": "log1p((created - first_created) / 3600)",
}

_REG_PARAM = 0.001
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4

# Floating-point sums across tasks vary slightly between runs. Rounding the weights keeps the result reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class AnswerChoice:
    """Each answer's acceptance `probability` and `chosen` flag, with evaluation metrics on the holdout set.

    `error` is the model's mean squared error, and `baseline_error` is that of always predicting the training set's
    acceptance rate. Both are None if the holdout set has no labels.
    """

    answers: DataFrame
    error: float | None
    baseline_error: float | None


def choose_answers(answer_posts: DataFrame) -> AnswerChoice:
    """Fit a logistic regression on the labelled answers that are not held out, and choose one answer per question."""
    features = stage(_build_features(answer_posts))
    training = features.filter("NOT held_out AND label IS NOT NULL")
    base_rate, has_both_labels = training.selectExpr(
        "nvl(avg(label), 0.5D)", "min(label) < max(label)"
    ).first()
    scored = features.withColumn(
        "probability", _fit(training) if has_both_labels else lit(base_rate)
    )

    errors = scored.filter("held_out").selectExpr(
        "avg(pow(probability - label, 2))", f"avg(pow({base_rate}D - label, 2))"
    )
    error, baseline_error = errors.first()
    logger.info(
        "held-out squared error %s, against %s for the accepted share",
        error,
        baseline_error,
    )

    best_answers = scored.groupBy("question_id").agg(
        expr("max(struct(probability, answer_id)).answer_id AS best")
    )
    answers = join_skewed(
        scored, best_answers, ["question_id"], spread_by=["answer_id"]
    ).selectExpr(
        "answer_id",
        "question_id",
        "held_out",
        "probability",
        "answer_id = best AS chosen",
    )
    return AnswerChoice(answers, error, baseline_error)


def _build_features(answer_posts: DataFrame) -> DataFrame:
    def to_numeric_exprs(features: dict[str, str]) -> list[str]:
        return [
            f"nvl(double({formula}), 0) AS {name}" for name, formula in features.items()
        ]

    fetches = answer_posts.selectExpr(
        *("answer_id", "fetched_at", "question_id"),
        "double(is_accepted) AS label",
        "unix_seconds(created_at) AS created",
        *to_numeric_exprs(_ANSWER_FEATURES),
    )
    answers = get_latest_fetches(fetches, "answer_id").filter("question_id IS NOT NULL")
    question_stats = answers.groupBy("question_id").agg(
        expr("count(*) AS answers"),
        expr("max(votes) AS top_votes"),
        expr("max(reputation) AS top_reputation"),
        expr("min(created) AS first_created"),
    )
    joined = join_skewed(
        answers, question_stats, ["question_id"], spread_by=["answer_id"]
    )
    features = joined.selectExpr(
        "answer_id",
        "question_id",
        "label",
        *_ANSWER_FEATURES,
        *to_numeric_exprs(_RELATIVE_FEATURES),
    )
    return features.withColumn("held_out", is_held_out())


def _fit(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    feature_names = [*_ANSWER_FEATURES, *_RELATIVE_FEATURES]
    vectors = training.select(
        "label", array_to_vector(array(*feature_names)).alias("features")
    )
    model = LogisticRegression(
        regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(vectors)
    weights = zip([*feature_names, "1"], [*model.coefficients, model.intercept])
    logit = " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * {name}" for name, weight in weights
    )
    return expr(f"1 / (1 + exp(-({logit})))")

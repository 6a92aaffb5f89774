"""Models trained on a snapshot. Their holdout evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from answermill.learning.answer_choice import choose_answers
from answermill.learning.corpus_effect import corpus_effect
from answermill.learning.question_tags import predict_tags
from answermill.sources.snapshot import load, load_posts


def learn_answer_choice(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each answer's acceptance probability and select one answer per question for its document."""
    return choose_answers(load(spark, snapshot, "answer_posts")).answers


def learn_question_tag(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each question into one of the seven default tags based on its title and body."""
    return predict_tags(load(spark, snapshot, "question_posts")).questions


def measure_corpus_effect_on_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how much a tag's documents, and then their rewrites, help a word-frequency model predict real answers."""
    return corpus_effect(
        load(spark, snapshot, "stored_objects"), *load_posts(spark, snapshot)
    )

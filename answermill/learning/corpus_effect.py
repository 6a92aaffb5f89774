"""Measure how a tag's corpus and its rewrites affect a language model's prediction of that tag's answers.

The model is a unigram mixture, fitted by counting, so it scales to any amount of text. It assigns each answer word a
probability by interpolating word frequencies from the question and the training corpus. The base model is trained only
on other tags' documents. Models are evaluated on real answers to questions that appear in no document, and compared
pairwise per question by the reduction in cross-entropy, in bits per word:

- cleaning: the model also trained on the tag's cleaned documents, versus the base model;
- rewriting: the model also trained on the tag's rewrites, versus the one trained on their originals instead.

Each gain is reported with its standard error across questions. Treat a gain within two standard errors of zero as noise.

This shows whether a corpus covers a tag's vocabulary, and whether rewriting dilutes it. It does not measure the
correctness of a large model's answers, and is meant as a cheap check to run before that more expensive evaluation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    octet_length,
    size,
    when,
)

from answermill.functions.keys import is_output, is_source, tag_of
from answermill.functions.strict_json import parse_typed_members
from answermill.functions.text import words
from answermill.operators.fetches import (
    order_by_accepted_then_votes,
    build_best_answer_pairs,
)
from answermill.operators.grouping import join_skewed
from answermill.operators.siblings import select_outputs, sources
from answermill.workspace import stage, get_task_count

# Mixture weights: the question's own words in the overall model, and the tag's corpus within the corpus component.
_QUESTION_WEIGHT = 0.1
_TAG_WEIGHT = 0.5

_TEXT_MEMBERS = ("title", "question_body", "question", "answer_body", "answer")

# Corpora that a model can be trained on in addition to the other tags' documents.
_CORPORA = ("cleaned", "originals", "rewrites")

_PAIR_TEXTS = ("title", "question_body", "answer_body")

# Target text size per task. Per-question word counts take many times more memory than the text itself.
_TEXT_BYTES_PER_TASK = 16 * 2**20

# Broadcast the probabilities of this many of the most frequent (tag, word) keys. Only other keys' rows are shuffled.
_COMMON_WORDS = 100_000


def corpus_effect(
    files: DataFrame, questions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return the counts, base model perplexity, and both gains with standard errors for each tag that has a document.

    A gain is null if the tag has no questions to score or, for rewriting, no up-to-date rewrites that are JSON objects.
    """
    documents = _load_documents(files)
    training_ids = documents.select("question_id").distinct()
    eval_pairs = build_best_answer_pairs(
        questions, answers, None, order_by_accepted_then_votes()
    ).join(training_ids, "question_id", "left_anti")
    scored = _with_word_probabilities(
        _count_answer_words(eval_pairs), _count_corpus_words(documents)
    )

    def cross_entropy(corpus: str) -> Column:
        corpus_prob = (
            f"(1 - {_TAG_WEIGHT}) * general + {_TAG_WEIGHT} * nvl({corpus}, general)"
        )
        probability = f"{_QUESTION_WEIGHT} * nvl(question_share, general) + (1 - {_QUESTION_WEIGHT}) * ({corpus_prob})"
        return expr(f"-sum(uses * log2({probability})) / sum(uses)")

    per_question = scored.groupBy("tag", "question_id").agg(
        cross_entropy("general").alias("base"),
        (cross_entropy("general") - cross_entropy("cleaned")).alias("cleaning"),
        when(
            count("originals") > 0,
            cross_entropy("originals") - cross_entropy("rewrites"),
        ).alias("rewriting"),
    )
    per_tag = per_question.groupBy("tag").agg(
        expr("count(*) AS questions"),
        expr("pow(2, avg(base)) AS base_perplexity"),
        expr("avg(cleaning) AS cleaning_gain_bits"),
        expr("stddev(cleaning) / sqrt(count(*)) AS cleaning_gain_error"),
        expr("avg(rewriting) AS rewriting_gain_bits"),
        expr("stddev(rewriting) / sqrt(count(*)) AS rewriting_gain_error"),
    )
    doc_counts = documents.groupBy("tag").agg(
        expr("count(*) AS documents"), expr("count(rewrite) AS rewrites")
    )
    return (
        doc_counts.filter("tag IS NOT NULL")
        .join(per_tag, "tag", "left")
        .fillna(0, ["questions"])
    )


def _load_documents(files: DataFrame) -> DataFrame:
    """Return the `tag`, `question_id`, `text` and optional `rewrite` text of each source that is a JSON object."""
    members = parse_typed_members(
        col("content"),
        {"question_id": "bigint"} | dict.fromkeys(_TEXT_MEMBERS, "string"),
    )
    parsed = stage(
        files.filter(is_source() | is_output()).select(
            "object_key", "modified_at", members.alias("members")
        )
    )
    texts = parsed.filter("members IS NOT NULL").select(
        "object_key", "modified_at", "members.*"
    )
    texts = texts.withColumn("text", concat_ws(" ", *_TEXT_MEMBERS))
    rewrite = expr(
        "IF(output_modified_at >= modified_at, output_text, NULL) AS rewrite"
    )
    paired = sources(texts).join(select_outputs(texts), "output_key", "left")
    return stage(paired.select(tag_of(), "question_id", "text", rewrite))


def _count_corpus_words(documents: DataFrame) -> DataFrame:
    """Count occurrences in each corpus, grouped by tag and word."""
    texts = documents.selectExpr(
        "tag",
        "rewrite IS NOT NULL AS paired",
        "posexplode(array(text, rewrite)) AS (side, text)",
    )
    occurrences = texts.select(
        "tag", "paired", "side", explode(words("text")).alias("word")
    )
    return stage(
        occurrences.groupBy("tag", "word").agg(
            expr("count_if(side = 0) AS cleaned"),
            expr("count_if(side = 0 AND paired) AS originals"),
            expr("count_if(side = 1) AS rewrites"),
        )
    )


def _count_answer_words(pairs: DataFrame) -> DataFrame:
    """Return each answer word's count (`uses`) and its relative frequency in the question, per question-answer pair."""
    pairs = stage(pairs.select("tag", "question_id", *_PAIR_TEXTS))
    text_bytes = (
        pairs.select(F.sum(octet_length(concat_ws(" ", *_PAIR_TEXTS)))).first()[0] or 0
    )
    num_partitions = max(
        get_task_count(pairs.sparkSession), math.ceil(text_bytes / _TEXT_BYTES_PER_TASK)
    )

    # A question has the same texts under each of its tags, so group first to tokenise them only once.
    per_question = pairs.repartition(num_partitions, "question_id").groupBy(
        "question_id", *_PAIR_TEXTS
    )
    texts = per_question.agg(expr("collect_list(tag) AS tags"))
    texts = texts.withColumns(
        {"asked": words("title", "question_body"), "said": words("answer_body")}
    )
    occurrences = texts.withColumn("asked_words", size("asked")).selectExpr(
        "tags",
        "question_id",
        "asked_words",
        "posexplode(concat(asked, said)) AS (position, word)",
    )
    counts = occurrences.groupBy("tags", "question_id", "asked_words", "word").agg(
        expr("count_if(position >= asked_words) AS uses"),
        expr(
            "try_divide(count_if(position < asked_words), asked_words) AS question_share"
        ),
    )
    return stage(
        counts.filter("uses > 0")
        .withColumn("tag", explode("tags"))
        .drop("tags", "asked_words")
    )


def _with_word_probabilities(
    answer_words: DataFrame, corpus_counts: DataFrame
) -> DataFrame:
    """Add each word's probability in other tags' documents (add-one smoothed) and in each of the tag's corpora."""
    word_totals = corpus_counts.groupBy("word").agg(expr("sum(cleaned) AS everywhere"))
    tag_totals = corpus_counts.groupBy("tag").agg(
        *(F.sum(corpus).alias(f"{corpus}_total") for corpus in _CORPORA)
    )
    smoothed_total = word_totals.selectExpr("nvl(sum(everywhere + 1), 0) + 1").scalar()

    join_keys = ["tag", "word"]
    key_counts = answer_words.groupBy(*join_keys).count()
    word_stats = stage(
        key_counts.join(corpus_counts, join_keys, "left").join(
            word_totals, "word", "left"
        )
    )
    word_probs = stage(
        join_skewed(word_stats, tag_totals, ["tag"], ["word"], "left")
        .fillna(0)
        .withColumn("smoothed_total", smoothed_total)
        .selectExpr(
            *(*join_keys, "count"),
            "(everywhere - cleaned + 1) / (smoothed_total - cleaned_total) AS general",
            *(
                f"try_divide({corpus}, {corpus}_total) AS {corpus}"
                for corpus in _CORPORA
            ),
        )
    )
    common_probs = broadcast(
        stage(word_probs.orderBy(desc("count"), *join_keys).limit(_COMMON_WORDS)).drop(
            "count"
        )
    )
    rare_words, rare_probs = (
        df.join(common_probs.select(*join_keys), join_keys, "left_anti")
        for df in (answer_words, word_probs)
    )
    rare_joined = join_skewed(
        rare_words,
        rare_probs.drop("count"),
        join_keys,
        ["question_id"],
        sizes=rare_probs.select(*join_keys, "count"),
    )
    return answer_words.join(common_probs, join_keys).unionByName(rare_joined)

"""Intermediate results of each pipeline step, for debugging a run or building new jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, inline

from answermill.chat.recorded import RecordedModel
from answermill.functions.keys import document_key, export_key, is_json
from answermill.functions.replies import strip_fences
from answermill.functions.strict_json import encode_json, is_valid_json, member_names
from answermill.layout import (
    ALL_TAGS,
    CLEANED_ZONE,
    DOCUMENT_INDENT,
    RAW_ZONE,
    subfolder,
    tag_folders,
)
from answermill.operators import call_log, fetches, pairs, siblings
from answermill.operators.pair_labels import name_pairs, number_pairs
from answermill.operators.raw_reports import get_answered_questions
from answermill.operators.rewriting import rewrite_records
from answermill.plans.clean import clean
from answermill.plans.ingest import ingest
from answermill.plans.rewrite import find_pending, get_first_keys
from answermill.queries import USER
from answermill.queries.cleaning import create_raw_store
from answermill.queries.raw_zone import recorded_posts
from answermill.queries.rewriting import REPLAY_OPTIONS, ROOT_PREFIX
from answermill.sources.pages import (
    RawInput,
    explode_items,
    list_pages,
    parse_page_keys,
    parse_pages,
    read_raw,
)
from answermill.sources.snapshot import (
    create_scratch_store,
    load,
    load_files,
    load_posts,
    rehearsal,
    restore,
)


@rehearsal
def tag_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the files that the tag "all" resolves to."""
    return parse_page_keys(list_pages(create_raw_store(spark, snapshot), "all"))


@rehearsal
def sound_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the valid pages and return the location, item count and `has_more` flag of each."""
    valid_pages = read_raw(create_raw_store(spark, snapshot)).pages.filter(
        "verdict = 'sound'"
    )
    return valid_pages.select(
        "object_key", "tag", "kind", "page_no", "item_count", "has_more"
    )


@rehearsal
def landed_pages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the default tags and read back the pages that were written."""
    store = create_scratch_store(spark)
    ingest(*load_posts(spark, snapshot), store, USER, "all")
    pages = read_raw(store, zone=subfolder(RAW_ZONE, USER)).pages
    return pages.select("tag", "kind", "page_no", "item_count", "has_more")


@rehearsal
def stored_listing(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the cleaned zone's files with their sizes, including empty and hidden files."""
    return (
        restore(load(spark, snapshot, "stored_objects"))
        .list(details=True)
        .select("object_key", "size_bytes")
    )


@rehearsal
def stored_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the full content of each JSON file in the cleaned zone."""
    return restore(load(spark, snapshot, "stored_objects")).read(where=is_json())


@rehearsal
def keyed_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean every available tag and return the output files exactly as written."""
    store = create_raw_store(spark, snapshot)
    clean(store, USER, tags=None)
    return store.read(CLEANED_ZONE)


def raw_questions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the question side of the question-answer join."""
    return pairs.project_questions(recorded_posts(spark, snapshot)).drop(
        "question_origin"
    )


def raw_answers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the answer side of the question-answer join."""
    return pairs.project_answers(recorded_posts(spark, snapshot)).drop("answer_origin")


def _posts(spark: SparkSession, snapshot: str) -> DataFrame:
    return RawInput.parse(load(spark, snapshot, "raw_files")).posts


def _pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    return pairs.pair_posts(_posts(spark, snapshot))


def all_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join question items to answer items on tag and question ID."""
    return _pairs(spark, snapshot).drop("question_origin", "answer_origin")


def keyed_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every pair in the four-field `keyed` schema."""
    return _pairs(spark, snapshot).select(inline(array(pairs.document("keyed"))))


def contract_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every pair in the six-field `contract` schema."""
    return _pairs(spark, snapshot).select(inline(array(pairs.document("contract"))))


def pair_numbers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each file of the numbered export to its question and answer IDs, which the files omit."""
    return number_pairs(_posts(spark, snapshot)).select(
        "tag", "pair_index", "question_id", "answer_id"
    )


def pair_names(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each file of the uniquely named export to its question and answer IDs."""
    named_pairs = name_pairs(_posts(spark, snapshot))
    return named_pairs.select(
        export_key(col("pair_name")).alias("object_key"),
        "tag",
        "question_id",
        "answer_id",
    )


def newest_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the pair with the latest answer for each tag and answered question."""
    return pairs.select_pair_per_question(recorded_posts(spark, snapshot))


def combined_tags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a corpus for each default tag, reading and parsing only that tag's pages, and union the results."""

    def build_tag_corpus(tag: str) -> DataFrame:
        pages = parse_pages(
            load_files(spark, snapshot, "raw_files", tag_folders(RAW_ZONE, tag))
        )
        return pairs.select_pair_per_question(explode_items(pages))

    return pairs.union_tags({tag: build_tag_corpus(tag) for tag in ALL_TAGS})


def document_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the destination object key for each answered question's document."""
    answered_questions = get_answered_questions(recorded_posts(spark, snapshot))
    return answered_questions.select(
        "tag", "question_id", document_key(USER).alias("object_key")
    )


def document_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Serialize each six-field `contract` document to JSON without writing any files."""
    json_text = encode_json(pairs.document("contract"), DOCUMENT_INDENT)
    return newest_pairs(spark, snapshot).select(
        "tag", "question_id", json_text.alias("content")
    )


def json_validity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check whether each stored file is strictly valid JSON, and count its members if it is an object."""
    content = col("content")
    return load(spark, snapshot, "stored_objects").select(
        "object_key",
        is_valid_json(content).alias("is_valid"),
        array_size(member_names(content)).alias("member_count"),
    )


def tagged_questions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fetched question records that have any of the default tags."""
    questions = fetches.filter_by_tags(load(spark, snapshot, "question_posts"), "all")
    return questions.select("question_id", "fetched_at", "title")


def answers_to_tagged_questions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fetched answer records for questions that have any of the default tags."""
    answers = load(spark, snapshot, "answer_posts").select(
        "question_id", "answer_id", "fetched_at", "body"
    )
    return fetches.filter_answers_by_questions(
        answers, tagged_questions(spark, snapshot)
    )


def _load_stored_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    return load(spark, snapshot, "stored_objects").select("object_key")


def first_listing_page(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the keys on the first listing page, which a preview uses as input."""
    return get_first_keys(_load_stored_keys(spark, snapshot))


def source_siblings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each stored source with its rewrite output key, whether or not the output exists."""
    return siblings.sources(_load_stored_keys(spark, snapshot))


def source_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the stored keys that are eligible as rewrite input."""
    return source_siblings(spark, snapshot).select("object_key")


def output_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the keys of existing rewrite outputs."""
    return siblings.select_outputs(_load_stored_keys(spark, snapshot))


@rehearsal
def pending_in_store(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the store to find the documents that still need a rewrite."""
    return find_pending(restore(load(spark, snapshot, "stored_objects")), ROOT_PREFIX)


def unfenced_replies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Strip the outer code fence from each recorded reply, preserving any inner fences."""
    replies = (
        load(spark, snapshot, "model_calls")
        .filter("error_kind IS NULL")
        .select("call_id", "reply")
        .distinct()
    )
    return replies.select(
        "call_id", strip_fences(col("reply"), keep_inner_fences=True).alias("payload")
    )


def usable_replies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the recorded replies whose payload is valid, non-empty JSON."""
    replies = call_log.parse_replies(load(spark, snapshot, "model_calls"))
    return replies.filter("verdict = 'usable'").select(
        "call_id", "object_key", "payload"
    )


def model_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the model on all sources, pending or not, without a store, and return outcomes, attempts and replies."""
    documents = siblings.sources(
        load(spark, snapshot, "stored_objects").drop("modified_at")
    )
    outcomes = rewrite_records(
        documents, RecordedModel(load(spark, snapshot, "model_calls")), REPLAY_OPTIONS
    )
    return outcomes.select("object_key", "outcome", "attempts", "result")

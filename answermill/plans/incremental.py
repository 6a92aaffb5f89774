"""Incremental cleaning: read only new pages and write only the documents that change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from answermill.layout import RAW_ZONE, Tags, subfolder, tag_folders
from answermill.operators.grouping import join_skewed
from answermill.operators.pairs import QUESTION_KEY, select_pair_per_question
from answermill.operators.prefixes import starts_with_any
from answermill.plans.clean import write_cleaned
from answermill.sources.pages import RawInput, list_pages, replace_lone_surrogates
from answermill.sources.store import ObjectStore
from answermill.sources.tables import Table
from answermill.workspace import stage

# A page re-ingested under the same key has a different size or modification time, so it is treated as a new page.
_PAGE_VERSION_COLUMNS = ["object_key", "size_bytes", "modified_at"]
_PROCESSED_PAGES_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp"
_KNOWN_POSTS_SCHEMA = (
    f"{_PROCESSED_PAGES_SCHEMA}, item_index int, tag string, kind string, "
    "question_id bigint, answer_id bigint, title string, link string, body string"
)
_TEXT_COLUMNS = ("title", "question_body", "answer_body")


def clean_changes(
    store: ObjectStore, user: str, state: str, tags: Tags = None
) -> DataFrame:
    """Update a user's documents to match the result of a full run, and return those that are "new" or "changed".

    The `state` directory stores each user's processed page list and parsed posts. A run updates only the entries
    for its own tags. The page list is committed last, so the next run recovers from a failure at any point;
    duplicate posts appended during recovery do not affect the documents.
    """
    state_dir = subfolder(f"{state}/", user)
    processed_pages = Table(store.spark, f"{state_dir}pages", _PROCESSED_PAGES_SCHEMA)
    known_posts = Table(store.spark, f"{state_dir}posts", _KNOWN_POSTS_SCHEMA)
    in_scope = starts_with_any(tag_folders(RAW_ZONE, tags))

    current_pages = list_pages(store, tags, details=True).selectExpr(
        "*", "true AS is_listed"
    )
    previous_pages = (
        processed_pages.read().filter(in_scope).selectExpr("*", "true AS was_handled")
    )
    pages = stage(
        current_pages.join(previous_pages, _PAGE_VERSION_COLUMNS, "full").fillna(False)
    )
    new_pages = pages.filter("NOT was_handled")
    raw = RawInput.parse(store.fetch(new_pages.select("object_key")))
    raw.quarantine(store)
    known_posts.append(raw.verbatim_posts.join(new_pages, "object_key"))

    changes = stage(_find_changed_documents(known_posts.read(), pages))
    write_cleaned(changes, store, user)
    processed_pages.replace(
        processed_pages.read()
        .filter(~in_scope)
        .unionByName(pages.filter("is_listed").select(*_PAGE_VERSION_COLUMNS))
    )
    return replace_lone_surrogates(changes)


def _find_changed_documents(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Diff the previous and current documents for the questions on added or removed pages."""
    changed_pages = pages.filter("is_listed <> was_handled")
    affected_keys = (
        posts.join(changed_pages, _PAGE_VERSION_COLUMNS, "left_semi")
        .select(*QUESTION_KEY)
        .distinct()
    )
    affected_posts = join_skewed(
        posts, affected_keys, QUESTION_KEY, ["object_key", "item_index"], "left_semi"
    )
    affected_posts = stage(affected_posts.join(pages, _PAGE_VERSION_COLUMNS))

    previous_pairs = select_pair_per_question(
        affected_posts.filter("was_handled")
    ).select(*QUESTION_KEY, struct(*_TEXT_COLUMNS).alias("earlier"))
    current_pairs = select_pair_per_question(affected_posts.filter("is_listed"))
    return (
        current_pairs.join(previous_pairs, list(QUESTION_KEY), "left")
        .filter(~struct(*_TEXT_COLUMNS).eqNullSafe(col("earlier")))
        .selectExpr(
            *QUESTION_KEY,
            "IF(earlier IS NULL, 'new', 'changed') AS effect",
            *_TEXT_COLUMNS,
        )
    )

"""Naming conventions shared by all jobs: tags, storage zones, file markers and document schemas."""

from collections.abc import Sequence

# The tags that "all" expands to, and the default when no tag is given.
ALL_TAGS = (
    "apache-spark",
    "python-polars",
    "sql",
    "pyspark",
    "dbt",
    "docker",
    "airflow",
)
DEFAULT_TAG = "python-polars"

# The two post types, also used as raw file names.
QUESTIONS = "questions"
ANSWERS = "answers"

# Top-level folders of a store.
RAW_ZONE = "input/"
CLEANED_ZONE = "cleaned/"
EXPORT_ZONE = "output/"
QUARANTINE_ZONE = "quarantine/"

# Suffixes that replace ".json" for stored rewrites, previewed rewrites and files excluded from previews.
REWRITE_MARKER = "_better_response.json"
PREVIEW_MARKER = "_improved.json"
INJECTED_MARKER = "_injected.json"

# Top-level keys a document must have to pass the acceptance check.
REQUIRED_KEYS = ("question_id", "question", "title", "link", "answer_id", "answer")

# The fields of each document schema, in output order.
DOCUMENT_SCHEMAS = {
    "keyed": ("question_id", "title", "question_body", "answer_body"),
    "anonymous": ("title", "question_body", "answer_body"),
    "contract": REQUIRED_KEYS,
}

# Indent widths, in spaces, for cleaned and rewritten files.
DOCUMENT_INDENT = 4
REWRITE_INDENT = 2

Tags = str | Sequence[str] | None


def resolve_tags(tags: str | Sequence[str]) -> list[str]:
    """Normalize one or more tags to a deduplicated list, expanding "all"."""
    names = [tags] if isinstance(tags, str) else tags
    return list(
        dict.fromkeys(
            tag for name in names for tag in (ALL_TAGS if name == "all" else [name])
        )
    )


def subfolder(parent: str, name: str) -> str:
    """Build the prefix for a user or tag folder under `parent`."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} cannot name a folder")
    return f"{parent}{name}/"


def tag_folders(zone: str, tags: Tags) -> list[str]:
    """Return the prefixes for the given tags within a zone. None selects the whole zone."""
    return (
        [zone] if tags is None else [subfolder(zone, tag) for tag in resolve_tags(tags)]
    )

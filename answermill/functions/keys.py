"""Column expressions for parsing and building object keys. Key comparisons are exact and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    endswith,
    get,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    to_json,
)

from answermill.layout import CLEANED_ZONE, EXPORT_ZONE, REWRITE_MARKER, subfolder

ColumnOrName = Column | str


def folder_at(key: ColumnOrName, position: int) -> Column:
    """Return the folder name at a 1-based position in the key, or null if the key has fewer folders."""
    return get(regexp_extract_all(key, lit("([^/]*+)/")), position - 1)


def user_of(key: ColumnOrName = "object_key") -> Column:
    """Extract `user_name` from a key of the form cleaned/USER/TAG/NAME."""
    return folder_at(key, 2).alias("user_name")


def tag_of(key: ColumnOrName = "object_key") -> Column:
    """Extract `tag` from a key of the form cleaned/USER/TAG/NAME."""
    return folder_at(key, 3).alias("tag")


def is_json(key: ColumnOrName = "object_key") -> Column:
    return endswith(key, lit(".json"))


def is_output(key: ColumnOrName = "object_key", marker: str = REWRITE_MARKER) -> Column:
    """Check whether the key contains the marker anywhere, which identifies a rewrite or a copy of one."""
    return contains(key, lit(marker))


def is_source(key: ColumnOrName = "object_key", marker: str = REWRITE_MARKER) -> Column:
    """Check whether the key identifies a source document: a JSON file that is not itself a rewrite."""
    return is_json(key) & ~is_output(key, marker)


def rewrite_key(
    key: ColumnOrName = "object_key", marker: str = REWRITE_MARKER
) -> Column:
    """Build the output key for a source document's rewrite.

    Every ".json" is replaced with the marker, including in folder names, to match the layout of existing
    stores. No two sources map to the same output key.
    """
    return replace(key, lit(".json"), lit(marker))


def document_key(
    user: str, tag: ColumnOrName = "tag", question_id: ColumnOrName = "question_id"
) -> Column:
    """Build the key for a question's cleaned document, using "unknown" if the question ID is null."""
    id_col = col(question_id) if isinstance(question_id, str) else question_id
    name = coalesce(id_col.cast("string"), lit("unknown"))
    return concat(
        lit(subfolder(CLEANED_ZONE, user)), tag, lit("/qa_pair_"), name, lit(".json")
    )


def export_key(name: Column, tag: ColumnOrName = "tag") -> Column:
    """Build the key for an exported pair with the given number or name."""
    return concat(
        lit(EXPORT_ZONE), tag, lit("_dataset/pair_"), name.cast("string"), lit(".json")
    )


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the columns, used instead of long text in shuffles and file names."""
    return sha2(to_json(struct(*columns)), 256)

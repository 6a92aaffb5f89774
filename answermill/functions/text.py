"""Tokenize posts for the models in `answermill.learning`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
)

# Captures words. HTML tags and entities also match, but leave the capture group empty.
_MARKUP_OR_WORD = r"</?[a-z][^<>]*+>|&#?\w++;|([\p{L}\p{N}_]++)"


def words(*texts: Column | str) -> Column:
    """Tokenize the full texts into lowercase words, skipping HTML markup. Null inputs produce no tokens."""
    return array_remove(
        regexp_extract_all(lower(concat_ws(" ", *texts)), lit(_MARKUP_OR_WORD)), ""
    )

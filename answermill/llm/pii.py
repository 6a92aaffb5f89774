"""Detect and redact PII, using regexes for unambiguous cases and a semi-Markov CRF for those that need context.

The model detects names, street addresses, dates of birth, contacts (obfuscated email addresses and national phone
numbers), accounts (card-like, bank and identity numbers), hosts (IPv6 and MAC addresses) and secrets.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from answermill.functions.arrow import in_python
from answermill.llm.corpus import hash_sample, text_or_empty
from answermill.llm.pii_examples import KINDS, generate_synthetic_lines
from answermill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from answermill.llm.semi_crf import SpanModel, fit_span_model
from answermill.workspace import prepare_workers

# Lines are labelled independently, so long texts can be chunked at line boundaries.
_LINE_CHUNK_RE = re.compile(r"(?s:.{1,50000}).*")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def fit_on_annotations(annotated_df: DataFrame, max_lines: int = 5000) -> SpanModel:
    """Fit a model on a hash-based sample of up to `max_lines` rows, each with a short `text` and its `spans`."""
    sample = hash_sample(annotated_df.select("text", "spans").dropna(), max_lines)
    examples = [
        (text, [Span(*span) for span in spans]) for text, spans in sample.collect()
    ]
    return fit_span_model(
        examples,
        sorted({span.kind for _, spans in examples for span in spans}) or KINDS,
    )


def fit_on_synthetic_data(
    docs: DataFrame, sample_documents: int = 200, lines: int = 5000, seed: int = 0
) -> SpanModel:
    """Fit a model on `lines` synthetic examples that mix fake PII with corpus words. No annotations are required.

    Collects at most `lines` words to the driver, from a hash-based sample of `sample_documents` documents.
    """
    sample = hash_sample(docs.select("text"), sample_documents, seed)
    words = sample.select(
        posexplode(regexp_extract_all("text", lit(r"\b[a-zà-öø-ÿ]{2,20}\b"), 0))
    )
    sampled_words = words.orderBy(xxhash64("pos", "col"), "col").limit(lines).collect()
    return fit_span_model(
        generate_synthetic_lines([row.col for row in sampled_words], lines, seed), KINDS
    )


def find_pii_spans(text: str, model: SpanModel) -> list[Span]:
    """Return all pattern matches, plus the predicted entities that are not contained in a match.

    Spans are sorted by start offset, with pattern matches first on ties.
    """
    return find_pii_spans_batch([text], model)[0]


def find_pii_spans_batch(texts: Sequence[str], model: SpanModel) -> list[list[Span]]:
    """Batch version of `find_pii_spans`. Lines are scored together, which is much faster for short texts."""
    offsets = [0, *accumulate(len(text) + 1 for text in texts)]
    entities = [[] for _ in texts]
    for chunk in _LINE_CHUNK_RE.finditer("\n".join(texts)):
        for kind, start, end in model.best_spans(chunk[0]):
            text_index = bisect_right(offsets, chunk.start() + start) - 1
            offset = chunk.start() - offsets[text_index]
            entities[text_index].append(Span(kind, offset + start, offset + end))
    return [
        _merge_spans(find_pattern_spans(text), text_entities)
        for text, text_entities in zip(texts, entities)
    ]


def _merge_spans(matches: list[Span], entities: list[Span]) -> list[Span]:
    starts = [span.start for span in matches]
    max_ends = [0, *accumulate((span.end for span in matches), max)]
    uncovered_entities = [
        span
        for span in entities
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(matches + uncovered_entities, key=lambda span: span.start)


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `spans` column of detected PII, each span with a `kind` and `start` and `end` offsets in code points.

    Null or empty text has no spans. Rows are labelled independently, regardless of IDs or duplicates, without a
    shuffle. The model has a fixed size and is broadcast; by default it is trained with `fit_on_synthetic_data`.
    Predicted entities never cross a line boundary.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or fit_on_synthetic_data(docs)
    )

    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [(value.as_py() or b"").decode(errors="replace") for value in batch]
            yield pa.array(
                find_pii_spans_batch(texts, broadcast_model.value), _SPANS_TYPE
            )

    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        "spans",
        arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(
            col("text").cast("binary")
        ),
    )


def filter_pattern_spans(spans: Column | str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*PATTERN_KINDS))


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with a `[KIND]` placeholder. Overlapping spans merge into the first.

    Invalid UTF-8 bytes are replaced with U+FFFD, as they are during detection.
    """
    return annotated_df.withColumn(
        "text",
        in_python(
            _mask_spans, pa.string(), text_or_empty().cast("binary"), col("spans")
        ),
    )


def _mask_spans(data: bytes, spans: list[dict] | None) -> str:
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

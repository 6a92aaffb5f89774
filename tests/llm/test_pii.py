"""All names, numbers, addresses and secrets in this module are synthetic test data."""

import hashlib
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answermill.llm import pii, pii_segments, queries
from answermill.llm.pii_examples import generate_synthetic_lines
from answermill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from answermill.llm.pii_segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    WORD_CLASSES,
    Segments,
    candidate_segments,
)
from answermill.llm.semi_crf import SpanModel, marginals
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    numbered,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows


def reference_spans(text):
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            lambda m: True,
        ),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    matches = [
        (m.start(), n, m.end())
        for n, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [
        Span(PATTERN_KINDS[kind], start, end) for start, kind, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_on_synthetic_data(numbered(spark, map(prose, range(50))))


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "é",
    "٣",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_stay_fast_on_long_character_runs():
    assert find_pattern_spans(
        "a" * 500_000 + " @a.b " + "1" * 500_000 + " " + "0" * 9000 + ".1.1.1"
    ) == [Span("ip", 1_000_007, 1_009_013)]


def test_query_reports_all_pattern_matches_and_no_spans_for_clean_documents(
    spark, corpus
):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(corpus, "documents")
    }
    rows = queries.personal_data(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span.kind == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search(r"\d\d|@", text) or not row.spans


def test_held_out_accuracy(model):
    lines = list(
        generate_synthetic_lines(
            prose(777, 500).lower().replace(".", "").split(), 1000, seed=1
        )
    )
    expected = {(i, span) for i, (_, spans) in enumerate(lines) for span in spans}
    predicted = {
        (i, span)
        for i, (line, _) in enumerate(lines)
        for span in model.best_spans(line)
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("Please write to Dr. Quill Fenwick about it", [("name", "Quill Fenwick")]),
        ("Please write to Dr. Łukasz Żak about it", [("name", "Łukasz Żak")]),
        ("Please write to Dr. Иван Петров about it", [("name", "Иван Петров")]),
        ("Please write to Dr. Νίκος Παππάς about it", [("name", "Νίκος Παππάς")]),
        ("Please write to Dr. O'Brien about it", [("name", "O'Brien")]),
        ("Name: JOHN SMITH", [("name", "JOHN SMITH")]),
        ("Mme. Dupont", [("name", "Dupont")]),
        ("bob AT example DOT org", [("contact", "bob AT example DOT org")]),
        ("password=correcthorsebattery", [("secret", "correcthorsebattery")]),
        ("it went to 12 Larkspur Road last year", [("address", "12 Larkspur Road")]),
        (
            "reach me: nobody [at] example [dot] org, thanks",
            [("contact", "nobody [at] example [dot] org")],
        ),
        (
            "born 1984-03-07, ssn 000-12-3456",
            [("birthdate", "1984-03-07"), ("account", "000-12-3456")],
        ),
        ("paid by 4111.1111.1111.1111 today", [("account", "4111.1111.1111.1111")]),
        ("mistyped card 4111111111111112 again", [("account", "4111111111111112")]),
        ("parcel 4111111111111112 arrived", []),
        ("released 1984-03-07 as version 2.10.1 for $1,299.00", []),
        ("Licensed under the Apache License, Version 2.0.", []),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, line, expected):
    text = f"é😀\n{line}"
    assert [
        (kind, text[start:end]) for kind, start, end in pii.find_pii_spans(text, model)
    ] == expected


def collect_candidate_segments(text, *pruning_args):
    return Segments(*map(np.concatenate, zip(*candidate_segments(text, *pruning_args))))


def test_every_segment_of_every_line_is_a_candidate():
    text = "plain words only\n\n'quoted', 中文 _\0!\r\n" + "on and " * 3000
    expected = []
    for line in re.finditer(".+", text):
        tokens = list(re.compile(r"[^\W_]+|\S").finditer(text, *line.span()))
        expected += [
            (a.start(), b.end())
            for i, a in enumerate(tokens)
            for b in tokens[i : i + MAX_TOKENS]
        ]
    segments = collect_candidate_segments(text)
    assert list(zip(segments.start.tolist(), segments.end.tolist())) == expected


def test_tokenizer_matches_reference_across_unicode_scripts():
    words = " ".join(WORD_CLASSES.values())
    mixed_scripts = (
        f"{c} {c}b b{c}"
        for c in map(chr, [*range(0x3000), *range(0x3000, 0x110000, 97)])
    )
    text = " ".join(
        [
            words,
            words.title(),
            words.upper(),
            *mixed_scripts,
            *("b" * n for n in range(50)),
        ]
    )
    start, end, token_ids, features = pii_segments._tokenize(text)
    tokens = list(re.finditer(r"[^\W_]+|\S|\n", text))
    assert list(zip(start.tolist(), end.tolist())) == [token.span() for token in tokens]
    assert np.array_equal(
        features.T[token_ids],
        [pii_segments._describe_token(token[0]) for token in tokens],
    )


@pytest.mark.parametrize("floor", [-8, 0, 4])
def test_pruning_retains_all_segments_above_score_threshold(model, floor):
    text = " ".join(
        f"{line} {prose(n, n % 70)}"
        for n, (line, _) in enumerate(generate_synthetic_lines([], 300, seed=3))
    )
    unpruned = collect_candidate_segments(text)
    pruned = collect_candidate_segments(text, model.weights.max(axis=1), floor)
    unpruned_mask, pruned_mask = (
        model.scores(segments).max(axis=1) > floor for segments in (unpruned, pruned)
    )
    assert unpruned_mask.any() and len(pruned_mask) < len(unpruned_mask)
    assert all(
        np.array_equal(expected[unpruned_mask], actual[pruned_mask])
        for expected, actual in zip(unpruned, pruned)
    )


def test_batch_detection_matches_per_text_detection(model):
    texts = [
        "",
        "write to Dr.",
        "Fenwick",
        "Mme. Dupont",
        "\n",
        f"{prose(1, 12_000)} Dr. Żak",
        "",
        "Dr. Żak",
    ]
    assert pii.find_pii_spans_batch(texts, model) == [
        pii.find_pii_spans(text, model) for text in texts
    ]


def test_lines_are_labelled_independently(model):
    lines, expected, offset = (
        [line for line, _ in generate_synthetic_lines([], 2000, seed=2)],
        [],
        0,
    )
    for line in lines:
        expected += [
            Span(kind, offset + start, offset + end)
            for kind, start, end in pii.find_pii_spans(line, model)
        ]
        offset += len(line) + 1
    assert pii.find_pii_spans("\n".join(lines), model) == expected


def test_detects_pii_at_end_of_long_line(model):
    text = "word 12 " * 5000 + "or 555-010-0199"
    assert pii.find_pii_spans(text, model) == [
        Span("contact", len(text) - 12, len(text))
    ]


@pytest.mark.parametrize("seed", range(10))
def test_decoding_finds_highest_scoring_labelling(seed):
    rng = np.random.RandomState(seed)
    line = "a 1 b 22 - 3 c d 4"
    model = SpanModel(
        ("x", "y"),
        rng.normal(-0.1, 0.4, (1 << FEATURE_BITS, 2)),
        rng.normal(0, 2, (2, 2)),
    )
    (segments,) = candidate_segments(line)
    scores = model.weights[segments.features].sum(axis=1)

    @cache
    def enumerate_labellings(position, prev_kind):
        if position == len(line.split()):
            return [(0.0, [])]
        labellings = list(enumerate_labellings(position + 1, None))
        for i in np.flatnonzero(segments.first == position):
            for kind, name in enumerate(model.kinds):
                span_score = scores[i, kind] + (
                    0 if prev_kind is None else model.transitions[prev_kind, kind]
                )
                span = Span(name, segments.start[i], segments.end[i])
                labellings += [
                    (span_score + score, [span, *rest])
                    for score, rest in enumerate_labellings(
                        position + segments.length[i], kind
                    )
                ]
        return labellings

    assert model.best_spans(line) == max(enumerate_labellings(0, None))[1]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.RandomState(0)
    lattice = rng.normal(size=(4, 3, 1, 2))
    transitions = rng.normal(size=(2, 2))
    segment_mass = np.zeros_like(lattice)
    transition_mass = np.zeros_like(transitions)
    total_mass = 0
    paths = [(0, 1, [], [])]
    for position, label, segments, steps in paths:
        if position == 4:
            total_mass += (
                mass := np.exp(
                    sum(lattice[s] for s in segments)
                    + sum(transitions[s] for s in steps)
                )
            )
            np.add.at(segment_mass, tuple(zip(*segments)), mass)
            np.add.at(transition_mass, tuple(zip(*steps)), mass)
        for length_idx in range(min(3, 4 - position)):
            paths += [
                (
                    position + length_idx + 1,
                    y,
                    [*segments, (position, length_idx, 0, y)],
                    [*steps, (label, y)],
                )
                for y in (0, 1)
            ]
    segment_marginals, transition_marginals = marginals(lattice, transitions)
    assert segment_marginals == pytest.approx(segment_mass / total_mass)
    assert transition_marginals == pytest.approx(transition_mass / total_mass)


def test_model_learns_custom_entity_types(spark):
    rows = [
        (f"ticket T-{n} is open", [("ticket", 7, 13)]) for n in range(1000, 1040)
    ] + [(None, None)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    assert pii.fit_on_annotations(make_df(spark, rows, schema)).best_spans(
        "see T-7777 now"
    ) == [Span("ticket", 4, 10)]


def test_redaction(spark, model):
    rows = [
        (None, "é a@b.example or 555-010-0199.", None),
        *[(1, None, "a")] * 2,
        (2, "+1 4111111111114", "a"),
    ]
    redacted = pii.redact(
        pii.detect_pii(with_clashing_columns(make_df(spark, rows)), model)
    )
    expected = [(None, "é [EMAIL] or [CONTACT]."), (1, ""), (1, ""), (2, "[PHONE]")]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
    assert_clashing_columns_survive(redacted)

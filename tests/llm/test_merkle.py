import hashlib
from random import Random

import pytest

from answermill.llm.merkle import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    numbered,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def digest(*parts):
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def plain_root(text):
    lines, sections = (text or "").split("\n"), [[]]
    for line, next_line in zip(lines, [*lines[1:], "#"]):
        sections[-1].append(digest("paragraph", line))
        if not line or sections[-1][-1] < "4" or next_line.startswith("#"):
            sections.append([])
    return digest("root", *(digest("section", *leaves) for leaves in sections[:-1]))


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a b",
        "a\n" * 50_000,
        *(prose(seed, 300) for seed in range(20)),
    ]
    fingerprints = fingerprint(numbered(spark, texts))
    assert_same_rows(
        fingerprints.select("doc_id", "fingerprint"), enumerate(map(plain_root, texts))
    )
    assert len(set(map(plain_root, texts))) == len({text or "" for text in texts})


def test_similarity_is_fraction_of_shared_paragraphs(spark):
    cases = [
        (None, "", 1.0),
        ("abc", "abc", 1.0),
        ("abc", "abd", 0.0),
        ("abc\nd", "abc\ne", 0.5),
        ("", "a", 0.0),
    ]
    pairs = make_df(spark, cases, "one string, other string, expected double")
    for actual, expected in pairs.select(
        tree_similarity(build_merkle_tree("one"), build_merkle_tree("other")),
        "expected",
    ).collect():
        assert actual == pytest.approx(expected)


def test_locates_single_changed_paragraph(spark):
    lines = prose(1, 2400).split("\n")
    start = len("\n".join(lines[:120])) + 1
    old_text = "\n".join(lines)
    new_text = "\n".join([*lines[:120], "Changed é.", *lines[121:]])
    before = make_df(
        spark,
        [(1, old_text), (1, old_text), (2, old_text), (3, old_text), (None, old_text)],
    )
    after = make_df(
        spark, [(1, new_text), (2, old_text), (4, new_text), (None, new_text)]
    )
    edits = locate_edits(fingerprint(before), fingerprint(after))
    assert_same_rows(
        edits, [(1, start, start + len(lines[120]) + 1, start, start + 11)]
    )


@pytest.mark.parametrize("changed", [[2000], [7, 2000, 3990]])
def test_locates_edits_among_repeated_paragraphs(spark, changed):
    originals = [list(pattern * 4000)[:4000] for pattern in ("a", "b", "ab", "abcdefg")]
    edited = [
        ["?" if i in changed else line for i, line in enumerate(lines)]
        for lines in originals
    ]
    edits = locate_edits(
        *(
            fingerprint(numbered(spark, map("\n".join, version)))
            for version in (originals, edited)
        )
    )
    assert_same_rows(
        edits,
        [
            (doc_id, *(2 * i, 2 * i + 2) * 2)
            for doc_id in range(len(originals))
            for i in changed
        ],
    )


def test_locates_thousands_of_edits_in_one_document(spark):
    old_lines = [f"{i:05}" for i in range(20_000)]
    new_lines = [line if i % 2 else "?????" for i, line in enumerate(old_lines)]
    edits = locate_edits(
        *(
            fingerprint(numbered(spark, ["\n".join(version)]))
            for version in (old_lines, new_lines)
        )
    )
    assert_same_rows(
        edits,
        [(0, *(offset, offset + 6) * 2) for offset in range(0, 6 * len(old_lines), 12)],
    )


def test_applying_edits_reconstructs_new_text(spark):
    rng = Random(0)
    old_texts = [prose(seed, 40 * seed) for seed in range(30)]

    def mutate_line(line):
        return rng.choice([line] * 12 + ["", f"{line}\n{line}", "# New"])

    new_texts = [
        "\n".join(map(mutate_line, text.split("\n")[1:])) for text in old_texts
    ]
    patched = [f"{text}\n" for text in old_texts]
    edits = locate_edits(
        fingerprint(numbered(spark, old_texts)), fingerprint(numbered(spark, new_texts))
    ).collect()
    for doc_id, old_start, old_end, new_start, new_end in sorted(edits, reverse=True):
        replacement = f"{new_texts[doc_id]}\n"[new_start:new_end]
        patched[doc_id] = (
            patched[doc_id][:old_start] + replacement + patched[doc_id][old_end:]
        )
    assert patched == [f"{text}\n" for text in new_texts]


def test_builds_trees_without_python_udfs_or_shuffle(spark):
    fingerprints = fingerprint(
        with_clashing_columns(
            spark.range(3).selectExpr("NULL AS doc_id", "'a' AS text", "1 AS tree")
        )
    )
    assert_clashing_columns_survive(fingerprints)
    assert "Python" not in get_executed_plan(
        fingerprints
    ) and "Exchange" not in get_executed_plan(fingerprints)


def test_empty_input_produces_no_edits(spark):
    empty_df = fingerprint(numbered(spark, []))
    assert empty_df.isEmpty() and locate_edits(empty_df, empty_df).isEmpty()

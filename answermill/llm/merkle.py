"""Document fingerprinting with a Merkle tree over paragraphs and sections.

Each line is a paragraph. Sections use content-defined chunking: a section ends at a blank line, before a Markdown
heading, or after a paragraph whose hash starts with 0-3 (one in four). Boundaries do not depend on position, so an
edit affects only its own branch. Each level has its own hash prefix, so roots match if and only if the texts do.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import eq, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline_outer,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from answermill.functions.arrow import in_python
from answermill.llm.corpus import let, text_or_empty

_HASH_DIGITS = 64
_EDITS_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.int64())
            for name in ("old_start", "old_end", "new_start", "new_end")
        ]
    )
)


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree in the JVM: a `root` hash and `sections`, each with a `hash` and `paragraphs`.

    Each paragraph has a `hash` and a `length` in code points. Null or empty text yields one empty paragraph.
    """
    lines = split(text_or_empty(text), "\n")
    sections = let(
        lines,
        lambda lines: let(
            transform(lines, _build_leaf), lambda leaves: _build_sections(lines, leaves)
        ),
    )
    return let(
        sections,
        lambda nodes: struct(
            _hash_children("root", nodes).alias("root"), nodes.alias("sections")
        ),
    )


def _build_leaf(line: Column) -> Column:
    return struct(
        sha2(concat(lit("paragraph "), line), 256).alias("hash"),
        F.length(line).alias("length"),
    )


def _hash_children(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children["hash"]), 256)


def _build_sections(lines: Column, leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = leaves[position - 1]
        next_line = get(lines, position)
        return (
            next_line.isNull()
            | (leaf["length"] == 0)
            | (leaf["hash"] < "4")
            | next_line.startswith("#")
        )

    def build_section(ends: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        paragraphs = F.slice(leaves, start + 1, ends[index] - start)
        return struct(
            _hash_children("section", paragraphs).alias("hash"),
            paragraphs.alias("paragraphs"),
        )

    ends = F.filter(sequence(lit(1), size(leaves)), is_section_end)
    return let(
        ends, lambda ends: transform(ends, lambda _, index: build_section(ends, index))
    )


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' distinct paragraphs. Equal roots score 1."""

    def encode_leaves(tree: Column) -> Column:
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return transform(
            paragraphs,
            lambda leaf: concat(leaf["hash"], (leaf["length"] + 1).cast("string")),
        )

    def sum_lengths(encoded_leaves: Column) -> Column:
        lengths = transform(
            encoded_leaves,
            lambda leaf: substr(leaf, lit(_HASH_DIGITS + 1)).cast("long"),
        )
        return aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        )

    def weighted_jaccard(left: Column, right: Column) -> Column:
        return sum_lengths(array_intersect(left, right)) / sum_lengths(
            array_union(left, right)
        )

    similarity = let(
        encode_leaves(left_tree),
        lambda left: let(
            encode_leaves(right_tree), lambda right: weighted_jaccard(left, right)
        ),
    )
    return when(left_tree["root"] == right_tree["root"], 1.0).otherwise(similarity)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each row's Merkle `tree` and its root hash as `fingerprint`, regardless of IDs or duplicates. No shuffle."""
    return docs.withColumn("tree", build_merkle_tree("text")).withColumn(
        "fingerprint", col("tree")["root"]
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fingerprinted versions of a corpus. Only the trees are required, not the text.

    Returns one row per run of changed paragraphs: `doc_id`, `old_start`, `old_end`, `new_start`, `new_end`.
    Offsets are in code points, end-exclusive, and count a newline after every paragraph, including the last.

    IDs that are null or present in only one version are skipped. Each version is deduplicated by `doc_id`, keeping
    the smallest root hash. Insertions and deletions separated only by repeated paragraphs may be reported as one run.
    """

    def deduplicate_trees(docs: DataFrame, alias: str) -> DataFrame:
        valid_df = docs.select("doc_id", "tree").filter("doc_id IS NOT NULL")
        return valid_df.groupBy("doc_id").agg(min_by("tree", "tree.root").alias(alias))

    changed_df = (
        deduplicate_trees(old, "old")
        .join(deduplicate_trees(new, "new"), "doc_id")
        .filter("old.root <> new.root")
    )
    edits = in_python(
        _diff_trees, _EDITS_TYPE, col("old.sections"), col("new.sections")
    )
    return changed_df.select("doc_id", edits.alias("edits")).select(
        "doc_id", inline_outer("edits")
    )


def _diff_trees(old: list[dict], new: list[dict]) -> list[tuple[int, int, int, int]]:
    """Align sections by hash, then diff paragraphs only within the unmatched sections."""
    old_starts, new_starts = (
        [0, *accumulate(_leaf_offsets(s["paragraphs"], 0)[-1] for s in side)]
        for side in (old, new)
    )
    spans = []
    for old_range, new_range in _find_unmatched_ranges(old, new):
        old_leaves = [
            leaf for section in old[old_range] for leaf in section["paragraphs"]
        ]
        new_leaves = [
            leaf for section in new[new_range] for leaf in section["paragraphs"]
        ]
        old_offsets, new_offsets = _leaf_offsets(
            old_leaves, old_starts[old_range.start]
        ), _leaf_offsets(new_leaves, new_starts[new_range.start])
        spans += [
            (
                old_offsets[a.start],
                old_offsets[a.stop],
                new_offsets[b.start],
                new_offsets[b.stop],
            )
            for a, b in _diff_paragraphs(old_leaves, new_leaves)
        ]
    return spans


def _leaf_offsets(leaves: list[dict], start: int) -> list[int]:
    return list(accumulate((leaf["length"] + 1 for leaf in leaves), initial=start))


def _diff_paragraphs(old: list[dict], new: list[dict]) -> Iterator[tuple[slice, slice]]:
    """Yield the ranges of changed paragraphs. Unmatched ranges of equal length are compared element-wise."""
    for old_range, new_range in _find_unmatched_ranges(old, new):
        if old_range.stop - old_range.start != new_range.stop - new_range.start:
            yield old_range, new_range
            continue
        end = 0
        for is_equal, run in groupby(map(eq, old[old_range], new[new_range])):
            start, end = end, end + len(list(run))
            if not is_equal:
                yield slice(old_range.start + start, old_range.start + end), slice(
                    new_range.start + start, new_range.start + end
                )


def _find_unmatched_ranges(
    old_nodes: list[dict], new_nodes: list[dict]
) -> Iterator[tuple[slice, slice]]:
    """Yield the old and new ranges between consecutive anchors, trimming their common prefix and suffix."""
    old, new = ([node["hash"] for node in side] for side in (old_nodes, new_nodes))
    for (a, b), (a_end, b_end) in pairwise(
        [(-1, -1), *_find_anchors(old, new), (len(old), len(new))]
    ):
        a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a] == new[b]:
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
        if a < a_end or b < b_end:
            yield slice(a, a_end), slice(b, b_end)


def _find_anchors(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Return index pairs for the longest common subsequence of hashes that occur exactly once on each side.

    Uses patience sorting, which takes O(n log n) time.
    """
    old_counts = Counter(old)
    new_counts = Counter(new)
    new_indices = {value: i for i, value in enumerate(new)}
    sentinel = (-1, -1)
    pile_tops, predecessors = [sentinel], {}
    for pair in (
        (i, new_indices[value])
        for i, value in enumerate(old)
        if old_counts[value] == new_counts[value] == 1
    ):
        pile = bisect(pile_tops, pair[1], key=itemgetter(1))
        predecessors[pair] = pile_tops[pile - 1]
        pile_tops[pile : pile + 1] = [pair]
    anchors, pair = [], pile_tops[-1]
    while pair != sentinel:
        anchors.append(pair)
        pair = predecessors[pair]
    return anchors[::-1]

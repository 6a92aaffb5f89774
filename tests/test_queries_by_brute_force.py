"""Compare queries that have no SQL equivalent with Python reference implementations over the same tables."""

import json
import re
from collections import Counter, defaultdict

import pytest

from answermill.layout import ALL_TAGS
from answermill.queries import cleaning, ingestion, listings, rewriting, steps, streams
from answermill.queries.ingestion_sql import EXACT_TAG_VOLUMES
from answermill.queries.listings_sql import EXACT_LISTING_COUNTS
from answermill.queries.steps_sql import ALL_PAIRS, KEYED_FILES
from tests.support import assert_same_rows, to_multiset, run_sql, read_table_rows

REWRITE_SUFFIX = "_better_response.json"
INVALID = object()


def try_parse_json(text, **kwargs):
    try:
        return json.loads(text, parse_constant=int, **kwargs)
    except (TypeError, ValueError):
        return INVALID


def folder(key, position):
    return dict(enumerate(key.split("/")[:-1], 1)).get(position)


def get_rewrite_key(key):
    return key.replace(".json", REWRITE_SUFFIX)


def without_any_fence(reply):
    return re.sub("```", "", re.sub("```json", "", reply)).strip()


def without_outer_fence(reply):
    return re.sub(r"```\Z", "", re.sub(r"\A```(json)?", "", reply.strip())).strip()


class InMemorySnapshot:
    """In-memory copy of a snapshot's stored objects and model call log."""

    def __init__(self, snapshot):
        self.files = {
            row["object_key"]: row["content"]
            for row in read_table_rows(snapshot, "stored_objects")
        }
        self.sources = [
            key
            for key in self.files
            if key.endswith(".json") and REWRITE_SUFFIX not in key
        ]
        self.pending = [
            key for key in self.sources if get_rewrite_key(key) not in self.files
        ]
        self.calls = defaultdict(list)
        for _, call in sorted(
            {
                row["call_id"]: row for row in read_table_rows(snapshot, "model_calls")
            }.items()
        ):
            self.calls[call["object_key"]].append(call)

    def outcome(self, key, earlier_calls=0, max_attempts=6, payload=without_any_fence):
        """Return a document's expected outcome, attempt count and reply formatted for storage."""
        if try_parse_json(self.files[key]) is INVALID:
            return "unreadable", 0, None
        remaining_calls = [
            *self.calls[key][earlier_calls:],
            {"error_kind": "no row left"},
        ]
        for attempt, call in enumerate(remaining_calls[:max_attempts], 1):
            if call["error_kind"] in ("rate_limit", "api_error"):
                continue
            if call["error_kind"] is not None:
                return "call_error", attempt, None
            value = try_parse_json(call["reply"] and payload(call["reply"]))
            if value is INVALID:
                return "invalid_reply", attempt, None
            return (
                "written" if value else "skipped",
                attempt,
                json.dumps(value, indent=2),
            )
        return "retries_exhausted", max_attempts, None

    def status(self, key, **kwargs):
        """Return a document's expected status, attempt count and stored text."""
        outcome, attempts, text = self.outcome(key, **kwargs)
        return (
            outcome if text else "failed",
            attempts,
            text if outcome == "written" else None,
        )


@pytest.fixture
def recording(snapshot):
    return InMemorySnapshot(snapshot)


def test_pending_documents_are_rewritten(spark, snapshot, recording):
    expected = [
        (key, get_rewrite_key(key), *recording.status(key)) for key in recording.pending
    ]
    assert {row[2] for row in expected} == {"written", "skipped", "failed"}
    assert_same_rows(rewriting.rewrite_pending_documents(spark, snapshot), expected)


def test_streamed_documents_are_rewritten(spark, snapshot, recording):
    expected = [(key, *recording.status(key)) for key in recording.pending]
    assert_same_rows(streams.stream_rewrite_documents(spark, snapshot), expected)


def test_model_outcomes_without_a_store(spark, snapshot, recording):
    assert_same_rows(
        steps.model_outcomes(spark, snapshot),
        [(key, *recording.outcome(key)) for key in recording.sources],
    )


def test_validated_rewrite_rejects_replies_missing_source_fields(
    spark, snapshot, recording
):
    expected = []
    for key in recording.pending:
        status, _, text = recording.status(key, payload=without_outer_fence)
        source = try_parse_json(recording.files[key])
        reply = try_parse_json(text)
        source_fields = set(source) if isinstance(source, dict) else set()
        is_rejected = status == "written" and not (
            isinstance(reply, dict) and source_fields <= set(reply)
        )
        expected.append((key, "rejected", None) if is_rejected else (key, status, text))
    assert {row[1] for row in expected} == {"written", "skipped", "failed", "rejected"}
    assert_same_rows(rewriting.rewrite_validated_documents(spark, snapshot), expected)


def test_resumed_rewrite_matches_uninterrupted_run(spark, snapshot, recording):
    existing_rewrites = [
        (key, False, text)
        for key, text in recording.files.items()
        if REWRITE_SUFFIX in key
    ]
    new_rewrites = [
        (get_rewrite_key(key), True, text)
        for key in recording.pending
        if (text := recording.status(key)[2])
    ]
    assert_same_rows(
        rewriting.rewrite_resume_after_stop(spark, snapshot),
        existing_rewrites + new_rewrites,
    )


def test_rewrite_stops_after_first_run_without_progress(spark, snapshot, recording):
    history = dict.fromkeys(recording.pending, (None, 0, 0))
    pending_keys = None
    while pending_keys != (
        pending_keys := [
            key for key, (status, _, _) in history.items() if status != "written"
        ]
    ):
        for key in pending_keys:
            _, run_count, call_count = history[key]
            status, attempts, _ = recording.status(key, earlier_calls=call_count)
            history[key] = status, run_count + 1, call_count + attempts
    assert max(run_count for _, run_count, _ in history.values()) > 2
    assert_same_rows(
        rewriting.rewrite_until_settled(spark, snapshot),
        [(key, *row) for key, row in history.items()],
    )


def test_preview_makes_one_attempt_per_document_on_first_page(
    spark, snapshot, recording
):
    expected = []
    for key in sorted(recording.files, key=str.encode)[:1000]:
        if key.endswith(".json") and "_injected.json" not in key:
            outcome, _, text = recording.outcome(key, max_attempts=1)
            status = "ok" if text else outcome if outcome == "unreadable" else "failed"
            expected.append((key, key.replace(".json", "_improved.json"), status, text))
    assert_same_rows(rewriting.preview_rewrites(spark, snapshot), expected)


def test_full_preview_is_saved(spark, snapshot, recording):
    expected = []
    for key, original in recording.files.items():
        if key.endswith(".json") and "_injected.json" not in key:
            outcome, _, text = recording.outcome(key, max_attempts=1)
            outcome = (
                "ok" if text else outcome.replace("retries_exhausted", "call_error")
            )
            expected.append(
                (key, key.replace(".json", "_improved.json"), outcome, original, text)
            )
    assert_same_rows(rewriting.save_whole_preview(spark, snapshot), expected)


def test_failure_log_includes_every_document_still_pending(spark, snapshot, recording):
    expected = []
    for key in recording.pending:
        cause, attempts, _ = recording.outcome(key)
        last_call = [{}, *recording.calls[key], {}][attempts]
        reply = last_call["reply"] if cause in ("invalid_reply", "skipped") else None
        expected += [
            (key, cause, attempts, last_call.get("error_kind"), reply, True)
        ] * (cause != "written")
    failures_df = rewriting.log_rewrite_failures(spark, snapshot)
    assert_same_rows(
        failures_df.selectExpr("* EXCEPT (message)", "message <> ''"), expected
    )


def test_corrupt_and_stale_rewrites_are_regenerated(spark, snapshot, recording):
    modified_times = {
        row["object_key"]: row["modified_at"]
        for row in read_table_rows(snapshot, "stored_objects")
    }
    expected = []
    for key in set(recording.sources) - set(recording.pending):
        existing_text = recording.files[get_rewrite_key(key)]
        if reason := (
            "damaged"
            if try_parse_json(existing_text) is INVALID
            else modified_times[key] > modified_times[get_rewrite_key(key)] and "stale"
        ):
            status, attempts, text = recording.status(key)
            expected.append(
                (
                    key,
                    get_rewrite_key(key),
                    reason,
                    status,
                    attempts,
                    text or existing_text,
                )
            )
    assert {row[2] for row in expected} == {"damaged", "stale"}
    assert_same_rows(rewriting.rewrite_stale_documents(spark, snapshot), expected)


def test_inventory_tracks_cleaned_and_rewritten_files(spark, snapshot, recording):
    cleaned = dict(to_multiset(run_sql(snapshot, KEYED_FILES)).keys())
    cleaned = {key: text for key, text in cleaned.items() if folder(key, 3) in ALL_TAGS}
    files = recording.files = recording.files | cleaned

    def is_pending(key):
        return (
            key.endswith(".json")
            and REWRITE_SUFFIX not in key
            and get_rewrite_key(key) not in files
        )

    rewritten = {
        get_rewrite_key(key): text
        for key in files
        if is_pending(key) and (text := recording.status(key)[2])
    }
    files |= rewritten
    writers = dict.fromkeys(cleaned, "clean") | dict.fromkeys(rewritten, "rewrite")
    expected = [
        (key, len(text.encode()), writers.get(key, "earlier"), is_pending(key))
        for key, text in files.items()
    ]
    assert_same_rows(rewriting.maintain_store_inventory(spark, snapshot), expected)


def test_chat_requests_contain_prompt_and_full_record(spark, snapshot, recording):
    expected = []
    for key in recording.pending:
        if (value := try_parse_json(recording.files[key])) is not INVALID:
            expected += [
                (key, 0, "system", "Rewrite the answer. Return only JSON."),
                (key, 1, "user", json.dumps(value)),
            ]
    assert_same_rows(rewriting.build_chat_requests(spark, snapshot), expected)


def test_export_assigns_unique_object_key_to_every_pair(spark, snapshot):
    files = cleaning.export_unique_pairs(spark, snapshot).toArrow()
    pairs = run_sql(snapshot, ALL_PAIRS)
    assert_same_rows(
        files.drop_columns("object_key"),
        pairs.select(["tag", "title", "question_body", "answer_body"]),
    )
    keys = files["object_key"].to_pylist()
    assert len(set(keys)) == len(keys)
    for key, tag in zip(keys, files["tag"].to_pylist()):
        assert re.fullmatch(
            rf"output/{re.escape(tag)}_dataset/pair_[0-9a-f-]+\.json", key
        )

    keyed_pairs = steps.pair_names(spark, snapshot).toArrow()
    assert sorted(keyed_pairs["object_key"].to_pylist()) == sorted(keys)
    assert_same_rows(
        keyed_pairs.drop_columns("object_key"),
        pairs.select(["tag", "question_id", "answer_id"]),
    )


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (ingestion.approx_tag_volumes, EXACT_TAG_VOLUMES),
        (listings.approx_listing_counts, EXACT_LISTING_COUNTS),
    ],
    ids=["tag_volumes", "listing_counts"],
)
def test_approximate_counts_are_within_tolerance(spark, snapshot, query, exact):
    approx_counts = {
        name: counts for name, *counts in to_multiset(query(spark, snapshot)).elements()
    }
    exact_counts = {
        name: counts for name, *counts in to_multiset(run_sql(snapshot, exact))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for name, counts in exact_counts.items():
        for approx_count, exact_count in zip(approx_counts[name], counts, strict=True):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_approximate_size_quantiles_are_within_tolerance(spark, snapshot, recording):
    sizes_by_tag = defaultdict(list)
    for key in recording.pending:
        sizes_by_tag[folder(key, 3)].append(len(recording.files[key].encode()))
    rows = rewriting.approx_pending_sizes(spark, snapshot).collect()
    assert Counter(row.tag for row in rows) == Counter(sizes_by_tag.keys())
    for tag, document_count, total_bytes, max_bytes, *quantiles in rows:
        sizes = sizes_by_tag[tag]
        assert (document_count, total_bytes, max_bytes) == (
            len(sizes),
            sum(sizes),
            max(sizes),
        )
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert quantile in sizes
            assert (
                sum(size < quantile for size in sizes)
                <= (probability + 0.005) * document_count
            )
            assert (
                sum(size <= quantile for size in sizes)
                >= (probability - 0.005) * document_count
            )

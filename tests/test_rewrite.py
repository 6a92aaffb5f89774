"""Tests for the rewrite jobs using a scripted model. All prompts, replies and the API key are synthetic."""

import io
import json
import os
import urllib.error
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from answermill.chat.hosted import API_KEY_ENV_VAR, HostedModel, ModelNotConfiguredError
from answermill.chat.model import (
    NO_BACKOFF,
    ChatRequest,
    RetryPolicy,
    TransientModelError,
)
from answermill.operators.rewriting import RewriteOptions, rewrite_records
from answermill.plans.chains import clean_and_rewrite
from answermill.plans.rewrite import (
    FailureLog,
    find_pending,
    preview,
    rewrite_outdated,
    rewrite_pending,
    save_preview,
)
from answermill.queries.rewriting import rewrite_with_live_model
from tests.models import ScriptedModel, UppercaseModel, make_scripted_document
from tests.support import (
    answer,
    assert_same_rows,
    page,
    put_files,
    question,
    read_stored_files,
)

OPTIONS = RewriteOptions("Improve it.", retry=NO_BACKOFF)
VALID_REPLY = '{"b": "é", "a": [1]}'
STORE_FILES = {
    "cleaned/good.json": make_scripted_document(f"```json\n{VALID_REPLY}\n```"),
    "cleaned/slow.json": make_scripted_document("busy", "busy", VALID_REPLY),
    "cleaned/busy.json": make_scripted_document("busy"),
    "cleaned/refused.json": make_scripted_document("refuse"),
    "cleaned/chatty.json": make_scripted_document("Sure!", VALID_REPLY),
    "cleaned/empty.json": make_scripted_document("{}"),
    "cleaned/cut.json": '{"steps": [',
    "cleaned/done.json": make_scripted_document(VALID_REPLY),
    "cleaned/done_better_response.json": "",
    "elsewhere/other.json": make_scripted_document(VALID_REPLY),
}


def count_calls_per_document(model):
    return Counter(
        call["key"].removeprefix("cleaned/").removesuffix(".json")
        for call in model.calls()
    )


def test_outcomes_are_per_record_and_rerun_sends_only_pending_documents(
    store, tmp_path
):
    put_files(store, STORE_FILES)
    model = ScriptedModel(tmp_path)
    run = rewrite_pending(store, model, OPTIONS)
    assert run.totals == {"written": 2, "skipped": 1, "rejected": 0, "failed": 4}
    assert run.outcomes.filter(
        "status = 'failed' AND attempts > 0 AND error IS NULL"
    ).isEmpty()
    assert count_calls_per_document(model) == {
        "good": 1,
        "slow": 3,
        "busy": 6,
        "refused": 1,
        "chatty": 1,
        "empty": 1,
    }
    expected_content = json.dumps(json.loads(VALID_REPLY), indent=2)
    assert read_stored_files(store) == STORE_FILES | {
        f"cleaned/{name}_better_response.json": expected_content
        for name in ("good", "slow")
    }
    for call in model.calls():
        assert call["temperature"] == 0.7
        assert call["messages"] == [
            {"role": "system", "content": "Improve it."},
            {"role": "user", "content": STORE_FILES[call["key"]]},
        ]

    assert rewrite_pending(store, model, OPTIONS).totals["written"] == 0
    assert count_calls_per_document(model) == {
        "good": 1,
        "slow": 3,
        "busy": 12,
        "refused": 2,
        "chatty": 2,
        "empty": 2,
    }


def test_task_retry_does_not_resend_completed_documents(spark, store, tmp_path):
    scripts = {
        "a": ["busy", VALID_REPLY],
        "b": [VALID_REPLY],
        "c": ["crash"],
        "d": [VALID_REPLY],
    }
    rows = [
        (
            f"cleaned/{name}.json",
            f"cleaned/{name}_out.json",
            make_scripted_document(*script),
        )
        for name, script in scripts.items()
    ]
    documents_df = spark.createDataFrame(
        rows, "object_key string, output_key string, content string"
    ).coalesce(1)
    model = ScriptedModel(tmp_path)
    outcomes_df = rewrite_records(
        documents_df, model, replace(OPTIONS, max_in_flight=1), store
    )
    assert count_calls_per_document(model) == {"a": 2, "b": 1, "c": 2, "d": 1}
    assert_same_rows(
        outcomes_df.select("status", "attempts"),
        [("written", 2)] + [("written", 1)] * 3,
    )


def test_rerun_resumes_after_early_stop(store, tmp_path):
    put_files(
        store,
        {f"cleaned/{n}.json": make_scripted_document(VALID_REPLY) for n in range(20)},
    )
    model = ScriptedModel(tmp_path)
    assert (
        rewrite_pending(
            store, model, replace(OPTIONS, max_in_flight=1, stop_after=3)
        ).totals["written"]
        == 3
    )
    assert rewrite_pending(store, model, OPTIONS).totals["written"] == 17
    assert set(count_calls_per_document(model).values()) == {1}


def test_failures_are_logged_per_batch_and_appended_across_runs(
    spark, store, tmp_path, monkeypatch
):
    put_files(
        store,
        {f"cleaned/{n}.json": make_scripted_document("refuse") for n in range(30)},
    )
    model = ScriptedModel(tmp_path)
    log = FailureLog(spark, str(tmp_path / "log"))
    options = replace(OPTIONS, max_in_flight=2, commit_every=5)
    original_record = log.record

    def record_and_interrupt(outcomes_df):
        original_record(outcomes_df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(log, "record", record_and_interrupt)
        rewrite_pending(store, model, options, log=log)
    logged_count = log.read().count()
    assert 0 < logged_count == len(model.calls()) < 30
    assert rewrite_pending(store, model, options, log=log).totals["failed"] == 30
    assert_same_rows(
        FailureLog(spark, log.path).read().select("cause"),
        [("call_error",)] * (logged_count + 30),
    )


def test_read_error_fails_only_affected_document(store, tmp_path):
    put_files(store, {"cleaned/a.json": make_scripted_document(VALID_REPLY)})
    Path(store.root, "cleaned/b.json").symlink_to("nowhere")
    outcomes_df = rewrite_pending(store, ScriptedModel(tmp_path), OPTIONS).outcomes
    assert_same_rows(
        outcomes_df.select("outcome", "attempts"), [("written", 1), ("read_error", 0)]
    )


def test_outdated_rewrites_are_overwritten_only_by_usable_results(store, tmp_path):
    scripts = {
        "damaged": VALID_REPLY,
        "stale": VALID_REPLY,
        "refused": "refuse",
        "current": VALID_REPLY,
        "pending": VALID_REPLY,
    }
    put_files(
        store,
        {
            f"cleaned/{name}.json": make_scripted_document(step)
            for name, step in scripts.items()
        },
    )
    existing_rewrites = {
        "damaged": "",
        "stale": "[0]",
        "refused": "{",
        "current": "[0]",
    }
    put_files(
        store,
        {
            f"cleaned/{name}_better_response.json": text
            for name, text in existing_rewrites.items()
        },
    )
    os.utime(Path(store.root, "cleaned/stale_better_response.json"), (0, 0))
    files_before = read_stored_files(store)
    model = ScriptedModel(tmp_path)
    assert [
        rewrite_outdated(store, model, OPTIONS).totals["written"] for _ in range(2)
    ] == [2, 0]
    assert count_calls_per_document(model) == {"damaged": 1, "stale": 1, "refused": 2}
    replaced_keys = [
        f"cleaned/{name}_better_response.json" for name in ("damaged", "stale")
    ]
    assert read_stored_files(store) == files_before | dict.fromkeys(
        replaced_keys, json.dumps(json.loads(VALID_REPLY), indent=2)
    )


def test_clean_and_rewrite_sends_cleaned_documents_to_model(store):
    answers = page(answer(1, 11, "yes"), answer(2, 21, None))
    put_files(
        store,
        {
            "input/sql/questions.json": page(question(1), question(2)),
            "input/sql/answers.json": answers,
        },
    )
    first_totals, second_totals = (
        clean_and_rewrite(store, "u", UppercaseModel(), OPTIONS, "sql").totals
        for _ in range(2)
    )
    assert (
        first_totals["written"],
        first_totals["failed"],
        second_totals["written"],
        second_totals["failed"],
    ) == (1, 1, 0, 1)
    assert (
        json.loads(
            read_stored_files(store)["cleaned/u/sql/qa_pair_1_better_response.json"]
        )["answer_body"]
        == "YES"
    )


def test_save_preview_does_not_modify_store_or_overwrite_report(store, tmp_path):
    put_files(store, STORE_FILES)
    model = ScriptedModel(tmp_path)
    report_path = str(tmp_path / "report")
    report_df = save_preview(store, model, OPTIONS, report_path).select(
        "object_key", "original"
    )
    assert_same_rows(
        report_df,
        [item for item in STORE_FILES.items() if item[0].startswith("cleaned/")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_preview(store, model, OPTIONS, report_path)
    assert (
        set(count_calls_per_document(model).values()) == {1}
        and read_stored_files(store) == STORE_FILES
    )


def test_live_rewrite_requires_configured_hosted_model(spark, odd_snapshot):
    with pytest.raises(ModelNotConfiguredError, match="spark.answermill.chat.url"):
        rewrite_with_live_model(spark, odd_snapshot)


@pytest.mark.parametrize("limit", [2, 7])
def test_concurrent_calls_are_limited_across_tasks(store, tmp_path, limit):
    put_files(
        store,
        {
            f"cleaned/{n}.json": make_scripted_document(VALID_REPLY)
            for n in range(12 * limit)
        },
    )
    model = ScriptedModel(tmp_path, seconds=0.1)
    rewrite_pending(store, model, replace(OPTIONS, max_in_flight=limit))
    calls = model.calls()
    peak_concurrency = max(
        sum(other["from"] <= call["from"] < other["to"] for other in calls)
        for call in calls
    )
    assert limit / 2 < peak_concurrency <= limit


def test_write_error_fails_only_affected_document(store, tmp_path):
    put_files(
        store,
        {
            "cleaned/a.json": make_scripted_document(VALID_REPLY),
            f"cleaned/{'n' * 245}.json": make_scripted_document(VALID_REPLY),
        },
    )
    outcomes_df = rewrite_pending(store, ScriptedModel(tmp_path), OPTIONS).outcomes
    assert_same_rows(outcomes_df.select("outcome"), [("written",), ("store_error",)])


def test_rejected_replies_are_quarantined_and_their_sources_stay_pending(
    store, tmp_path
):
    put_files(
        store,
        {
            "cleaned/kept.json": make_scripted_document(
                '```json\n{"steps": "```sql```"}```'
            ),
            "cleaned/lost.json": make_scripted_document(VALID_REPLY),
        },
    )
    rewrite_pending(
        store,
        ScriptedModel(tmp_path),
        replace(OPTIONS, keep_inner_fences=True, keep_source_names=True),
    )
    assert json.loads(
        read_stored_files(store)["cleaned/kept_better_response.json"]
    ) == {"steps": "```sql```"}
    assert_same_rows(
        store.read_quarantine().drop("content"),
        [("cleaned/lost.json", "the reply lacks steps")],
    )
    assert_same_rows(
        find_pending(store, "").select("object_key"), [("cleaned/lost.json",)]
    )


def test_find_pending_detects_existing_rewrites_outside_prefix(store):
    put_files(
        store,
        dict.fromkeys(
            [
                "a.json/b.json",
                "a.json/c.json",
                "a_better_response.json/b_better_response.json",
            ],
            "",
        ),
    )
    assert_same_rows(
        find_pending(store, "a.json/").select("object_key"), [("a.json/c.json",)]
    )


def test_preview_does_not_retry_or_write(store, tmp_path):
    put_files(store, STORE_FILES)
    model = ScriptedModel(tmp_path)
    statuses_df = preview(store, model, OPTIONS, page_size=4).select(
        "target_key", "status"
    )
    expected = {"busy": "failed", "chatty": "failed", "cut": "unreadable", "done": "ok"}
    assert_same_rows(
        statuses_df,
        [
            (f"cleaned/{name}_improved.json", status)
            for name, status in expected.items()
        ],
    )
    assert count_calls_per_document(model) == {"busy": 1, "chatty": 1, "done": 1}
    assert read_stored_files(store) == STORE_FILES


def test_retry_backoff_has_jitter_and_grows_from_one_to_sixty_seconds():
    max_delays = []
    for attempt in (1, 3, 5, 9):
        delays = []
        for _ in range(200):
            RetryPolicy(sleep=delays.append).wait_after(attempt)
        assert 1 <= min(delays) < max(delays) <= 60
        max_delays.append(max(delays))
    assert max_delays == sorted(max_delays)


REQUEST = ChatRequest("a.json", [{"role": "user", "content": "{}"}], 0.7)
URL = "https://chat.example/v1/chat/completions"


def test_hosted_model_posts_request_with_api_key(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")

    def fake_urlopen(http_request, timeout):
        assert (http_request.full_url, http_request.get_header("Authorization")) == (
            URL,
            "Bearer made-up-key",
        )
        assert json.loads(http_request.data) == {
            "model": "small",
            "messages": REQUEST.messages,
            "temperature": 0.7,
        }
        return io.StringIO('{"choices": [{"message": {"content": "reply"}}]}')

    assert HostedModel(URL, "small", open_url=fake_urlopen).complete(REQUEST) == "reply"


@pytest.mark.parametrize(
    ("status", "raised"),
    [
        (429, TransientModelError),
        (503, TransientModelError),
        (None, TransientModelError),
        (401, urllib.error.HTTPError),
    ],
)
def test_only_transient_hosted_model_errors_are_retryable(status, raised):
    def fake_urlopen(http_request, timeout):
        raise (
            urllib.error.HTTPError(URL, status, "fault", {}, io.BytesIO())
            if status
            else TimeoutError()
        )

    with pytest.raises(raised):
        HostedModel(URL, "small", open_url=fake_urlopen).complete(REQUEST)


def test_hosted_model_rewrites_snapshot(spark, odd_snapshot, monkeypatch):
    def echo_prompt(http_request, timeout):
        prompt = json.loads(http_request.data)["messages"][0]["content"]
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": json.dumps(prompt)}}]})
        )

    monkeypatch.setattr(
        HostedModel,
        "from_settings",
        lambda _: HostedModel(URL, "small", open_url=echo_prompt),
    )
    result_df = (
        rewrite_with_live_model(spark, odd_snapshot, "Say it again.")
        .select("status", "content")
        .distinct()
    )
    assert_same_rows(result_df, [("written", '"Say it again."'), ("failed", None)])

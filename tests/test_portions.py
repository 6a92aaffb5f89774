"""Tests for rewrite batching and commit frequency. The documents and the prompt are synthetic."""

import itertools
import json

import pytest

from answermill.chat.model import NO_BACKOFF
from answermill.operators import rewriting
from answermill.plans.rewrite import find_pending, rewrite_pending, save_preview
from answermill.sources.inventory import InventoriedStore
from tests.models import UppercaseModel
from tests.support import assert_same_rows, put_files

OPTIONS = rewriting.RewriteOptions(
    "Shout.", retry=NO_BACKOFF, max_in_flight=1, commit_every=10
)


def put_documents(store, count):
    documents = {
        f"cleaned/{n}.json": json.dumps({"answer_body": f"answer {n}"})
        for n in range(count)
    }
    put_files(store, documents)
    return documents


def mock_batch_duration(monkeypatch, seconds):
    monkeypatch.setattr(
        rewriting, "monotonic", itertools.count(step=seconds).__next__, raising=False
    )


def spy_on_store_method(monkeypatch, store, method_name):
    calls = []
    original_method = getattr(store, method_name)
    monkeypatch.setattr(
        store,
        method_name,
        lambda *args, **kwargs: calls.append(args) or original_method(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(("seconds", "documents"), [(1, 120), (100, 30)])
def test_commit_batch_size_adapts_to_model_latency(
    store, tmp_path, monkeypatch, seconds, documents
):
    put_documents(store, documents)
    inventoried_store = InventoriedStore(store, str(tmp_path / "inventory"))
    mock_batch_duration(monkeypatch, seconds)
    commits = spy_on_store_method(monkeypatch, inventoried_store, "note_written")
    assert (
        rewrite_pending(inventoried_store, UppercaseModel(), OPTIONS).totals["written"]
        == documents
    )
    assert len(commits) == 3
    assert find_pending(inventoried_store).isEmpty()


def test_fast_preview_saves_all_documents_in_few_batches(store, tmp_path, monkeypatch):
    documents = put_documents(store, 120)
    mock_batch_duration(monkeypatch, 1)
    fetches = spy_on_store_method(monkeypatch, store, "fetch")
    report_df = save_preview(store, UppercaseModel(), OPTIONS, str(tmp_path / "report"))
    assert len(fetches) == 3
    assert_same_rows(
        report_df.filter("outcome = 'ok'").select("object_key", "original"),
        documents.items(),
    )


def test_preview_fetches_originals_without_shuffling_rewrites(
    store, tmp_path, monkeypatch, capsys
):
    documents = put_documents(store, 10)
    original_fetch = store.fetch

    def fetch_and_explain(*args, **kwargs):
        df = original_fetch(*args, **kwargs)
        df.explain()
        return df

    monkeypatch.setattr(store, "fetch", fetch_and_explain)
    report_df = save_preview(store, UppercaseModel(), OPTIONS, str(tmp_path / "report"))
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan
    assert_same_rows(
        report_df.filter("outcome = 'ok'").select("object_key", "original"),
        documents.items(),
    )

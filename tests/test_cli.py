"""End-to-end tests for CLI subcommand output and exit codes. The malformed page and the prompt are synthetic."""

import pytest

from answermill.cli import main
from answermill.plans.rewrite import FailureLog
from answermill.sources.store import ObjectStore
from tests.support import answer, page, put_files, question, read_stored_files

RAW_FILES = {
    "input/python-polars/questions.json": page(question(1), question(2)),
    "input/python-polars/answers.json": page(
        answer(1, 11), answer(1, 12), answer(2, 21)
    ),
    "input/c#/questions.json": page(question(3)),
    "input/c#/answers.json": page(answer(3, 31)),
    "input/sql/answers.json": "cut",
}


@pytest.fixture
def run(spark, store):
    return lambda command, *args: main(
        [command, "--root", store.root, *map(str, args)], spark
    )


def test_clean_and_check(store, run):
    put_files(store, RAW_FILES)
    assert run("clean", "--user", "u") == 0
    assert len(read_stored_files(store, "cleaned/")) == 2
    assert run("check", "--destination", "cleaned/u/python-polars") == 1
    assert run("clean", "--user", "u", "--every-tag", "--shape", "contract") == 0
    assert len(read_stored_files(store, "cleaned/")) == 3
    assert run("check", "--destination", "cleaned/u/python-polars") == 0


def test_malformed_input_returns_nonzero_exit_code(store, run):
    put_files(store, RAW_FILES)
    assert run("validate", "--strict") == 1
    assert (
        run("clean-each", "--user", "u", "--tag", "sql", "c#", "--retry-seconds", 0)
        == 1
    )
    assert list(read_stored_files(store, "cleaned/")) == ["cleaned/u/c#/qa_pair_3.json"]


def test_export_writes_to_target_directory(store, run, tmp_path):
    put_files(store, RAW_FILES)
    assert run("export", "--naming", "numbered", "--target", tmp_path / "out") == 0
    filenames = sorted(
        path.name for path in (tmp_path / "out/output/python-polars_dataset").iterdir()
    )
    assert filenames == ["pair_0.json", "pair_1.json", "pair_2.json"]


def test_build_fails_for_tag_with_single_document(store, run, odd_snapshot):
    post_args = [
        f"--{kind}s={odd_snapshot}/{kind}_posts.parquet"
        for kind in ("question", "answer")
    ]
    assert run("build", "--user", "u", "--tag", "docker", *post_args) == 1
    assert list(read_stored_files(store, "cleaned/")) == [
        "cleaned/u/docker/qa_pair_99.json"
    ]


def test_streamed_documents_are_published(store, run, tmp_path, capsys):
    put_files(store, RAW_FILES)
    assert run("stream-clean", "--user", "u", "--state", tmp_path / "state") == 0
    assert run("publish", "--table", tmp_path / "corpus") == 0
    assert "3 documents" in capsys.readouterr().out


def test_rewrite_requires_model(store, run, odd_snapshot, capsys):
    put_files(store, {"cleaned/unrecorded.json": "{}"})
    with pytest.raises(SystemExit, match="--recorded"):
        run("rewrite", "--prompt", "Improve it.")
    assert (
        run(
            "rewrite",
            "--prompt",
            "Improve it.",
            "--recorded",
            f"{odd_snapshot}/model_calls.parquet",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "'failed': 1" in stdout
        and '"cleaned/unrecorded.json","outcome":"call_error"' in stdout
    )


def test_reports_are_printed_or_saved_without_truncation(
    spark, store, run, odd_snapshot, tmp_path, capsys
):
    keys = [f"cleaned/u/{number}/a.json" for number in range(150)]
    put_files(store, dict.fromkeys(keys, "{}"))
    model_args = (
        "--prompt",
        "Improve it.",
        "--recorded",
        f"{odd_snapshot}/model_calls.parquet",
    )
    assert run("preview", *model_args) == 0
    assert len(capsys.readouterr().out.splitlines()) == 150
    assert (
        run(
            "check",
            "--destination",
            *keys,
            "--out",
            tmp_path / "check",
            "--inventory",
            tmp_path / "keys",
        )
        == 1
    )
    assert (
        len(capsys.readouterr().out.splitlines())
        == spark.read.parquet(str(tmp_path / "check")).count()
        == 150
    )
    assert (
        run(
            "rewrite",
            *model_args,
            "--log",
            tmp_path / "log",
            "--inventory",
            tmp_path / "keys",
        )
        == 0
    )
    assert FailureLog(spark, str(tmp_path / "log")).read().count() == 150


def test_model_commands_use_refreshed_inventory(
    store, run, odd_snapshot, tmp_path, capsys
):
    inventory_args = ("--inventory", tmp_path / "keys")
    model_args = (
        "--prompt",
        "Improve it.",
        "--recorded",
        f"{odd_snapshot}/model_calls.parquet",
        *inventory_args,
    )
    assert run("take-stock", *inventory_args) == 0
    put_files(
        store,
        {
            "cleaned/a.json": "{}",
            "cleaned/a_better_response.json": "",
            "cleaned/b.json": "{}",
        },
    )
    assert run("settle", *model_args) == 0 and not capsys.readouterr().out

    assert run("take-stock", *inventory_args) == 0
    assert (
        run("settle", *model_args) == 0
        and capsys.readouterr().out == '{"status":"failed","count":1}\n'
    )
    assert (
        run("rewrite-outdated", *model_args) == 0
        and '"object_key":"cleaned/a.json"' in capsys.readouterr().out
    )
    assert run("preview-all", *model_args, "--table", tmp_path / "report") == 0
    assert '{"outcome":"call_error","count":2}' in capsys.readouterr().out


def test_backfill_migrates_legacy_documents_to_pass_check(spark, store, run, tmp_path):
    put_files(store, RAW_FILES | {"cleaned/u/python-polars/cut.json": "{"})
    assert run("clean", "--user", "u") == 0
    original_files = read_stored_files(store)
    target_dir = str(tmp_path / "migrated")
    assert run("backfill", "--target", target_dir) == 0
    assert (
        main(
            [
                "check",
                "--root",
                target_dir,
                "--destination",
                "cleaned/u/python-polars/",
            ],
            spark,
        )
        == 0
    )
    assert read_stored_files(store) == original_files
    assert ObjectStore(spark, target_dir).read_quarantine().count() == 1


def test_query_writes_result_as_parquet(spark, odd_snapshot, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "listings.merge_listing_pages",
                "--snapshot",
                odd_snapshot,
                "--out",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert not spark.read.parquet(output_dir).isEmpty()

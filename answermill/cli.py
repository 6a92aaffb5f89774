"""Command-line interface with one subcommand per job. Exits with status 1 if a check or a tag fails."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from answermill.chat.hosted import HostedModel, ModelNotConfiguredError
from answermill.chat.model import NO_BACKOFF, ChatModel, RetryPolicy
from answermill.chat.recorded import RecordedModel
from answermill.layout import CLEANED_ZONE, DEFAULT_TAG, RAW_ZONE, DOCUMENT_SCHEMAS
from answermill.operators.paging import PAGE_SIZE
from answermill.operators.rewriting import RewriteOptions
from answermill.plans import (
    backfill,
    chains,
    check,
    clean,
    export,
    incremental,
    ingest,
    publish,
    rewrite,
)
from answermill.session import get_or_create_session
from answermill.sources.inventory import InventoriedStore
from answermill.sources.pages import BrokenPagesError, RawInput, read_raw
from answermill.sources.store import ObjectStore, create_prefix_df
from answermill.streaming.documents import DocumentAudit, DocumentRewriter, keep_cleaned
from answermill.streaming.feeds import catch_up, stream_new_files
from answermill.workspace import stage

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_OPTIONS = {
    "--root": {"required": True, "help": "folder or bucket URI of the store"},
    "--inventory": {
        "help": "folder of a table of the store's keys, to use and update in place of listing"
    },
    "--user": {"required": True, "help": "whose folders to write to"},
    "--tag": {
        "nargs": "+",
        "default": [DEFAULT_TAG],
        "help": 'tags to work on; "all" stands for the usual seven',
    },
    "--every-tag": {
        "action": "store_const",
        "const": None,
        "dest": "tag",
        "help": "take every tag in the store",
    },
    "--questions": {"required": True, "help": "Parquet table of fetched questions"},
    "--answers": {"required": True, "help": "Parquet table of fetched answers"},
    "--page-size": {"type": int, "default": PAGE_SIZE, "help": "most items in a page"},
    "--shape": {
        "choices": DOCUMENT_SCHEMAS,
        "default": "keyed",
        "help": "which keys a document has",
    },
    "--strict": {"action": "store_true", "help": "fail on any broken page"},
    "--retry-seconds": {
        "type": float,
        "default": clean.RETRY_SECONDS,
        "help": "wait before a failed tag is retried",
    },
    "--state": {
        "required": True,
        "help": "folder in which the job keeps its state between runs",
    },
    "--naming": {
        "choices": export.NAMING_STRATEGIES,
        "default": "unique",
        "help": "how files are named",
    },
    "--out": {
        "help": "folder of a new Parquet table for the result, which is otherwise printed"
    },
    "--target": {
        "help": "folder or bucket URI to write the documents to, if not the same store"
    },
    "--log": {
        "help": "folder of a lasting table with the key and cause of each document that stays pending"
    },
    "--table": {"required": True, "help": "folder of the table"},
    "--prefix": {"default": CLEANED_ZONE, "help": "start of the keys to work on"},
    "--destination": {
        "nargs": "+",
        "required": True,
        "help": "prefixes to check, such as cleaned/USER/TAG/",
    },
    "--prompt": {"required": True, "help": "the system prompt"},
    "--recorded": {
        "help": "replay this Parquet table of calls in place of the hosted model"
    },
    "--max-in-flight": {
        "type": int,
        "default": RewriteOptions.max_in_flight,
        "help": "most calls at once",
    },
    "--validated": {
        "action": "store_true",
        "help": "keep inner code fences and reject replies that lose a field",
    },
    "--snapshot": {"required": True, "help": "folder of the snapshot's tables"},
    "name": {
        "help": "MODULE.FUNCTION within answermill.queries, such as raw_zone.clean_run_counts"
    },
}
_MODEL_OPTIONS = (
    "--root",
    "--prefix",
    "--prompt",
    "--recorded",
    "--max-in-flight",
    "--validated",
)
_TAG_OPTIONS = ("--tag", "--every-tag")

Command = Callable[[SparkSession, Arguments], bool | None]
_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand handler. A handler returns False if the job ran but reported failures."""

    def register(handler: Command) -> Command:
        _commands[name] = handler, options
        return handler

    return register


def _output_rows(df: DataFrame, output_path: str | None = None) -> None:
    """Write all rows to `output_path` as Parquet, or print them as JSON Lines if no path is given."""
    if output_path:
        df.write.parquet(output_path)
        return
    for (line,) in df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(line)


def _store(spark: SparkSession, args: Arguments) -> ObjectStore:
    store = ObjectStore(spark, args.root)
    return InventoriedStore(store, args.inventory) if args.inventory else store


def _get_target_store(spark: SparkSession, args: Arguments) -> ObjectStore:
    return ObjectStore(spark, args.target) if args.target else _store(spark, args)


def _get_failure_log(spark: SparkSession, args: Arguments) -> rewrite.FailureLog | None:
    return rewrite.FailureLog(spark, args.log) if args.log else None


def _print_run_summary(run: rewrite.RewriteRun, args: Arguments) -> None:
    """Print the run totals. Without a failure log, also print each document that is still pending."""
    if not args.log:
        _output_rows(
            run.outcomes.filter("status <> 'written'").select(
                "object_key", "outcome", "attempts", "error"
            )
        )
    print(run.totals)


def _posts(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.questions), spark.read.parquet(args.answers)


def _prepare_rewrite(
    spark: SparkSession, args: Arguments
) -> tuple[ObjectStore, ChatModel, RewriteOptions]:
    try:
        model = (
            RecordedModel(spark.read.parquet(args.recorded))
            if args.recorded
            else HostedModel.from_settings(spark)
        )
    except ModelNotConfiguredError as error:
        raise SystemExit(f"{error}, or pass --recorded") from None
    options = RewriteOptions(
        args.prompt,
        max_in_flight=args.max_in_flight,
        retry=NO_BACKOFF if args.recorded else RetryPolicy(),
        keep_inner_fences=args.validated,
        keep_source_names=args.validated,
    )
    return _store(spark, args), model, options


def _report_check_results(
    report: DataFrame, failure_condition: str, output_path: str | None = None
) -> bool:
    """Print or save the report and return True if nothing failed. Failures are always printed."""
    report = stage(report, output_path)
    _output_rows(report.filter(failure_condition) if output_path else report)
    return report.filter(failure_condition).isEmpty()


@_register_command(
    "ingest", "--root", "--user", "--tag", "--questions", "--answers", "--page-size"
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """ingest fetched posts as raw pages under input/USER/TAG"""
    page_count = ingest.ingest(
        *_posts(spark, args), _store(spark, args), args.user, args.tag, args.page_size
    )
    print(f"{page_count} pages written")


@_register_command("validate", "--root", "--strict")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """validate every raw file and quarantine malformed pages"""
    store = _store(spark, args)
    raw = RawInput.parse(store.read(RAW_ZONE))
    _output_rows(raw.pages.groupBy("verdict").count())
    raw.quarantine(store, args.strict)


@_register_command(
    "clean", "--root", "--user", *_TAG_OPTIONS, "--shape", "--strict", "--target"
)
def _clean(spark: SparkSession, args: Arguments) -> None:
    """write one document per answered question from the pages under input/TAG"""
    store = _store(spark, args)
    target = _get_target_store(spark, args)
    print(
        clean.clean(
            store, args.user, args.tag, args.shape, strict=args.strict, target=target
        )
    )


@_register_command("clean-landed", "--root", "--user", *_TAG_OPTIONS, "--shape")
def _clean_landed(spark: SparkSession, args: Arguments) -> None:
    """write one document per answered question from the ingested pages under input/USER/TAG"""
    print(clean.clean_landed(_store(spark, args), args.user, args.tag, args.shape))


@_register_command("clean-each", "--root", "--user", "--tag", "--retry-seconds")
def _clean_per_tag(spark: SparkSession, args: Arguments) -> bool:
    """clean in strict mode, isolating failures per tag"""
    report = clean.clean_each_tag(
        _store(spark, args), args.user, args.tag, retry_seconds=args.retry_seconds
    )
    return _report_check_results(report, "status = 'failed'")


@_register_command("clean-changes", "--root", "--user", *_TAG_OPTIONS, "--state")
def _clean_incremental(spark: SparkSession, args: Arguments) -> None:
    """clean incrementally, reading only new pages and writing only changed documents"""
    changes = incremental.clean_changes(
        _store(spark, args), args.user, args.state, args.tag
    )
    _output_rows(changes.groupBy("effect").count())


@_register_command("export", "--root", *_TAG_OPTIONS, "--naming", "--target")
def _export(spark: SparkSession, args: Arguments) -> None:
    """write every pair as an anonymous file under output/TAG_dataset"""
    print(
        export.export_pairs(
            _store(spark, args), _get_target_store(spark, args), args.tag, args.naming
        )
    )


@_register_command("backfill", "--root", "--prefix", "--target")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """copy documents to another store with the six required keys, backfilling missing fields from the raw pages"""
    store = _store(spark, args)
    print(
        f"{backfill.backfill(store, _get_target_store(spark, args), read_raw(store).verbatim_posts, args.prefix)} documents"
    )


@_register_command("take-stock", "--root")
def _rebuild_inventory(spark: SparkSession, args: Arguments) -> None:
    """rebuild the inventory from a single listing of the store"""
    if not args.inventory:
        raise SystemExit("pass --inventory")
    _store(spark, args).take_stock()


@_register_command("check", "--root", "--destination", "--out")
def _check(spark: SparkSession, args: Arguments) -> bool:
    """run the acceptance check on destinations"""
    destinations = create_prefix_df(spark, args.destination)
    return _report_check_results(
        check.check_destinations(_store(spark, args), destinations),
        "NOT passed",
        args.out,
    )


@_register_command("build", "--root", "--user", "--tag", "--questions", "--answers")
def _build(spark: SparkSession, args: Arguments) -> bool:
    """run ingest, clean and check end to end"""
    check_results = chains.build_checked_corpus(
        *_posts(spark, args), _store(spark, args), args.user, args.tag
    )
    return _report_check_results(check_results, "NOT passed")


@_register_command("preview", *_MODEL_OPTIONS, "--out")
def _preview(spark: SparkSession, args: Arguments) -> None:
    """preview a prompt on the first listing page without modifying the store"""
    _output_rows(rewrite.preview(*_prepare_rewrite(spark, args), args.prefix), args.out)


@_register_command("preview-all", *_MODEL_OPTIONS, "--table")
def _preview_all(spark: SparkSession, args: Arguments) -> None:
    """preview a prompt on every document and save each original with its proposed rewrite"""
    _output_rows(
        rewrite.save_preview(*_prepare_rewrite(spark, args), args.table, args.prefix)
        .groupBy("outcome")
        .count()
    )


@_register_command("rewrite", *_MODEL_OPTIONS, "--log")
def _rewrite(spark: SparkSession, args: Arguments) -> None:
    """rewrite the documents that have no rewrite yet"""
    _print_run_summary(
        rewrite.rewrite_pending(
            *_prepare_rewrite(spark, args), args.prefix, _get_failure_log(spark, args)
        ),
        args,
    )


@_register_command("rewrite-outdated", *_MODEL_OPTIONS, "--log")
def _rewrite_outdated(spark: SparkSession, args: Arguments) -> None:
    """regenerate rewrites that are corrupt or older than their source documents"""
    _print_run_summary(
        rewrite.rewrite_outdated(
            *_prepare_rewrite(spark, args), args.prefix, _get_failure_log(spark, args)
        ),
        args,
    )


@_register_command("settle", *_MODEL_OPTIONS, "--log")
def _rewrite_until_stable(spark: SparkSession, args: Arguments) -> None:
    """repeat the rewrite job until a run writes nothing"""
    history = rewrite.rewrite_until_no_progress(
        *_prepare_rewrite(spark, args), args.prefix, _get_failure_log(spark, args)
    )
    _output_rows(history.groupBy("status").count())


@_register_command("compact", "--root", "--prefix", "--table")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """compact the document files into a table partitioned by tag"""
    store = _store(spark, args)
    print(
        f"{publish.compact(store, store.list(args.prefix), args.table).read().count()} documents"
    )


@_register_command("publish", "--root", "--prefix", "--table")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """overwrite the corpus table with each document's current text"""
    store = _store(spark, args)
    print(
        f"{publish.publish(store, store.list(args.prefix, details=True), args.table).read().count()} documents"
    )


@_register_command("stream-clean", "--root", "--user", "--state")
def _stream_clean(spark: SparkSession, args: Arguments) -> None:
    """clean the pages that have arrived since the last run"""
    store = _store(spark, args)
    catch_up(
        spark,
        keep_cleaned(
            store, args.user, args.state, stream_new_files(store, RAW_ZONE, args.state)
        ),
    )


@_register_command("stream-audit", "--root", "--prefix", "--state")
def _stream_audit(spark: SparkSession, args: Arguments) -> None:
    """audit the documents that have arrived since the last run"""
    audit = DocumentAudit(_store(spark, args), args.state)
    catch_up(
        spark, audit.writer(stream_new_files(audit.store, args.prefix, args.state))
    )
    _output_rows(audit.totals())


@_register_command("stream-rewrite", *_MODEL_OPTIONS, "--state")
def _stream_rewrite(spark: SparkSession, args: Arguments) -> None:
    """rewrite the documents that have arrived since the last run"""
    rewriter = DocumentRewriter(*_prepare_rewrite(spark, args), args.state)
    catch_up(
        spark,
        rewriter.writer(stream_new_files(rewriter.store, args.prefix, args.state)),
    )
    _output_rows(rewriter.outcomes.read().groupBy("status").count())


@_register_command("query", "name", "--snapshot", "--out")
def _query(spark: SparkSession, args: Arguments) -> None:
    """run a report or dry-run a job on a snapshot"""
    module_name, _, function_name = args.name.partition(".")
    result = getattr(
        importlib.import_module(f"answermill.queries.{module_name}"), function_name
    )(spark, args.snapshot)
    _output_rows(result, args.out)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="answermill", description="Prepare question-and-answer corpora."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subcommands.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(run=handler)
        for option in [*options, "--inventory"] if "--root" in options else options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("answermill").setLevel(logging.INFO)
    try:
        return 1 if args.run(spark or get_or_create_session(), args) is False else 0
    except BrokenPagesError as error:
        logger.error("%s", error)
        return 1

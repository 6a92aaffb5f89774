"""Rewrite documents using a chat model, with retries, a concurrency limit and per-record error handling."""

import hashlib
import math
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from time import monotonic
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from answermill.chat.model import (
    ChatModel,
    ChatRequest,
    ModelError,
    RetryPolicy,
    TransientModelError,
)
from answermill.functions import json_text
from answermill.functions.replies import build_chat_messages, extract_payload
from answermill.functions.strict_json import reformat_json
from answermill.layout import REWRITE_INDENT
from answermill.sources.files import Files
from answermill.sources.store import READ_ERRORS, ObjectStore, FilesFactory
from answermill.workspace import (
    scratch,
    ship_package,
    stage,
    get_storage_config,
    get_task_count,
)

_OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "output_key": pa.string(),
        "outcome": pa.string(),
        "attempts": pa.int32(),
        "error": pa.string(),
        "result": pa.string(),
        "error_kind": pa.string(),
        "reply": pa.string(),
        "status": pa.string(),
        "calls": pa.int32(),
    }
)
OUTCOME_SCHEMA = from_arrow_schema(_OUTCOME_ARROW_SCHEMA)

# Cap the growth between consecutive chunks, since a few fast calls are a poor predictor of later latency.
_CHUNK_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class RewriteOptions:
    """Options for sending documents to the model and validating its replies.

    `max_in_flight` limits concurrent calls across the cluster. Outcomes are committed after about `commit_every`
    documents per concurrent call, or about every `commit_seconds` if the model processes more than that in the interval.

    `keep_inner_fences` preserves code fences inside a reply's strings. `keep_source_names` rejects a reply that is not a
    JSON object or is missing a top-level field of its source. `stop_after` ends a run once about that many results are
    accepted; the remaining documents stay pending.

    `results` sets the write mode for accepted replies: "add" writes only where no result exists, "replace" overwrites
    existing results, and "return" writes nothing.
    """

    prompt: str
    temperature: float = 0.7
    max_in_flight: int = 8
    retry: RetryPolicy = RetryPolicy()
    keep_inner_fences: bool = False
    keep_source_names: bool = False
    stop_after: int | None = None
    commit_every: int = 1000
    results: Literal["add", "replace", "return"] = "add"
    commit_seconds: float = 60.0

    def __post_init__(self) -> None:
        if min(self.max_in_flight, self.commit_every) < 1:
            raise ValueError("max_in_flight and commit_every must be at least 1")


def add_chat_messages(documents: DataFrame, prompt: str) -> DataFrame:
    """Add a `messages` column containing the prompt followed by the document's `content` as single-line JSON.

    The column is null where the content is not valid JSON.
    """
    return documents.withColumn(
        "messages", build_chat_messages(prompt, reformat_json(col("content")))
    )


def rewrite_records(
    documents: DataFrame,
    model: ChatModel,
    options: RewriteOptions,
    store: ObjectStore | None = None,
    run_no: int = 1,
    receipts: str | None = None,
    on_commit: Callable[[DataFrame], None] = lambda outcomes: None,
) -> DataFrame:
    """Send documents (`object_key`, `output_key`) to the model and return the outcome for each.

    This runs eagerly and returns a materialized DataFrame, so later actions do not call the model again. With a `store`,
    only keys are shuffled: each file is read just before its call, and each accepted reply is immediately written to
    its `output_key`. Without one, documents must include `content`, and the output is returned in `result`.

    `outcome` is "written", "skipped" (an empty value), "rejected" (missing source fields), or one of the errors that
    `status` reports as "failed": "unreadable", "read_error", "retries_exhausted", "call_error", "invalid_reply",
    "store_error". `error` describes every outcome except "written"; `error_kind` is the model's name for its last error,
    and `reply` is the raw text of a reply that was not accepted. `attempts` counts this run's calls. From the second
    `run_no` onward, documents may include an `earlier_calls` count; `calls` is the sum of the two.

    Documents are processed in chunks, and `on_commit` receives the outcomes of each. A retried task repeats at most
    its partition of one chunk and does not call the model again for a stored result. It recovers that result's attempt
    count from the marker files in the `receipts` directory, which defaults to a scratch location.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tasks = min(options.max_in_flight, get_task_count(spark))
    open_store_access = None
    outcome_paths = []
    if store:
        receipts = receipts or scratch(spark, "receipts")
        open_receipts = partial(Files, receipts, get_storage_config(spark, receipts))
        open_store_access = partial(
            _IdempotentStore, store.open_files, open_receipts, options.results
        )

    num_buckets = math.ceil(
        documents.count() / (options.commit_every * options.max_in_flight)
    )
    prepared = model.prepare(documents, run_no * options.retry.max_attempts)
    for requests in _iter_adaptive_chunks(
        prepared, num_buckets, options.commit_seconds
    ):
        process_batches = partial(
            _process_partition, model, options, tasks, open_store_access
        )
        outcome_paths.append(scratch(spark, "outcomes"))
        repartitioned = requests.repartition(tasks, xxhash64("object_key"))
        on_commit(
            outcomes := stage(
                repartitioned.mapInArrow(process_batches, OUTCOME_SCHEMA),
                outcome_paths[-1],
            )
        )
        if options.stop_after is not None:
            options = replace(
                options,
                stop_after=options.stop_after
                - outcomes.where("status = 'written'").count(),
            )
            if options.stop_after <= 0:
                break
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*outcome_paths)


def _iter_adaptive_chunks(
    requests: DataFrame, num_buckets: int, seconds: float
) -> Iterator[DataFrame]:
    """Hash requests into buckets. Yield one bucket, then as many at a time as the caller can process in `seconds`.

    A commit runs several Spark jobs regardless of its size, which for one bucket can take longer than the model calls.
    """
    if num_buckets <= 1:
        yield requests
        return
    spark = requests.sparkSession
    path = scratch(requests.sparkSession, "lots")
    bucketed = requests.withColumn("lot", pmod(F.hash("object_key"), lit(num_buckets)))
    bucketed.hint("rebalance", "lot").write.partitionBy("lot").parquet(path)
    staged = spark.read.schema(bucketed.schema).parquet(path)
    first_bucket, buckets_per_chunk = 0, 1
    while first_bucket < num_buckets:
        start_time = monotonic()
        yield staged.where(
            col("lot").between(first_bucket, first_bucket + buckets_per_chunk - 1)
        )
        first_bucket += buckets_per_chunk
        buckets_per_chunk = max(
            1,
            int(
                buckets_per_chunk
                * min(_CHUNK_GROWTH_FACTOR, seconds / (monotonic() - start_time))
            ),
        )


class _RewriteResult(NamedTuple):
    outcome: str
    attempts: int
    error: str | None = None
    result: str | None = None
    error_kind: str | None = None
    reply: str | None = None

    @property
    def status(self) -> str:
        return (
            self.outcome
            if self.outcome in ("written", "skipped", "rejected")
            else "failed"
        )


class _IdempotentStore:
    """Reads a task's sources and writes its results, using receipts (marker files) to make task retries idempotent.

    In "add" mode, the result file itself marks completion, and a receipt is written before it only if it took multiple
    attempts. In "replace" mode, a receipt is always written, after the result.
    """

    def __init__(
        self, open_store: FilesFactory, open_receipts: FilesFactory, results: str
    ):
        self.files = open_store()
        self._receipts = open_receipts()
        self.keeps_results = results != "return"
        self._replacing = results == "replace"

    def earlier(self, key: str) -> _RewriteResult | None:
        """Return a "written" outcome if the result is already stored, "store_error" if the lookup fails, else None."""
        receipt_key = self._receipt(key)
        try:
            if not (
                self._receipts.exists(receipt_key)
                if self._replacing
                else self.files.exists(key)
            ):
                return None
            return _RewriteResult(
                "written",
                (
                    int(self._receipts.get(receipt_key))
                    if self._receipts.exists(receipt_key)
                    else 1
                ),
            )
        except (OSError, ValueError) as error:
            return _RewriteResult("store_error", 0, ascii(error))

    def keep(self, key: str, accepted: _RewriteResult) -> _RewriteResult:
        write_receipt = partial(
            self._receipts.put, self._receipt(key), b"%d" % accepted.attempts
        )
        try:
            if accepted.attempts > 1 and not self._replacing:
                write_receipt()
            self.files.put(key, accepted.result.encode())
            if self._replacing:
                write_receipt()
        except OSError as error:
            return accepted._replace(outcome="store_error", error=ascii(error))
        return accepted._replace(result=None)

    @staticmethod
    def _receipt(key: str) -> str:
        digest = hashlib.sha256(key.encode()).hexdigest()
        return f"{digest[:2]}/{digest}"


def _process_partition(
    model: ChatModel,
    options: RewriteOptions,
    tasks: int,
    open_store_access: Callable[[], _IdempotentStore] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process one partition's requests, using its share of the cluster-wide concurrency limit."""
    store = open_store_access() if open_store_access else None
    num_threads = len(
        range(TaskContext.get().partitionId(), options.max_in_flight, tasks)
    )
    remaining_quota = (
        math.inf
        if options.stop_after is None
        else math.ceil(options.stop_after / tasks)
    )
    quota_lock = threading.Lock()

    def process_row(request: dict) -> tuple | None:
        nonlocal remaining_quota
        if remaining_quota <= 0:
            return None
        result = _process_request(model, options, store, request)
        with quota_lock:
            remaining_quota -= result.outcome == "written"
        total_calls = request.get("earlier_calls", 0) + result.attempts
        return (
            request["object_key"],
            request["output_key"],
            *result,
            result.status,
            total_calls,
        )

    with ThreadPoolExecutor(num_threads) as pool:
        for batch in batches:
            requests = batch.to_pylist() if remaining_quota > 0 else []
            rows = [
                row
                for row in (
                    pool.map(process_row, requests)
                    if num_threads > 1
                    else map(process_row, requests)
                )
                if row
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_OUTCOME_ARROW_SCHEMA)


def _process_request(
    model: ChatModel,
    options: RewriteOptions,
    store: _IdempotentStore | None,
    request: dict,
) -> _RewriteResult:
    should_write = store and store.keeps_results
    if should_write and (previous_result := store.earlier(request["output_key"])):
        return previous_result
    try:
        content = (
            request["content"]
            if "content" in request
            else store.files.get(request["object_key"])
        )
    except READ_ERRORS as error:
        return _RewriteResult("read_error", 0, ascii(error))
    try:
        record = json_text.decode(
            content.decode() if isinstance(content, bytes) else content
        )
    except ValueError as error:
        return _RewriteResult(
            "unreadable", 0, f"the document is not valid JSON: {error}"
        )
    result = _call_model_with_retries(model, options, request, record)
    return (
        store.keep(request["output_key"], result)
        if should_write and result.outcome == "written"
        else result
    )


def _call_model_with_retries(
    model: ChatModel, options: RewriteOptions, request: dict, record: Any
) -> _RewriteResult:
    messages = [
        {"role": "system", "content": options.prompt},
        {"role": "user", "content": json_text.encode(record)},
    ]
    build_request = partial(
        ChatRequest, request["object_key"], messages, options.temperature
    )
    attempt = 1
    while True:
        try:
            reply = model.complete(
                build_request(
                    request.get("earlier_calls", 0) + attempt, request.get("context")
                )
            )
            return _validate_reply(reply, attempt, options, record)
        except TransientModelError as error:
            if attempt == options.retry.max_attempts:
                return _RewriteResult(
                    "retries_exhausted", attempt, ascii(error), error_kind=str(error)
                )
        except ModelError as error:
            return _RewriteResult(
                "call_error", attempt, ascii(error), error_kind=str(error)
            )
        except Exception as error:
            # The model is user-supplied code, so any exception it raises must fail only this record.
            return _RewriteResult("call_error", attempt, ascii(error))
        options.retry.wait_after(attempt)
        attempt += 1


def _validate_reply(
    reply: str | None, attempts: int, options: RewriteOptions, source: Any
) -> _RewriteResult:
    build_error_result = partial(
        _RewriteResult, attempts=attempts, reply=reply and json_text.printable(reply)
    )
    try:
        payload = json_text.decode(
            reply and extract_payload(reply, options.keep_inner_fences)
        )
    except ValueError as error:
        return build_error_result(
            "invalid_reply", error=f"the reply is not valid JSON: {error}"
        )
    result = json_text.encode(payload, REWRITE_INDENT)
    if not payload:
        return build_error_result(
            "skipped", error="the reply is an empty value", result=result
        )
    if options.keep_source_names:
        if not isinstance(payload, dict):
            return build_error_result(
                "rejected", error="the reply is not an object", result=result
            )
        if isinstance(source, dict) and (
            missing_fields := [name for name in source if name not in payload]
        ):
            field_names = json_text.printable(", ".join(missing_fields))
            return build_error_result(
                "rejected", error=f"the reply lacks {field_names}", result=result
            )
    return _RewriteResult("written", attempts, None, result)

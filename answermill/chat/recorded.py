"""Replay a log of model calls to reproduce or dry-run a rewrite without incurring API costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from answermill.chat.model import (
    ChatModel,
    ChatRequest,
    ModelError,
    TransientModelError,
)

# Retryable values of `error_kind` in the call log.
RATE_LIMIT = "rate_limit"
API_ERROR = "api_error"
TRANSIENT_ERRORS = (RATE_LIMIT, API_ERROR)


def is_transient(error_kind_col: str = "error_kind") -> Column:
    """Check whether a logged call ended in a transient error. Never returns null."""
    return col(error_kind_col).isin(*TRANSIENT_ERRORS).eqNullSafe(True)


def number_calls(calls: DataFrame, max_call_no: int) -> DataFrame:
    """Deduplicate calls, add a per-document `call_no` ordered by `call_id`, and keep the first `max_call_no`.

    Spark applies the limit within each task before the shuffle, so a hot key does not cause skew.
    """
    call_no = row_number().over(Window.partitionBy("object_key").orderBy("call_id"))
    return (
        calls.distinct()
        .withColumn("call_no", call_no)
        .filter(f"call_no <= {max_call_no}")
    )


class RecordedModel(ChatModel):
    """Replays a document's n-th logged result for its n-th call. The log is distributed to tasks through a join."""

    def __init__(self, calls: DataFrame):
        self._calls = calls.select("object_key", "call_id", "error_kind", "reply")

    def __getstate__(self) -> dict:
        """Exclude the call log DataFrame from pickling; tasks only need each request's context."""
        return {}

    def prepare(self, requests: DataFrame, max_call_no: int) -> DataFrame:
        context_expr = expr(
            "sort_array(collect_list(struct(call_no, error_kind, reply))) AS context"
        )
        calls_by_key = (
            number_calls(self._calls, max_call_no)
            .groupBy("object_key")
            .agg(context_expr)
        )
        return requests.join(calls_by_key, "object_key", "left")

    def complete(self, request: ChatRequest) -> str | None:
        if request.call_no > len(request.context or ()):
            raise LookupError(f"call {request.call_no} was not recorded")
        call = request.context[request.call_no - 1]
        if call["error_kind"] in TRANSIENT_ERRORS:
            raise TransientModelError(call["error_kind"])
        if call["error_kind"] is not None:
            raise ModelError(call["error_kind"])
        return call["reply"]

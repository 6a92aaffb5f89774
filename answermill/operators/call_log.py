"""Reports on the model call log. Rows with the same `call_id` are duplicates and are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, contains, expr, isnull, lit, when, window

from answermill.chat.model import RetryPolicy
from answermill.chat.recorded import API_ERROR, RATE_LIMIT, is_transient, number_calls
from answermill.functions.keys import user_of
from answermill.functions.replies import FENCE, classify_payload, strip_fences
from answermill.functions.strict_json import is_valid_json

_SECONDS_PER_DAY = 86_400


def parse_replies(calls: DataFrame) -> DataFrame:
    """Return each successful call's `payload`, its `verdict`, and whether the reply had a code fence (`had_fence`)."""
    replies = (
        calls.filter("error_kind IS NULL")
        .select("call_id", "object_key", "reply")
        .distinct()
    )
    return replies.withColumn("payload", strip_fences(col("reply"))).select(
        "call_id",
        "object_key",
        contains("reply", lit(FENCE)).eqNullSafe(True).alias("had_fence"),
        classify_payload(col("payload")).alias("verdict"),
        "payload",
    )


def daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, errors, tokens, mean latency and wasted tokens (no usable reply) by UTC day and user."""
    is_usable = isnull("error_kind") & (
        classify_payload(strip_fences(col("reply"))) == "usable"
    )
    call_metrics = calls.select(
        "call_id",
        "object_key",
        "latency_ms",
        expr(
            f"date_from_unix_date(int(floor(unix_seconds(called_at) / {_SECONDS_PER_DAY}))) AS call_date"
        ),
        expr("nvl(prompt_tokens, 0L) + nvl(reply_tokens, 0L) AS tokens"),
        expr("error_kind IS NOT NULL AS failed"),
        is_transient().alias("transient"),
        is_usable.alias("usable"),
    )
    return (
        call_metrics.distinct()
        .groupBy("call_date", user_of())
        .agg(
            expr("count(*) AS calls"),
            expr("count(DISTINCT object_key) AS documents"),
            expr("count_if(transient) AS transient_errors"),
            expr("count_if(failed AND NOT transient) AS other_errors"),
            expr("sum(tokens) AS tokens"),
            expr("sum(IF(usable, 0, tokens)) AS wasted_tokens"),
            expr("avg(latency_ms) AS mean_latency_ms"),
        )
    )


def hourly_error_rates(calls: DataFrame) -> DataFrame:
    """Count calls and errors by kind per UTC hour. Supports streaming input, with or without a watermark."""
    hourly_counts = (
        calls.select("call_id", "called_at", "error_kind")
        .dropDuplicates(["call_id", "called_at"])
        .groupBy(window("called_at", "1 hour"))
        .agg(
            expr("count(*) AS calls"),
            expr(f"count_if(error_kind = '{RATE_LIMIT}') AS rate_limited"),
            expr(f"count_if(error_kind = '{API_ERROR}') AS api_errors"),
            expr("count(error_kind) AS errors"),
        )
    )
    return hourly_counts.selectExpr(
        *("window.start AS hour_start", "calls", "rate_limited", "api_errors"),
        "errors - rate_limited - api_errors AS other_errors",
        "errors / calls AS error_share",
    )


def get_logged_outcomes(
    documents: DataFrame, calls: DataFrame, max_attempts: int = RetryPolicy.max_attempts
) -> DataFrame:
    """Derive each document's `outcome` and `attempts` from the call log, without repeating the run."""
    verdict = classify_payload(strip_fences(col("reply")))
    outcome_by_verdict = expr(
        "map('usable', 'written', 'empty', 'skipped', 'invalid', 'invalid_reply')"
    )
    terminal_outcome = when(isnull("error_kind"), outcome_by_verdict[verdict]).when(
        ~is_transient(), "call_error"
    )
    call_summaries = (
        number_calls(
            calls.select("object_key", "call_id", terminal_outcome.alias("ending")),
            max_attempts,
        )
        .groupBy("object_key")
        .agg(
            expr(
                "min(struct(call_no, ending)) FILTER (WHERE ending IS NOT NULL) AS final"
            ),
            expr("max(call_no) AS logged"),
        )
    )
    document_validity = documents.select(
        "object_key", is_valid_json(col("content")).alias("readable")
    )
    return document_validity.join(call_summaries, "object_key", "left").selectExpr(
        "object_key",
        f"""CASE WHEN NOT readable THEN 'unreadable'
                 WHEN final IS NOT NULL THEN final.ending
                 WHEN logged = {max_attempts} THEN 'retries_exhausted'
                 ELSE 'call_error' END AS outcome""",
        f"IF(readable, nvl(final.call_no, least(nvl(logged, 0) + 1, {max_attempts})), 0) AS attempts",
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count documents and their calls by user and outcome."""
    return outcomes.groupBy(user_of(), "outcome").agg(
        expr("count(*) AS documents"), expr("sum(attempts) AS calls")
    )

"""Chat model interface and retry policy used by the rewrite jobs."""

import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame


class ModelError(Exception):
    """Raised when the model returns an error. The message is the model's own error code."""


class TransientModelError(ModelError):
    """A retryable error, such as a rate limit or service failure. No other exception is retried."""


@dataclass(frozen=True)
class ChatRequest:
    """A single model call. `call_no` is 1-based per document, and `context` comes from `ChatModel.prepare`."""

    object_key: str
    messages: list[dict[str, str]]
    temperature: float
    call_no: int = 1
    context: Any = None


class ChatModel(ABC):
    """Base class for chat models. Instances are pickled to the executors and must be thread-safe."""

    def prepare(self, requests: DataFrame, max_call_no: int) -> DataFrame:
        """Optionally join a `context` column onto the requests. Override if the model needs per-document data."""
        return requests

    @abstractmethod
    def complete(self, request: ChatRequest) -> str | None:
        """Return the text of the model's reply."""


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and exponential backoff with jitter for transient errors."""

    max_attempts: int = 6
    min_wait_seconds: float = 1.0
    max_wait_seconds: float = 60.0
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def wait_after(self, attempt: int) -> None:
        max_delay = min(self.max_wait_seconds, self.min_wait_seconds * 2**attempt)
        self.sleep(random.uniform(self.min_wait_seconds, max_delay))


# For models with no rate limit, such as `RecordedModel`.
NO_BACKOFF = RetryPolicy(min_wait_seconds=0, max_wait_seconds=0)

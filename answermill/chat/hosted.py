"""Client for hosted models that expose the chat-completions HTTP API."""

import http.client
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from answermill.chat.model import ChatModel, ChatRequest, TransientModelError

URL_SETTING = "spark.answermill.chat.url"
MODEL_SETTING = "spark.answermill.chat.model"

# The API key is read on the executors so it never appears in a query plan or serialized task.
API_KEY_ENV_VAR = "ANSWERMILL_CHAT_SECRET"

# Retryable HTTP statuses below 500: timeout, conflict and rate limit.
_TRANSIENT_STATUSES = (408, 409, 429)


class ModelNotConfiguredError(LookupError):
    """Raised when the Spark session config does not specify a hosted model."""


@dataclass(frozen=True)
class HostedModel(ChatModel):
    """Posts each request to `url` and returns the first choice's message."""

    url: str
    name: str
    timeout_seconds: float = 120.0
    open_url: Callable = urllib.request.urlopen

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HostedModel":
        """Create a model from the Spark session config."""
        url = spark.conf.get(URL_SETTING, None)
        name = spark.conf.get(MODEL_SETTING, None)
        if not (url and name):
            raise ModelNotConfiguredError(
                f"set {URL_SETTING} and {MODEL_SETTING} to a hosted chat model"
            )
        return cls(url, name)

    def complete(self, request: ChatRequest) -> str | None:
        body = json.dumps(
            {
                "model": self.name,
                "messages": request.messages,
                "temperature": request.temperature,
            }
        )
        http_request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with self.open_url(http_request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code >= 500 or error.code in _TRANSIENT_STATUSES:
                raise TransientModelError(f"HTTP {error.code}") from error
            raise
        except (OSError, http.client.HTTPException) as error:
            raise TransientModelError(str(error)) from error

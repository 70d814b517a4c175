"""Client for the text generation service that produces retention advice from a prompt."""

import hashlib
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Token limit and sampling temperature for all advice requests.
MAX_TOKENS = 300
TEMPERATURE = 0.7

OK = "ok"
FAILED = "failed"
UNAVAILABLE = "unavailable"
FAILURE_NOTICE = "Error generating recommendations"
UNAVAILABLE_NOTICE = "No recommendations: a text service is not configured."

URL_SETTING = "spark.churn.advice.url"
MODEL_SETTING = "spark.churn.advice.model"
API_KEY_ENV_VAR = "CHURN_ADVICE_API_KEY"


class TextService(Protocol):
    """A text generation callable. Implementations must be picklable and thread-safe."""

    def __call__(
        self, system: str, prompt: str, max_tokens: int, temperature: float
    ) -> str: ...


class Reply(NamedTuple):
    recommendations: str
    status: str


def ask(service: TextService | None, system: str, prompt: str) -> Reply:
    """Call the service once. Advice is optional, so return a fallback message if the service is missing or fails."""
    if service is None:
        return Reply(UNAVAILABLE_NOTICE, UNAVAILABLE)
    try:
        return Reply(
            service(
                system, prompt, max_tokens=MAX_TOKENS, temperature=TEMPERATURE
            ).strip(),
            OK,
        )
    except Exception as error:
        return Reply(f"{FAILURE_NOTICE}: {error}", FAILED)


def get_service_identity(service: TextService) -> str:
    """Return the key for a service's cached replies: its ``identity``, or a hash of its pickled code and state."""
    return (
        getattr(service, "identity", None)
        or hashlib.sha256(cloudpickle.dumps(service)).hexdigest()
    )


@dataclass(frozen=True)
class HostedService:
    """A client for a hosted model behind a chat-completions endpoint.

    The API key is read from ``CHURN_ADVICE_API_KEY`` in the calling process, so it never appears in plans or logs.
    """

    url: str
    model: str
    timeout_seconds: float = 15
    attempts: int = 3
    backoff_seconds: float = 1
    send: Callable = urllib.request.urlopen

    @property
    def identity(self) -> str:
        return f"{self.model} at {self.url}"

    def __call__(
        self, system: str, prompt: str, max_tokens: int, temperature: float
    ) -> str:
        messages = [
            {"role": "system", "content": system},
            {"role": "user", "content": prompt},
        ]
        body = {
            "model": self.model,
            "messages": messages,
            "max_tokens": max_tokens,
            "temperature": temperature,
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            headers["Authorization"] = f"Bearer {api_key}"
        response = self._post(
            urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        )
        return response["choices"][0]["message"]["content"]

    def _post(self, request: urllib.request.Request, attempt: int = 1) -> dict:
        """Send the request, retrying network errors, rate limits and server errors with exponential backoff."""
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except OSError as error:
            is_non_retryable = (
                isinstance(error, urllib.error.HTTPError)
                and error.code != 429
                and error.code < 500
            )
            if is_non_retryable or attempt >= self.attempts:
                raise
        time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return self._post(request, attempt + 1)


def get_configured_service(spark: SparkSession) -> HostedService | None:
    """Return the hosted service configured on the session, or ``None`` if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    return HostedService(url, spark.conf.get(MODEL_SETTING)) if url else None

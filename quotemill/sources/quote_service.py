"""Client for fetching a symbol's monthly history from the quote service. This code runs inside Spark tasks."""

import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from quotemill.functions.answers import RATE_LIMIT_PATTERN, SERIES_KEY
from quotemill.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# A service takes a request, which has at least a ``symbol``, and the API key. It returns a body and an
# error, either of which may be None.
QuoteService = Callable[[Mapping[str, Any], str], tuple[str | None, str | None]]

# The API function for monthly history, and the pattern for the retry delay in a rate-limit response.
MONTHLY_FUNCTION = "TIME_SERIES_MONTHLY"
RETRY_AFTER_PATTERN = r"(\d+) seconds"


def _download(url: str, timeout: float) -> str:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read().decode("utf-8", errors="replace")


@dataclass
class HttpQuoteService:
    """HTTP client for the service at ``url``. Each task has its own copy and waits ``interval`` seconds per request.

    Timeouts, server errors and rate-limit responses are retried, up to ``attempts`` tries in total. The last
    result is returned as is; validation is left to the load job.
    """

    url: str
    interval: float
    attempts: int = 3
    timeout: float = 30.0
    longest_wait: float = 300.0
    download: Callable[[str, float], str] = _download
    sleep: Callable[[float], None] = time.sleep

    def __call__(
        self, request: Mapping[str, Any], api_key: str
    ) -> tuple[str | None, str | None]:
        params = {
            "function": MONTHLY_FUNCTION,
            "symbol": request["symbol"],
            "apikey": api_key,
        }
        url = f"{self.url}?{urllib.parse.urlencode(params)}"
        retry_delay = 0.0
        for attempt in range(self.attempts):
            # Sleep before the request rather than after it, so a restarted task cannot send a burst.
            self.sleep(max(self.interval, min(retry_delay, self.longest_wait)))
            body, error, retry_delay = self._ask(url, backoff=2.0 ** (attempt + 1))
            if retry_delay is None:
                break
        return body, error

    def _ask(
        self, url: str, backoff: float
    ) -> tuple[str | None, str | None, float | None]:
        """Send one request and return the body, error and retry delay. The delay is None if the result is final."""
        try:
            body = self.download(url, self.timeout)
        except urllib.error.HTTPError as exc:
            return (
                None,
                f"http_{exc.code}",
                backoff if exc.code == 429 or exc.code >= 500 else None,
            )
        except OSError as exc:
            # Record only the exception type: the message may contain the URL, which includes the API key.
            return None, type(exc).__name__, backoff
        if SERIES_KEY in body or not re.search(RATE_LIMIT_PATTERN, body):
            return body, None, None
        retry_after_match = re.search(RETRY_AFTER_PATTERN, body)
        return body, None, float(retry_after_match[1]) if retry_after_match else 60.0

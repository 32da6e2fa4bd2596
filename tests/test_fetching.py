"""Tests for fetching quotes with network calls stubbed out. The API key and all responses are fake."""

import functools
import urllib.error

import pytest

from quotemill import schemas
from quotemill.jobs import fetch
from quotemill.sources.landing import read_landed
from quotemill.sources.quote_service import HttpQuoteService
from tests.support import make_api_response, day, create_df, collect_sorted_rows

API_KEY = "made up/key"
TODAY = day("2024-03-01")
VALID_RESPONSE = make_api_response({"2024-01-31": "8"})


def requests(spark, symbols):
    return create_df(spark, [(symbol,) for symbol in symbols], "symbol string")


def landed(spark, folder):
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            read_landed(spark, str(folder)), "symbol", "body", "error"
        )
    }


def test_fetch_isolates_request_failures_and_redacts_api_key(spark, tmp_path):
    def fake_service(request, access_key):
        if request["symbol"] == "DOWN":
            raise ConnectionError("no route to /query?apikey=made+up%2Fkey")
        return (
            f"bad key {access_key}"
            if request["symbol"] == "ECHO"
            else f" {request['symbol']}\n"
        ), None

    assert (
        fetch.fetch_quotes(
            requests(spark, ["a ", "DOWN", "ECHO"]),
            fake_service,
            API_KEY,
            str(tmp_path),
            TODAY,
        )
        == 3
    )
    assert landed(spark, tmp_path) == {
        "a ": (" a \n", None),
        "DOWN": (None, "ConnectionError: no route to /query?apikey=[redacted]"),
        "ECHO": ("bad key [redacted]", None),
    }
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "process_date=2024-03-01"
    ]


def test_interrupted_fetch_resumes_with_remaining_symbols(spark, tmp_path, monkeypatch):
    symbols_df = requests(spark, [f"S{n}" for n in range(20)])
    original_land = fetch.land

    def land_and_interrupt(payloads_df, folder):
        original_land(payloads_df, folder)
        raise InterruptedError

    monkeypatch.setattr(fetch, "land", land_and_interrupt)
    with pytest.raises(InterruptedError):
        fetch.fetch_quotes(
            symbols_df,
            lambda *_: ("first", None),
            API_KEY,
            str(tmp_path),
            TODAY,
            wave_size=10,
        )
    monkeypatch.undo()
    first_run_count = len(landed(spark, tmp_path))
    assert 0 < first_run_count < 20

    resume_fetch = functools.partial(
        fetch.fetch_quotes,
        symbols_df,
        lambda *_: (VALID_RESPONSE, None),
        API_KEY,
        str(tmp_path),
        TODAY,
    )
    assert resume_fetch() == 20 - first_run_count
    assert (
        read_landed(spark, str(tmp_path)).count() == len(landed(spark, tmp_path)) == 20
    )
    assert resume_fetch() == 0
    assert resume_fetch(retry_unusable=True) == first_run_count


def simulate_request(outcomes):
    """Send one request with downloads stubbed to return or raise each outcome in turn; return (result, delays, urls)."""
    delays, urls, outcomes = [], [], iter(outcomes)

    def fake_download(url, timeout):
        urls.append(url)
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    service = HttpQuoteService(
        "https://quotes.example/query",
        interval=3.0,
        download=fake_download,
        sleep=delays.append,
    )
    return service({"symbol": "A&B"}, API_KEY), delays, urls


def make_http_error(code):
    return urllib.error.HTTPError(
        f"https://quotes.example/query?apikey={API_KEY}", code, "refused", None, None
    )


def test_http_service_rate_limits_and_url_encodes_requests():
    result, delays, urls = simulate_request([VALID_RESPONSE])
    assert (result, delays) == ((VALID_RESPONSE, None), [3.0])
    assert urls == [
        "https://quotes.example/query?function=TIME_SERIES_MONTHLY&symbol=A%26B&apikey=made+up%2Fkey"
    ]


def test_http_service_retries_only_transient_errors():
    quota_response = '{"message": "request quota used up, ask again in 71 seconds"}'
    assert simulate_request([quota_response, make_http_error(503), VALID_RESPONSE])[
        :2
    ] == ((VALID_RESPONSE, None), [3.0, 71.0, 4.0])
    assert simulate_request([TimeoutError(API_KEY)] * 3)[:2] == (
        (None, "TimeoutError"),
        [3.0, 3.0, 4.0],
    )
    assert simulate_request([make_http_error(403)])[0] == (None, "http_403")
    assert simulate_request(['{"message": "no such symbol"}'])[0] == (
        '{"message": "no such symbol"}',
        None,
    )


def test_live_fetch_runs_on_executors_and_records_errors(spark, tmp_path):
    watchlists_df = create_df(
        spark, [(1, "AAA", None), (2, "AAA", None), (2, None, None)], schemas.WATCHLISTS
    )
    request_count = fetch.fetch_live_quotes(
        watchlists_df,
        "not-an-address",
        API_KEY,
        str(tmp_path),
        TODAY,
        requests_per_minute=60_000,
    )
    body, error = landed(spark, tmp_path)["AAA"]
    assert (request_count, body) == (1, None)
    assert error.startswith("ValueError") and error.endswith("apikey=[redacted]'")

"""Extract step: request each symbol from the quote service and write every response or error to the landing zone."""

import logging
import math
import secrets
import urllib.parse
from collections.abc import Iterator
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.plans.payloads.verdicts import usable_payloads
from quotemill.plans.watchlists.entries import watched_symbols
from quotemill.schemas import PAYLOADS
from quotemill.sources.landing import land, read_landed
from quotemill.sources.quote_service import HttpQuoteService, QuoteService
from quotemill.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

_ANSWERS_PER_BATCH = 64


def _redact_access_key(text: str | None, access_key: str) -> str | None:
    if text is None or not access_key:
        return text
    return text.replace(access_key, "[redacted]").replace(
        urllib.parse.quote_plus(access_key), "[redacted]"
    )


def _fetch_payloads(
    requests: DataFrame, service: QuoteService, access_key: str, process_date: date
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(PAYLOADS))

    def fetch_payload(request: dict) -> dict:
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            body, error = service(request, access_key)
        except Exception as exc:
            body, error = None, f"{type(exc).__name__}: {exc}"
        return {
            "payload_id": secrets.randbits(63),
            "process_date": process_date,
            "symbol": request["symbol"],
            "fetched_at": requested_at,
            "body": _redact_access_key(body, access_key),
            "error": _redact_access_key(error, access_key),
        }

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ANSWERS_PER_BATCH):
                chunk = batch.slice(start, _ANSWERS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [fetch_payload(request) for request in chunk], schema
                )

    return requests.mapInArrow(fetch_batches, PAYLOADS)


def fetch_quotes(
    requests: DataFrame,
    service: QuoteService,
    access_key: str,
    landing: str,
    process_date: date,
    workers: int = 8,
    wave_size: int = 50_000,
    retry_unusable: bool = False,
) -> int:
    """Fetch the symbols not yet in the landing zone for ``process_date`` and return their count.

    ``requests`` has one row per ``symbol``; all of its columns are passed to the service. At most ``workers``
    requests run concurrently. Responses are written in batches of about ``wave_size``, so an interruption loses
    at most one batch. A retried task repeats its requests, but its output is written only once. With
    ``retry_unusable``, symbols that landed without a usable response are fetched again.
    """
    landed_df = read_landed(requests.sparkSession, landing, process_date)
    completed_df = (
        (usable_payloads(landed_df) if retry_unusable else landed_df)
        .select("symbol")
        .distinct()
    )
    pending_df = checkpoint(requests.join(completed_df, "symbol", "left_anti"))
    pending_count = pending_df.count()
    num_waves = math.ceil(pending_count / wave_size)
    for wave in range(num_waves):
        wave_df = pending_df.where(
            pmod(xxhash64("symbol"), lit(num_waves)) == wave
        ).repartition(workers, "symbol")
        land(_fetch_payloads(wave_df, service, access_key, process_date), landing)
        log.info("Landed wave %d of %d for %s.", wave + 1, num_waves, process_date)
    return pending_count


def fetch_live_quotes(
    watchlists: DataFrame,
    url: str,
    access_key: str,
    landing: str,
    process_date: date,
    requests_per_minute: float,
    workers: int = 8,
    retry_unusable: bool = False,
) -> int:
    """Fetch every watchlist symbol from the live service, splitting its rate limit across the workers."""
    service = HttpQuoteService(url, interval=60 * workers / requests_per_minute)
    requests_per_ten_minutes = max(workers, int(10 * requests_per_minute))
    return fetch_quotes(
        watched_symbols(watchlists),
        service,
        access_key,
        landing,
        process_date,
        workers,
        requests_per_ten_minutes,
        retry_unusable,
    )

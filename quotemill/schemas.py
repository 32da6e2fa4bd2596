"""DDL schemas and column lists shared across the library."""

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = ["date_from", *BAR_VALUE_COLUMNS]

# Sort order for deduplicating the rows of a series: the greatest row is kept.
BAR_ORDER = ["date_from", "close", "open", "high", "low", "volume"]

TYPED_BAR = (
    "date_from date, open double, high double, low double, close double, volume bigint"
)
TEXT_BAR = "date_from string, open string, high string, low string, close string, volume string"

# Input tables.
PAYLOADS = "payload_id bigint, process_date date, symbol string, fetched_at timestamp_ntz, body string, error string"
PAYLOAD_COLUMNS = [field.split()[0] for field in PAYLOADS.split(", ")]
REQUEST_LOG = "payload_id bigint, process_date date, symbol string, fetched_at timestamp_ntz, error string"
PRICE_HISTORY = f"{TEXT_BAR}, process_date string, symbol string"
MONTHLY_BARS = f"symbol string, {TYPED_BAR}"
SYMBOLS = (
    "symbol string, company string, exchange string, sector string, delisted_on date"
)
WATCHLISTS = "list_id bigint, symbol string, added_on date"
SUBSCRIBERS = "list_id bigint, recipient string"

# Tables maintained by the load jobs.
TEXT_SNAPSHOTS = (
    f"{TEXT_BAR}, monthly_variation double, process_date string, symbol string"
)
TYPED_SNAPSHOTS = (
    f"process_date date, symbol string, {TYPED_BAR}, monthly_variation double"
)
SNAPSHOT_SUMMARY = "process_date date, symbol string, row_count bigint, last_date date"

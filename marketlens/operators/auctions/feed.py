"""Schema definitions and validation rules for the auction feeds."""

from pyspark.sql import Column

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.functions.parsing import (
    matches_fully,
    parse_amount,
    parse_decimal,
    parse_iso_timestamp,
)

# Each run requests every security type from both feeds, with a fixed lookback for results.
FEEDS = ("auctioned", "upcoming")
SECURITY_TYPES = ("Bill", "Note", "Bond", "TIPS", "FRN")
RESULT_LOOKBACK_DAYS = 720
RESPONSES_PER_RUN = len(FEEDS) * len(SECURITY_TYPES)
HTTP_OK = 200

# Regexes that a record's term and CUSIP must fully match. A newline in a term is only allowed
# after the unit.
VALIDATION_PATTERNS = {
    "term": r"[^\n]+-(Week|Day|Year)(?s:.*)",
    "cusip": r"[A-Za-z0-9]{9}",
}

RUN_KEY = ("issuer", "fetched_at")
RESPONSE_KEY = (*RUN_KEY, "feed", "request_type")

# Maps each output column to its source JSON field and parser.
FIELDS = {
    "type": ("type", as_column),
    "term": ("term", as_column),
    "reopening": ("reopening", as_column),
    "cusip": ("cusip", as_column),
    "offering_amount": ("offeringAmount", parse_amount),
    "announcement_date": ("announcementDate", parse_iso_timestamp),
    "auction_date": ("auctionDate", parse_iso_timestamp),
    "issue_date": ("issueDate", parse_iso_timestamp),
    "high_yield": ("highYield", parse_decimal),
    "high_discount_margin": ("highDiscountMargin", parse_decimal),
    "interest_rate": ("interestRate", parse_decimal),
    "high_price": ("highPrice", parse_decimal),
}

# Columns stored alongside the raw JSON blob in each feed's snapshot table.
_SECURITY_COLUMNS = ("type", "term", "reopening", "cusip")
RESULT_COLUMNS = ("high_yield", "high_discount_margin", "interest_rate", "high_price")
TABLE_COLUMNS = {
    "auctioned": (*_SECURITY_COLUMNS, "issue_date", *RESULT_COLUMNS),
    "upcoming": (
        *_SECURITY_COLUMNS,
        "offering_amount",
        "announcement_date",
        "auction_date",
        "issue_date",
    ),
}


def is_invalid(field: str, value: ColumnOrName) -> Column:
    """Return whether a term or CUSIP fails validation. Null input returns null and so passes."""
    return ~matches_fully(value, VALIDATION_PATTERNS[field])

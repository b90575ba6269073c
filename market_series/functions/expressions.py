"""Spark SQL expression builders for row-level logic. Arguments are column names or expressions."""

import datetime
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from market_series.parameters import PRICE_TOLERANCE, validate_days

SECONDS_PER_DAY = 86_400


def named_exprs(**expressions: str) -> list[Column]:
    """Convert `name="SQL"` pairs to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def horizon_column(days: int | Column) -> Column:
    """Return the forecast horizon as an int column. Ints are validated; columns must be valid."""
    if not isinstance(days, Column):
        validate_days(days)
    return F.lit(days).cast("int")


def date_literal(day: datetime.date | None) -> str:
    """Return a SQL date literal, or a typed null for None."""
    return "CAST(NULL AS DATE)" if day is None else f"DATE '{day.isoformat()}'"


def sql_literal(value: datetime.date | int | None) -> str:
    """Return an integer, date or timestamp SQL literal. Timestamps must be timezone-aware."""
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, datetime.date):
        return date_literal(value)
    return "NULL" if value is None else f"{value}L"


def nan_to_null(value: str) -> str:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every price."""
    return f"nanvl(CAST({value} AS DOUBLE), NULL)"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(INT(floor(unix_seconds({ts}) / {SECONDS_PER_DAY})))"


def truncate_to_minute(ts: str) -> str:
    """Truncate a timestamp to the start of its minute."""
    return f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), 60))"


def normalize_ticker(ticker: str) -> str:
    """Trim and uppercase a user-entered ticker, returning null if it is blank.

    Only ASCII letters are uppercased: `upper` would also convert others, such as the German sharp s
    to 'SS', and could match a symbol that the user did not enter.
    """
    trimmed = rf"btrim({ticker}, ' \t\r\n')"
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    return f"nullif(translate({trimmed}, '{lower}', '{upper}'), '')"


def classify_candle(flat_within: str = "0") -> str:
    """Classify a candle as up, down or flat, or null if `open` or `close` is null."""
    return f"""CASE WHEN abs(close - open) <= {flat_within} THEN 'flat'
                    WHEN close > open THEN 'up'
                    WHEN close <= open THEN 'down' END"""


def price_direction(price: str, previous: str) -> str:
    """Classify a price change as up or down. An unchanged price counts as up."""
    return f"CASE WHEN {price} >= {previous} THEN 'up' WHEN {price} < {previous} THEN 'down' END"


def exceeds_with_tolerance(value: str, threshold: str, scale: str) -> str:
    """Check if `value` exceeds `threshold` by more than a float tolerance relative to `scale`."""
    return f"{value} - {threshold} > {PRICE_TOLERANCE} * abs({scale})"


def band_breach_side(price: str) -> str:
    """Return 'above' or 'below' if a price is outside the row's Bollinger bands, otherwise null."""
    return f"""CASE WHEN {exceeds_with_tolerance(price, "bb_upper", "bb_mid")} THEN 'above'
                    WHEN {exceeds_with_tolerance("bb_lower", price, "bb_mid")} THEN 'below' END"""


def earliest_non_null(value: str) -> str:
    """Build an aggregate that returns the non-null value with the earliest `date`."""
    return f"min_by({value}, date) FILTER (WHERE {value} IS NOT NULL)"


def latest_non_null(value: str) -> str:
    """Build an aggregate that returns the non-null value with the latest `date`."""
    return f"max_by({value}, date) FILTER (WHERE {value} IS NOT NULL)"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a number in fixed-point notation without thousands separators, or 'n/a' if null."""
    return f"IF({value} IS NULL, 'n/a', format_string('%.{decimals}f', {value}))"

"""Detect ticks that breach the previous trading day's Bollinger bands."""

from pyspark.sql import DataFrame

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY, TICKS
from market_series.operators import ticks
from market_series.operators.indicators import add_bollinger_bands
from market_series.operators.skew import HotKeys

ALERT_KEY = ("symbol", "date", "side")


def get_effective_bands(bars: DataFrame) -> DataFrame:
    """Return each bar's bands, effective after `bar_date` through `until` (open-ended if null)."""
    return add_bollinger_bands(bars).selectExpr(
        "symbol",
        "date AS bar_date",
        f"lead(date) OVER {DAILY.ordered} AS until",
        "bb_mid",
        "bb_upper",
        "bb_lower",
    )


def detect_breaches(feed: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the first breach time and the most extreme price per symbol, UTC day and side."""
    dated_ticks = ticks.with_date(ticks.filter_priced(feed))
    first_day, last_day = map(
        sql.date_literal, dated_ticks.selectExpr("min(date)", "max(date)").first()
    )
    active_bands = bands.filter(
        f"bar_date < {last_day} AND (until >= {first_day} OR until IS NULL)"
    )
    daily_bands = (
        dated_ticks.select("symbol", "date")
        .distinct()
        .join(active_bands, "symbol")
        .filter("bar_date < date AND (until >= date OR until IS NULL)")
    )
    ticks_with_bands = HotKeys.find(dated_ticks).join(
        dated_ticks, daily_bands, ["symbol", "date"], TICKS.order
    )
    classified_ticks = ticks_with_bands.selectExpr(
        "symbol",
        "date",
        f"{sql.band_breach_side('price')} AS side",
        "ts AS first_ts",
        "price AS extreme_price",
    )
    return merge_alerts(classified_ticks.filter("side IS NOT NULL"))


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts with the same symbol, day and side. Duplicates do not affect the result."""
    extreme_sql = "IF(side = 'above', max(extreme_price), min(extreme_price))"
    return alerts.groupBy(*ALERT_KEY).agg(
        *named_exprs(first_ts="min(first_ts)", extreme_price=extreme_sql)
    )

"""As-of lookups of a symbol's latest close on a given date."""

from pyspark.sql import DataFrame

from market_series.functions.series import DAILY, Series
from market_series.operators.bars import conform_bars
from market_series.operators.partitioning import distribute
from market_series.operators.skew import HotKeys

# Orders bars and lookups together, with each lookup sorted after the bar of the same date.
_TIMELINE = Series(("symbol",), ("date", "is_lookup"))


def get_closes_as_of(lookup_dates: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest `close` on or before each distinct `symbol, date` in `lookup_dates`.

    The result also includes the symbol's `last_close`, which is all that a null date gets. Lookups
    are unioned and sorted with the bars, which processes n + m rows instead of a range join's n * m.
    Duplicate bars do not affect the result, so `bars` need not be deduplicated.
    """
    lookups = lookup_dates.selectExpr("symbol", "date", "true AS is_lookup").distinct()
    closes = (
        conform_bars(bars)
        .filter("close IS NOT NULL")
        .selectExpr("symbol", "date", "false AS is_lookup", "close")
    )
    hot_keys = HotKeys.find(closes)
    events = hot_keys.collapse(closes, DAILY.identity).unionByName(
        lookups, allowMissingColumns=True
    )
    return (
        distribute(events, n_rows=hot_keys.n_rows)
        .selectExpr(
            *lookups.columns,
            f"last(close, true) OVER {_TIMELINE.so_far} AS close",
            f"last(close, true) OVER {_TIMELINE.whole} AS last_close",
        )
        .filter("is_lookup")
        .drop("is_lookup")
    )

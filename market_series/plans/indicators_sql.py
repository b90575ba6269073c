"""DuckDB reference SQL for the indicator queries, using plain sliding window frames."""

from market_series.plans.bars_sql import CLEAN_BARS, VALUE_COLUMNS

INDICATORS = ("ma50", "ma200", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def unfilled_indicators_sql(
    source: str, order_column: str = "date", price_column: str = "close"
) -> str:
    """Build SQL that adds all indicators and intermediate RSI columns to the `source` query."""
    return f"""
    SELECT *,
           avg({price_column}) OVER (series ROWS 49 PRECEDING) AS ma50,
           avg({price_column}) OVER (series ROWS 199 PRECEDING) AS ma200,
           if(place >= 14, avg(gain) OVER (series ROWS 13 PRECEDING), NULL) AS avg_gain,
           if(place >= 14, avg(loss) OVER (series ROWS 13 PRECEDING), NULL) AS avg_loss,
           if(avg_gain + avg_loss > 0, 100 * avg_gain / (avg_gain + avg_loss), 50) AS rsi,
           avg({price_column}) OVER (series ROWS 19 PRECEDING) AS bb_mid,
           coalesce(list_stddev_samp(list({price_column}) OVER (series ROWS 19 PRECEDING)), 0) AS bb_std,
           bb_mid + 2 * bb_std AS bb_upper,
           bb_mid - 2 * bb_std AS bb_lower
    FROM (
        SELECT *,
               row_number() OVER steps AS place,
               {price_column} - lag({price_column}) OVER steps AS delta,
               if(delta > 0, delta, 0) AS gain,
               if(delta < 0, -delta, 0) AS loss
        FROM ({source})
        WINDOW steps AS (PARTITION BY symbol ORDER BY {order_column})
    )
    WINDOW series AS (PARTITION BY symbol ORDER BY {order_column})
    """


def forward_fill_sql(columns: tuple[str, ...], order_column: str = "date") -> str:
    """Build a select list that forward-fills `columns` and replaces leading nulls with 0."""
    window = f"(PARTITION BY symbol ORDER BY {order_column})"
    return ", ".join(
        f"coalesce(last({c} IGNORE NULLS) OVER {window}, 0) AS {c}" for c in columns
    )


UNFILLED_INDICATORS = unfilled_indicators_sql(CLEAN_BARS)

MOVING_AVERAGES = (
    f"SELECT symbol, date, close, ma50, ma200 FROM ({UNFILLED_INDICATORS})"
)

RELATIVE_STRENGTH = f"""
SELECT symbol, date, delta, gain, loss, avg_gain, avg_loss, rsi FROM ({UNFILLED_INDICATORS})
"""

BOLLINGER_BANDS = f"""
SELECT symbol, date, bb_mid, bb_std, bb_upper, bb_lower FROM ({UNFILLED_INDICATORS})
"""

FILLED_BARS = (
    f"SELECT symbol, date, {forward_fill_sql(VALUE_COLUMNS)} FROM ({CLEAN_BARS})"
)

ENRICHED_BARS = f"SELECT symbol, date, {forward_fill_sql(VALUE_COLUMNS + INDICATORS)} FROM ({UNFILLED_INDICATORS})"

LAST_ENRICHED_BAR = f"""
SELECT * FROM ({ENRICHED_BARS}) QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

LATEST_INDICATORS = f"""
SELECT symbol, date, close, {", ".join(INDICATORS)} FROM ({LAST_ENRICHED_BAR})
"""

WEEKLY_BARS = f"""
SELECT symbol,
       date_trunc('week', date)::DATE AS week_start,
       count(*) AS n_bars,
       arg_min(open, date) AS open,
       max(high) AS high,
       min(low) AS low,
       arg_max(close, date) AS close,
       sum(volume) AS volume
FROM ({CLEAN_BARS})
GROUP BY ALL
"""

WEEKLY_INDICATORS = f"""
SELECT symbol, week_start, n_bars,
       {forward_fill_sql(("open", "high", "low", "close", "volume"), "week_start")},
       {forward_fill_sql(("ma50", "ma200", "rsi", "bb_upper", "bb_lower"), "week_start")}
FROM ({unfilled_indicators_sql(WEEKLY_BARS, "week_start")})
"""

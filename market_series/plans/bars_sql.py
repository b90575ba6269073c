"""DuckDB reference SQL for the bar queries, over views named after the input tables."""

VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in VALUE_COLUMNS
)

CLEAN_BARS = f"SELECT DISTINCT symbol, date, {NAN_TO_NULL_COLUMNS} FROM daily_bars"

PERIOD_STARTS = """
SELECT period,
       coalesce(((SELECT max(date) FROM daily_bars) - to_months(n))::DATE, '-infinity') AS start
FROM (VALUES ('6mo', 6), ('1y', 12), ('2y', 24), ('5y', 60), ('max', NULL)) AS months(period, n)
"""

BARS_BY_PERIOD = f"""
SELECT symbol, period, bars.* EXCLUDE (symbol)
FROM ({CLEAN_BARS}) AS bars JOIN ({PERIOD_STARTS}) ON date >= start
"""

LAST_YEAR_BARS = (
    f"SELECT * EXCLUDE (period) FROM ({BARS_BY_PERIOD}) WHERE period = '1y'"
)

LAST_BAR = f"""
SELECT symbol,
       count(*) OVER history AS n_bars,
       min(date) OVER history AS first_date,
       * EXCLUDE (symbol),
       arg_max(close, date) OVER history AS last_close
FROM ({CLEAN_BARS})
WINDOW history AS (PARTITION BY symbol)
QUALIFY date = max(date) OVER history
"""

BAR_AUDIT = f"""
WITH bars AS (
    SELECT *, date - lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap FROM ({CLEAN_BARS})
)
SELECT symbol,
       count(*) AS n_bars,
       (SELECT count(*) FROM daily_bars WHERE symbol = bars.symbol) - count(*) AS n_copies,
       count(*) FILTER (close IS NULL) AS n_missing_close,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_nonpositive,
       count(*) FILTER (
           low > high OR open > high OR open < low OR close > high OR close < low
       ) AS n_out_of_range,
       max(gap)::INT AS longest_gap_days,
       ((SELECT max(date) FROM daily_bars) - max(date))::INT AS stale_days
FROM bars
GROUP BY symbol
"""

CANDLE_CLASS = """
CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' WHEN close = open THEN 'flat' END
"""

CANDLES = f"""
SELECT symbol, date, open, high, low, close, {CANDLE_CLASS} AS candle FROM ({CLEAN_BARS})
"""

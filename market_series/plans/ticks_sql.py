"""DuckDB SQL for the tick queries, treating each symbol as a single series."""

from market_series.plans.bars_sql import CLEAN_BARS
from market_series.plans.indicators_sql import unfilled_indicators_sql
from market_series.plans.requests_sql import REQUESTS_WITH_SYMBOL

UTC_DATE = "make_timestamp(epoch_us(ts))::DATE"

CLEAN_TICKS = f"SELECT DISTINCT *, {UTC_DATE} AS date FROM ticks WHERE NOT isnan(price)"

TICK_DIRECTIONS = f"""
SELECT symbol, ts, seq, price,
       lag(ts) OVER series AS prev_ts,
       lag(price) OVER series AS prev_price,
       CASE WHEN price >= prev_price THEN 'up' WHEN price < prev_price THEN 'down' END AS direction
FROM ({CLEAN_TICKS})
WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)
"""

RECENT_TICKS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC)::INT AS recency,
       ts, seq, price
FROM ({CLEAN_TICKS})
QUALIFY recency <= 50
"""

TICK_RUNS = f"""
WITH moves AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS place,
           place - row_number() OVER (PARTITION BY symbol, direction ORDER BY ts, seq) AS island
    FROM ({TICK_DIRECTIONS})
    WHERE direction IS NOT NULL
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY min(place)) AS run_no,
       direction,
       count(*) AS n_moves,
       arg_min(prev_ts, place) AS start_ts,
       arg_max(ts, place) AS end_ts,
       arg_min(prev_price, place) AS start_price,
       arg_max(price, place) AS end_price
FROM moves
GROUP BY symbol, direction, island
"""

OHLCV_AGGREGATES = """
first(price ORDER BY ts, seq) AS open,
max(price) AS high,
min(price) AS low,
last(price ORDER BY ts, seq) AS close,
sum(coalesce(quantity, 0))::DOUBLE AS volume,
count(*) AS n_ticks
"""

DAILY_BARS_FROM_TICKS = (
    f"SELECT symbol, date, {OHLCV_AGGREGATES} FROM ({CLEAN_TICKS}) GROUP BY ALL"
)

TICK_INDICATORS = f"""
SELECT symbol, ts, seq, price, ma50, ma200, rsi, bb_upper, bb_lower
FROM ({unfilled_indicators_sql(CLEAN_TICKS, "ts, seq", "price")})
"""

REQUEST_QUOTES = f"""
WITH quotes AS (SELECT symbol, ts, arg_max(price, seq) AS price FROM ({CLEAN_TICKS}) GROUP BY ALL)
SELECT request_id, asked.symbol, ts AS quote_ts, price AS quote_price,
       coalesce(investment, 10000) / nullif(price, 0) AS shares
FROM ({REQUESTS_WITH_SYMBOL}) AS asked
ASOF LEFT JOIN quotes ON asked.symbol = quotes.symbol AND requested_at >= ts
"""

TICK_BAR_RECONCILIATION = f"""
WITH traded AS ({CLEAN_TICKS}),
stored AS (SELECT *, 1 AS bar FROM ({CLEAN_BARS}) WHERE date IN (SELECT date FROM traded))
SELECT symbol, date,
       CASE WHEN count(price) = 0 THEN 'bar_only'
            WHEN count(bar) = 0 THEN 'ticks_only' ELSE 'both' END AS status,
       count(price) AS n_ticks,
       last(price ORDER BY ts, seq) AS tick_close,
       max(close) AS bar_close,
       count(*) FILTER (price > high OR price < low) AS n_outside
FROM traded FULL JOIN stored USING (symbol, date)
GROUP BY symbol, date
"""

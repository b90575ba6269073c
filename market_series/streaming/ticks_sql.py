"""DuckDB SQL for the expected contents of the live tick views after all ticks are processed."""

from market_series.plans.bars_sql import CANDLE_CLASS
from market_series.plans.indicators_sql import BOLLINGER_BANDS
from market_series.plans.portfolios_sql import HOLDING_VALUES
from market_series.plans.ticks_sql import (
    OHLCV_AGGREGATES,
    CLEAN_TICKS,
    RECENT_TICKS,
    UTC_DATE,
)

TICKER_VIEW = f"""
SELECT *,
       CASE price >= lag(price) OVER (PARTITION BY symbol ORDER BY ts, seq)
            WHEN true THEN 'up' WHEN false THEN 'down' END AS direction
FROM ({RECENT_TICKS})
"""

ARCHIVE_INVENTORY = f"""
SELECT symbol, {UTC_DATE} AS date,
       count(*) FILTER (priced) AS n_archived,
       count(*) FILTER (NOT priced) AS n_quarantined,
       min(ts) FILTER (priced) AS first_ts,
       max(ts) FILTER (priced) AS last_ts
FROM (SELECT DISTINCT *, coalesce(NOT isnan(price), false) AS priced FROM ticks)
GROUP BY ALL
"""

MINUTE_CANDLES = f"""
SELECT *, {CANDLE_CLASS} AS candle
FROM (SELECT symbol, date_trunc('minute', ts) AS minute_start, {OHLCV_AGGREGATES}
      FROM ({CLEAN_TICKS})
      GROUP BY ALL)
"""

BAND_ALERTS = f"""
WITH judged AS (
    SELECT traded.*,
           CASE WHEN price - bb_upper > 1e-9 * abs(bb_mid) THEN 'above'
                WHEN bb_lower - price > 1e-9 * abs(bb_mid) THEN 'below' END AS side
    FROM ({CLEAN_TICKS}) AS traded
    ASOF JOIN ({BOLLINGER_BANDS}) AS bands
        ON traded.symbol = bands.symbol AND traded.date > bands.date
)
SELECT symbol, date, side, min(ts) AS first_ts,
       if(side = 'above', max(price), min(price)) AS extreme_price
FROM judged
WHERE side IS NOT NULL
GROUP BY symbol, date, side
"""

LIVE_PORTFOLIO_VALUES = f"""
SELECT user_id,
       count(*) AS n_holdings,
       count(price) AS n_live,
       sum(shares * coalesce(price, last_close)) AS portfolio_value,
       max(ts) AS latest_ts
FROM ({HOLDING_VALUES}) LEFT JOIN (SELECT * FROM ({RECENT_TICKS}) WHERE recency = 1) USING (symbol)
WHERE shares IS NOT NULL
GROUP BY user_id
"""

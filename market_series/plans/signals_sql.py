"""DuckDB SQL for the signal queries."""

from market_series.plans.bars_sql import CLEAN_BARS
from market_series.plans.indicators_sql import UNFILLED_INDICATORS

CROSSOVERS = f"""
WITH sided AS (
    SELECT *, if(ma50 > ma200, 'golden', 'death') AS crossing
    FROM ({UNFILLED_INDICATORS})
    WHERE abs(ma50 - ma200) > 1e-9 * abs(ma200)
)
SELECT symbol, date, crossing, close, ma50, ma200
FROM sided
QUALIFY crossing != lag(crossing) OVER (PARTITION BY symbol ORDER BY date)
"""

RSI_EPISODES = f"""
WITH zoned AS (
    SELECT *,
           CASE WHEN rsi > 70.000001 THEN 'overbought'
                WHEN rsi < 29.999999 THEN 'oversold' END AS zone,
           max(date) OVER (PARTITION BY symbol) AS last_date
    FROM ({UNFILLED_INDICATORS})
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS island
    FROM zoned
    WHERE zone IS NOT NULL
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS n_bars,
       if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi,
       max(date) = max(last_date) AS ongoing
FROM islands
GROUP BY symbol, zone, island
"""

BAND_BREAKOUTS = f"""
SELECT symbol, date,
       CASE WHEN close - bb_upper > 1e-9 * abs(bb_mid) THEN 'above'
            WHEN bb_lower - close > 1e-9 * abs(bb_mid) THEN 'below' END AS side,
       close, bb_upper, bb_lower,
       lead(close, 7) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1
           AS forward_return
FROM ({UNFILLED_INDICATORS})
QUALIFY side IS NOT NULL
"""

MARKET_BREADTH = f"""
SELECT date,
       count(*) AS n_symbols,
       count(*) FILTER (delta > 0) AS n_up,
       count(*) FILTER (delta < 0) AS n_down,
       count(*) FILTER (close - ma50 > 1e-9 * abs(ma50)) AS n_above_ma50,
       count(*) FILTER (close - ma200 > 1e-9 * abs(ma200)) AS n_above_ma200,
       avg(rsi) AS mean_rsi
FROM ({UNFILLED_INDICATORS})
WHERE close IS NOT NULL
GROUP BY date
"""

CROSSOVER_BACKTEST = f"""
WITH prices AS (
    SELECT symbol, arg_min(close, date) AS first_price, arg_max(close, date) AS final_price
    FROM ({CLEAN_BARS})
    WHERE close > 0
    GROUP BY symbol
),
trades AS (
    SELECT * FROM ({CROSSOVERS})
    WHERE close > 0
    QUALIFY crossing != lag(crossing, 1, 'death') OVER (PARTITION BY symbol ORDER BY date)
),
purchases AS (
    SELECT symbol, close AS paid, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS received
    FROM trades
    QUALIFY crossing = 'golden'
)
SELECT symbol,
       count(paid) AS n_buys,
       10000 * coalesce(product(coalesce(received, final_price) / paid), 1) AS strategy_value,
       10000 * final_price / first_price AS hold_value
FROM prices LEFT JOIN purchases USING (symbol)
GROUP BY symbol, first_price, final_price
"""

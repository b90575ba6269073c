"""DuckDB reference SQL for portfolio valuation and risk."""

from market_series.plans.bars_sql import LAST_YEAR_BARS, CLEAN_BARS

NON_NULL_CLOSES = (
    f"SELECT symbol, date, close FROM ({CLEAN_BARS}) WHERE close IS NOT NULL"
)

HOLDING_VALUES = f"""
WITH priced AS (
    SELECT holding_id, user_id, symbol, investment,
           arg_max(close, date) FILTER (date <= bought_on) AS purchase_close,
           arg_max(close, date) AS last_close
    FROM holdings LEFT JOIN ({NON_NULL_CLOSES}) USING (symbol)
    GROUP BY ALL
)
SELECT holding_id, user_id, symbol, purchase_close,
       if(investment > 0 AND purchase_close > 0, investment / purchase_close, NULL) AS shares,
       last_close,
       shares * last_close AS current_value
FROM priced
"""

PORTFOLIO_HISTORY = f"""
WITH active AS (
    SELECT holdings.*, shares, date
    FROM holdings
    JOIN ({HOLDING_VALUES}) USING (holding_id)
    JOIN (SELECT DISTINCT date FROM daily_bars) ON date >= bought_on
    WHERE shares IS NOT NULL
)
SELECT user_id, active.date,
       count(*) AS n_holdings,
       sum(investment)::DOUBLE AS invested,
       sum(shares * close) AS portfolio_value
FROM active
ASOF JOIN ({NON_NULL_CLOSES}) AS closes ON active.symbol = closes.symbol AND active.date >= closes.date
GROUP BY ALL
"""

PORTFOLIO_RISK = f"""
WITH moves AS (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS change
    FROM ({NON_NULL_CLOSES}) WHERE close > 0
),
gains AS (
    SELECT user_id, date, count(*) AS n_holdings, sum(current_value) AS value,
           sum(current_value * coalesce(change, 0)) AS gain
    FROM ({HOLDING_VALUES})
    JOIN (SELECT DISTINCT date FROM ({LAST_YEAR_BARS})) ON shares IS NOT NULL
    LEFT JOIN moves USING (symbol, date)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY gain)
              <= ceil(count(*) OVER (PARTITION BY user_id) / 20) AS in_tail
    FROM gains
)
SELECT user_id, max(n_holdings) AS n_holdings, max(value) AS current_value, count(*) AS n_days,
       stddev_samp(gain) AS gain_std,
       -max(gain) FILTER (in_tail) AS value_at_risk,
       -avg(gain) FILTER (in_tail) AS expected_shortfall
FROM ranked
GROUP BY user_id
"""

"""DuckDB SQL for the trend queries."""

from market_series.plans.bars_sql import BARS_BY_PERIOD, CLEAN_BARS


def trend_lines_sql(source: str, keys: str) -> str:
    """Build SQL that fits a trend line to each series with a close in the `source` query."""
    return f"""
    SELECT {keys},
           count(*) AS n_bars,
           count(close) AS n_train,
           if(count(close) = 1, 0, regr_slope(close, t)) AS slope,
           if(count(close) = 1, max(close), regr_intercept(close, t)) AS intercept,
           max(date) AS last_date,
           arg_max(close, date) AS last_close
    FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY date) - 1 AS t FROM ({source}))
    GROUP BY {keys}
    HAVING count(close) > 0
    """


TIME_INDEX = f"""
SELECT symbol, date, close, (row_number() OVER (PARTITION BY symbol ORDER BY date) - 1)::INT AS t
FROM ({CLEAN_BARS})
"""

LINES_PER_SYMBOL = trend_lines_sql(CLEAN_BARS, "symbol")
LINES_PER_PERIOD = trend_lines_sql(BARS_BY_PERIOD, "symbol, period")

TREND_FIT = (
    f"SELECT symbol, n_bars, n_train, slope, intercept FROM ({LINES_PER_SYMBOL})"
)

TREND_FORECAST = f"""
SELECT symbol, step, last_date + step AS date,
       intercept + slope * (n_bars - 1 + step) AS predicted_close,
       50::DOUBLE AS rsi
FROM (SELECT *, unnest(generate_series(1, 7))::INT AS step FROM ({LINES_PER_SYMBOL}))
"""

TREND_BY_PERIOD = f"""
SELECT symbol, period, n_bars, slope, intercept, intercept + slope * (n_bars + 6) AS predicted_close
FROM ({LINES_PER_PERIOD})
"""

PERIOD_CHOICE = f"""
WITH stepped AS (
    SELECT *, 8 - row_number() OVER (PARTITION BY symbol, period ORDER BY date DESC) AS step
    FROM ({BARS_BY_PERIOD})
),
errors AS (
    SELECT symbol, period,
           sqrt(avg((intercept + slope * (n_bars - 1 + step) - close) ** 2)) AS rmse
    FROM ({trend_lines_sql("SELECT * FROM stepped WHERE step < 1", "symbol, period")})
    JOIN stepped USING (symbol, period)
    WHERE step >= 1 AND close IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, period, rmse,
       row_number() OVER (
           PARTITION BY symbol
           ORDER BY rmse > lowest + 1e-6, list_position(['6mo', '1y', '2y', '5y', 'max'], period)
       ) = 1 AS is_best
FROM (SELECT *, min(rmse) OVER (PARTITION BY symbol) AS lowest FROM errors)
"""

WALK_FORWARD_TREND = f"""
SELECT symbol, date,
       count(close) OVER earlier AS n_train,
       close,
       if(n_train = 1,
          max(close) OVER earlier,
          regr_intercept(close, t) OVER earlier + t * regr_slope(close, t) OVER earlier
       ) AS predicted_close
FROM ({TIME_INDEX})
WINDOW earlier AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY close IS NOT NULL AND n_train > 0
"""

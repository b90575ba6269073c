"""DuckDB SQL for the request queries."""

from market_series.plans.bars_sql import BARS_BY_PERIOD
from market_series.plans.trends_sql import trend_lines_sql

REQUESTS_WITH_SYMBOL = """
SELECT DISTINCT *,
       nullif(translate(trim(ticker, ' ' || chr(9) || chr(10) || chr(13)),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS symbol
FROM analysis_requests
"""

VALIDATED_REQUESTS = f"""
WITH completed AS (
    SELECT request_id, symbol,
           coalesce(period, '1y') AS period,
           coalesce(forecast_days, 7) AS forecast_days,
           coalesce(investment, 10000) AS investment
    FROM ({REQUESTS_WITH_SYMBOL})
),
available AS (SELECT DISTINCT symbol, period, true AS has_bars FROM ({BARS_BY_PERIOD}))
SELECT completed.*,
       CASE WHEN symbol IS NULL THEN 'bad_ticker'
            WHEN period NOT IN ('6mo', '1y', '2y', '5y', 'max') THEN 'bad_period'
            WHEN forecast_days < 1 OR forecast_days > 60 THEN 'bad_days'
            WHEN investment < 1000 THEN 'bad_investment'
            WHEN has_bars THEN 'ok' ELSE 'no_data' END AS status
FROM completed LEFT JOIN available USING (symbol, period)
"""

REQUESTED_BARS = f"""
SELECT * FROM ({BARS_BY_PERIOD})
SEMI JOIN (SELECT * FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok') USING (symbol, period)
"""

MISSING_SYMBOLS = f"""
SELECT symbol,
       count(*) AS n_requests,
       max(requested_at) AS last_requested_at,
       'No data found for ticker: ' || symbol AS message
FROM ({REQUESTS_WITH_SYMBOL})
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM daily_bars)
GROUP BY symbol
"""

_VALID_REQUESTS = f"""
SELECT checked.*, requested_at, make_timestamp(epoch_us(requested_at))::DATE AS day
FROM ({VALIDATED_REQUESTS}) AS checked JOIN ({REQUESTS_WITH_SYMBOL}) USING (request_id)
WHERE status IN ('ok', 'no_data')
"""

_POINT_IN_TIME_BARS = f"""
SELECT request_id, date, if(isnan(close), NULL, close) AS close
FROM ({_VALID_REQUESTS}) JOIN (FROM daily_bars UNION ALL BY NAME FROM bar_updates) USING (symbol)
WHERE coalesce(fetched_at <= requested_at, date < day) AND date >= coalesce(
    (day - to_months(MAP {{'6mo': 6, '1y': 12, '2y': 24, '5y': 60}}[period]))::DATE, '-infinity')
QUALIFY row_number() OVER (
    PARTITION BY request_id, date ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
"""

REPLAYED_REQUESTS = f"""
WITH known AS ({_POINT_IN_TIME_BARS}),
extents AS (SELECT request_id, count(*) AS n_known, max(date) AS based_on FROM known GROUP BY ALL)
SELECT request_id, symbol, coalesce(n_known, 0) AS n_bars, based_on, last_close,
       intercept + slope * (lines.n_bars - 1 + forecast_days) AS predicted_close,
       investment * predicted_close / nullif(last_close, 0) AS portfolio_value
FROM ({_VALID_REQUESTS})
LEFT JOIN extents USING (request_id)
LEFT JOIN ({trend_lines_sql("FROM known", "request_id")}) AS lines USING (request_id)
"""

"""DuckDB reference SQL for the trend analysis job."""

from market_series.plans.requests_sql import VALIDATED_REQUESTS
from market_series.plans.trends_sql import LINES_PER_PERIOD

TREND_RESPONSES = f"""
WITH steps AS (
    SELECT *, unnest(generate_series(1, forecast_days))::INT AS step
    FROM ({VALIDATED_REQUESTS}) JOIN ({LINES_PER_PERIOD}) USING (symbol, period)
    WHERE status = 'ok'
)
SELECT request_id, symbol, period, step, last_date + step AS date,
       intercept + slope * (n_bars - 1 + step) AS predicted_close,
       50::DOUBLE AS rsi,
       investment * predicted_close / nullif(last_close, 0) AS portfolio_value
FROM steps
"""

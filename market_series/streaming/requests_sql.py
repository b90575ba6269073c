"""DuckDB SQL for the expected output of the request stream after all requests are processed."""

from market_series.plans.analysis_sql import TREND_RESPONSES
from market_series.plans.requests_sql import VALIDATED_REQUESTS

REQUEST_OUTCOMES = f"""
SELECT asked.request_id, asked.symbol,
       if(status = 'ok' AND step IS NULL, 'no_close', status) AS status,
       date AS end_date, predicted_close, portfolio_value
FROM ({VALIDATED_REQUESTS}) AS asked
LEFT JOIN ({TREND_RESPONSES}) AS answers
    ON asked.request_id = answers.request_id AND step = forecast_days
"""

"""DuckDB reference SQL for model inputs and supplied models. Multiple regression is not covered."""

from market_series.plans.bars_sql import VALUE_COLUMNS
from market_series.plans.indicators_sql import (
    ENRICHED_BARS,
    INDICATORS,
    LAST_ENRICHED_BAR,
)

FEATURES = "open, high, low, volume, ma50, ma200, rsi, bb_upper, bb_lower"

TRAIN_TEST_SPLIT = f"""
SELECT symbol, date, {FEATURES}, close AS label,
       ('0x' || md5('42|' || symbol || '|' || date::VARCHAR)[:8])::BIGINT < 0.8 * 2 ** 32
           AS is_train
FROM ({ENRICHED_BARS})
"""

NEXT_DAY_TARGET = f"""
SELECT symbol, date, {FEATURES},
       lead(date) OVER (PARTITION BY symbol ORDER BY date) AS target_date,
       lead(close) OVER (PARTITION BY symbol ORDER BY date) AS target_next_close
FROM ({ENRICHED_BARS})
QUALIFY target_date IS NOT NULL
"""

_VALUE_BY_NAME = ", ".join(f"'{name}': {name}" for name in VALUE_COLUMNS + INDICATORS)

SUPPLIED_MODEL_SCORES = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN features IS NULL OR coefficients IS NULL
                     OR intercept IS NULL OR isnan(intercept)
                     OR len(features) != len(coefficients)
                     OR list_count(features) < len(features)
                     OR len([x FOR x IN coefficients IF NOT isnan(x)]) < len(coefficients)
                     THEN 'bad_model'
                WHEN date IS NULL THEN 'no_data' ELSE 'ok' END AS status,
           MAP {{{_VALUE_BY_NAME}}} AS known
    FROM supplied_models LEFT JOIN ({LAST_ENRICHED_BAR}) USING (symbol)
)
SELECT model_id, symbol, status,
       if(status = 'ok', date, NULL) AS based_on,
       if(status = 'ok',
          intercept + coalesce(list_sum([x * known[features[i]] FOR x, i IN coefficients]), 0),
          NULL) AS predicted_close
FROM judged
"""

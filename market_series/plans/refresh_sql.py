"""DuckDB SQL that fully recomputes the contents of the stores after all updates."""

from market_series.plans.bars_sql import NAN_TO_NULL_COLUMNS, VALUE_COLUMNS
from market_series.plans.indicators_sql import (
    INDICATORS,
    forward_fill_sql,
    unfilled_indicators_sql,
)

VERSIONED_BARS = f"""
SELECT symbol, date, {NAN_TO_NULL_COLUMNS}, update_id, fetched_at
FROM (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM bar_updates)
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
"""

MERGED_BARS = f"SELECT * EXCLUDE (fetched_at) FROM ({VERSIONED_BARS})"

REFRESHED_INDICATORS = f"""
SELECT symbol, date, {forward_fill_sql(VALUE_COLUMNS + INDICATORS)} FROM ({unfilled_indicators_sql(MERGED_BARS)})
"""

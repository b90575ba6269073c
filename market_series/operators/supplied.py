"""Scoring and forecasting with caller-supplied linear models, any number per symbol."""

from pyspark.sql import DataFrame

from market_series.operators import forecast, indicators, models
from market_series.operators.skew import HotKeys
from market_series.parameters import MAX_DAYS


def score(supplied_models: DataFrame, bars: DataFrame) -> DataFrame:
    """Assign each model a `status` and apply the valid ones to their symbol's latest bar."""
    joined = _skew_join_by_symbol(
        supplied_models, indicators.compute_latest_indicators(bars), "left"
    )
    status_expr = f"""CASE WHEN NOT {models.IS_VALID_MODEL} THEN 'bad_model'
                      WHEN date IS NULL THEN 'no_data' ELSE 'ok' END"""
    return joined.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "model_id",
        "symbol",
        "status",
        "IF(status = 'ok', date, NULL) AS based_on",
        f"IF(status = 'ok', {models.prediction_by_name_sql(joined)}, NULL) AS predicted_close",
    )


def forecast_supplied_models(
    supplied_models: DataFrame, bars: DataFrame, days: int = MAX_DAYS
) -> DataFrame:
    """Forecast recursively with every valid model, reading each symbol's history only once."""
    origins = forecast.get_forecast_origins(indicators.forward_fill(bars))
    return forecast.roll_forward(
        _skew_join_by_symbol(
            supplied_models.filter(models.IS_VALID_MODEL), origins, "inner"
        ),
        days,
    )


def _skew_join_by_symbol(
    supplied_models: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    return HotKeys.find(supplied_models).join(
        supplied_models, lookup, ["symbol"], ["model_id"], how
    )

"""Generate daily forecasts between training runs, using stored models and the latest bars."""

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import run_concurrently
from market_series.functions import expressions as sql
from market_series.operators import (
    bars,
    forecast,
    indicators,
    next_day,
    portfolio,
    versions,
)
from market_series.parameters import (
    DEFAULT_DAYS,
    DEFAULT_INVESTMENT,
    DEFAULT_PERIOD,
    validate_days,
    validate_investment,
)
from market_series.sources import forecast_csv, schemas
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs

MODELS_DATASET = "next_day_models"


def stored_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    days: int = DEFAULT_DAYS,
    investment: int = DEFAULT_INVESTMENT,
) -> DataFrame:
    """Forecast from stored next-day models on the updated bars, without refitting them.

    `models_dir` is the output directory of `train_models` or `fit_next_day`. If omitted, models are
    first trained on the history, excluding updates, and saved. Writes `forecasts`,
    `portfolio_paths` and `forecast_csv`. A symbol with no bars in the period ('no_data') or no
    model ('no_model') gets a single row with step 0.
    """
    validate_days(days)
    validate_investment(investment)
    market = Market(spark, data_dir, period)
    outputs = Outputs(spark, output_dir)
    if models_dir is None:
        outputs.save(MODELS_DATASET, next_day.fit(market.enriched()))
    model_store = Outputs(spark, models_dir) if models_dir else outputs
    models_df = spark.read.schema(schemas.MODELS).parquet(
        model_store.path(MODELS_DATASET)
    )

    history_df = market.table("daily_bars")
    updates_df = market.table("bar_updates")
    in_period = bars.on_or_after_period_start(
        "date", f"'{period}'", sql.date_literal(market.as_of)
    )
    merged_df = versions.merge_history(
        history_df.filter(in_period), updates_df.filter(in_period)
    )
    origins_df = forecast.get_forecast_origins(indicators.forward_fill(merged_df))
    forecast_df = forecast.roll_forward(origins_df.join(models_df, "symbol"), days)
    portfolio_df = portfolio.add_portfolio_value(forecast_df, investment)

    bar_keys_df = history_df.select("symbol", "date").union(
        versions.get_accepted_updates(updates_df).select("symbol", "date")
    )
    symbols_df = bar_keys_df.groupBy("symbol").agg(
        *sql.named_exprs(has_bars=f"any({in_period})")
    )
    status_expr = (
        "CASE WHEN step > 0 THEN 'ok' WHEN has_bars THEN 'no_model' ELSE 'no_data' END"
    )
    result_df = outputs.save(
        "forecasts",
        symbols_df.join(portfolio_df, "symbol", "left").selectExpr(
            "symbol",
            f"{status_expr} AS status",
            "coalesce(step, 0) AS step",
            "date",
            *forecast.FORECAST_VALUES,
            "portfolio_value",
        ),
    )
    successful_df = result_df.filter("status = 'ok'")
    portfolio_paths_df = successful_df.select(
        "symbol", "step", "date", "predicted_close", "portfolio_value"
    )
    run_concurrently(
        spark,
        lambda: outputs.save("portfolio_paths", portfolio_paths_df),
        lambda: forecast_csv.write_keyed(successful_df, outputs, ["symbol"]),
    )
    return result_df

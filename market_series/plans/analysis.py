"""End-to-end jobs for processing analysis requests.

Models and forecasts are computed once per symbol and period, then joined to all matching
requests.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_series.execution import cached, run_concurrently
from market_series.functions.series import PER_PERIOD
from market_series.functions.series_batches import partition_and_sort
from market_series.operators import (
    bars,
    forecast,
    indicators,
    portfolio,
    reports,
    requests,
    same_day,
    trend,
)
from market_series.parameters import (
    DEFAULT_DAYS,
    DEFAULT_INVESTMENT,
    DEFAULT_PERIOD,
    ENRICHED_VALUE_COLUMNS,
)
from market_series.sources import forecast_csv, schemas
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs

RESPONSE_COLUMNS = ("request_id", "symbol", "period", "step", "date")


def full_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute model metrics, a recursive forecast and a portfolio path for each request.

    Writes `forecasts`, `chart_data` and `sample_predictions` per symbol and period;
    `portfolio_paths`, `forecast_csv` and `reports` per request; and `refused_requests`. Returns
    the portfolio paths.
    """
    return _run_full_history_analysis(
        AnalysisContext.recursive, Market(spark, data_dir), Outputs(spark, output_dir)
    )


def trend_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a lightweight trend forecast and a portfolio path for each request.

    Writes `candles` per symbol and period; `portfolio_paths`, `forecast_csv` and `reports` per
    request; and `refused_requests`. Returns the portfolio paths.
    """
    return _run_full_history_analysis(
        AnalysisContext.trend, Market(spark, data_dir), Outputs(spark, output_dir)
    )


def analyse_ticker(
    spark: SparkSession,
    data_dir: str,
    ticker: str,
    output_dir: str | None = None,
    method: str = "recursive",
    period: str = DEFAULT_PERIOD,
    days: int = DEFAULT_DAYS,
    investment: int = DEFAULT_INVESTMENT,
) -> DataFrame:
    """Analyse one ticker with the 'recursive' or 'trend' method, without a requests table.

    Writes the same outputs as `full_analysis` or `trend_analysis`, respectively.
    """
    methods = {"recursive": AnalysisContext.recursive, "trend": AnalysisContext.trend}
    if method not in methods:
        raise ValueError(f"method must be one of {', '.join(methods)}, not {method!r}")
    request = (
        1,
        None,
        datetime.datetime.now(datetime.UTC),
        ticker,
        period,
        days,
        investment,
    )
    requests_df = spark.createDataFrame(
        [request], schemas.INPUT_SCHEMAS["analysis_requests"]
    )
    symbol = requests.normalize_requests(requests_df).first().symbol
    market = Market(spark, data_dir)
    symbol_bars = market.table("daily_bars").filter(F.col("symbol") == symbol)
    return _run_analysis(
        methods[method], requests_df, symbol_bars, market, Outputs(spark, output_dir)
    )


@dataclass(frozen=True)
class AnalysisContext:
    """Validated requests, requested series, raw bars, as-of date and output store for one run."""

    asked: requests.CheckedRequests
    wanted: DataFrame
    daily_bars: DataFrame
    as_of: datetime.date | None
    outputs: Outputs

    def recursive(self) -> DataFrame:
        """Run the recursive forecast pipeline for `full_analysis`."""
        spark = self.wanted.sparkSession
        save = partial(self.outputs.save, varied=ENRICHED_VALUE_COLUMNS)
        history, series = partition_and_sort(self._cut(self._history()), PER_PERIOD)
        with (
            cached(indicators.add_indicators(history, series)) as enriched,
            cached(same_day.score(enriched, series)) as predictions,
        ):
            model_metrics = same_day.compute_metrics(predictions, PER_PERIOD).drop(
                "n_test"
            )
            fitted_models = self._with_horizon(
                forecast.fit_origin_models(enriched, series)
            )
            origin_models = fitted_models.join(
                model_metrics, list(PER_PERIOD.keys), "left"
            )
            forecasts, _ = run_concurrently(
                spark,
                lambda: save(
                    "forecasts", forecast.roll_forward(origin_models, F.col("horizon"))
                ),
                lambda: self._refuse(
                    requests.validate(self.asked, self.daily_bars, self.as_of)
                ),
            )
            portfolio_paths, *_ = run_concurrently(
                spark,
                lambda: self._answer(
                    forecasts, forecast.FORECAST_VALUES, metrics=("rmse", "r2")
                ),
                lambda: save(
                    "chart_data", forecast.append_forecast(enriched, forecasts, series)
                ),
                lambda: save(
                    "sample_predictions", same_day.sample(predictions, PER_PERIOD)
                ),
            )
        return portfolio_paths

    def trend(self) -> DataFrame:
        """Run the trend forecast pipeline for `trend_analysis`."""
        prices = self._history().drop("adj_close", "volume")
        with (
            cached(self._cut(trend.add_time_index(prices))) as period_bars,
            cached(trend.fit(period_bars, PER_PERIOD)) as trend_lines,
        ):
            forecasts = trend.extrapolate(
                self._with_horizon(trend_lines), F.col("horizon")
            )
            portfolio_paths, *_ = run_concurrently(
                self.wanted.sparkSession,
                lambda: self._answer(forecasts, ("predicted_close", "rsi")),
                lambda: self.outputs.save(
                    "candles", bars.build_candles(period_bars, PER_PERIOD)
                ),
                lambda: self._refuse(
                    requests.with_trend_lines(self.asked, trend_lines)
                ),
            )
        return portfolio_paths

    def _history(self) -> DataFrame:
        return bars.get_requested_history(self.daily_bars, self.wanted, self.as_of)

    def _cut(self, history: DataFrame) -> DataFrame:
        return bars.filter_requested_periods(history, self.wanted, self.as_of)

    def _with_horizon(self, series_models: DataFrame) -> DataFrame:
        return series_models.join(self.wanted, list(PER_PERIOD.keys))

    def _answer(
        self,
        forecasts: DataFrame,
        value_columns: tuple[str, ...],
        metrics: tuple[str, ...] = (),
    ) -> DataFrame:
        """Write a report per request, then derive portfolio paths and CSVs from the saved data."""
        request_reports = requests.join_reports(
            self.asked, reports.build_reports(forecasts, PER_PERIOD.keys)
        )
        steps = reports.explode_lines(
            self.outputs.save("reports", reports.with_text(request_reports))
        )
        portfolio_values = portfolio.add_portfolio_value(steps, "investment")
        columns = (*RESPONSE_COLUMNS, *value_columns, "portfolio_value", *metrics)
        portfolio_paths, _ = run_concurrently(
            self.wanted.sparkSession,
            lambda: self.outputs.save(
                "portfolio_paths", portfolio_values.select(*columns)
            ),
            lambda: forecast_csv.write_keyed(steps, self.outputs, RESPONSE_COLUMNS[:3]),
        )
        return portfolio_paths

    def _refuse(self, validated_requests: DataFrame) -> None:
        rejected_requests = validated_requests.filter("status != 'ok'")
        self.outputs.save(
            "refused_requests",
            rejected_requests.select(*requests.REQUEST_COLUMNS, "status"),
        )


def _run_analysis(
    method: Callable[[AnalysisContext], DataFrame],
    requests_df: DataFrame,
    daily_bars: DataFrame,
    market: Market,
    outputs: Outputs,
) -> DataFrame:
    """Validate the request parameters once and cache the result while `method` runs."""
    validated_requests, as_of = run_concurrently(
        requests_df.sparkSession,
        lambda: requests.check_parameters(requests_df),
        lambda: market.as_of,
    )
    with (
        cached(validated_requests.rows),
        cached(requests.get_requested_series(validated_requests)) as requested_series,
    ):
        return method(
            AnalysisContext(
                validated_requests, requested_series, daily_bars, as_of, outputs
            )
        )


def _run_full_history_analysis(
    method: Callable[[AnalysisContext], DataFrame], market: Market, outputs: Outputs
) -> DataFrame:
    requests_df = market.table("analysis_requests")
    return _run_analysis(
        method, requests_df, market.table("daily_bars"), market, outputs
    )

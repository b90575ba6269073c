"""Check forecast and downstream queries against the brute-force reference implementation."""

from collections import defaultdict
from decimal import Decimal

from market_series.plans import (
    forecasts,
    models_sql,
    portfolios,
    portfolios_sql,
    refresh_sql,
)
from tests.support import brute_force as brute
from tests.support import expected, tables
from tests.support.brute_force import decimals_to_floats, select_columns
from tests.support.compare import assert_rows_equal
from tests.support.expected import FIT_TOLERANCE


def expected_forecasts_by_method(data_dir):
    return {
        "recursive": expected.forecasts(data_dir),
        "trend": expected.trend_forecasts(data_dir),
    }


def test_recursive_forecast(spark, data_dir):
    actual_df = forecasts.recursive_forecast(spark, data_dir)
    assert_rows_equal(
        actual_df,
        expected.build_forecast_rows(data_dir),
        "symbol step",
        **FIT_TOLERANCE,
    )


def test_predict_next_bar(spark, data_dir):
    expected_rows = decimals_to_floats(
        {
            "symbol": symbol,
            **select_columns(forecast[0], "date open high low close adj_close volume"),
        }
        for symbol, forecast in expected.forecasts(data_dir).items()
    )
    assert_rows_equal(
        forecasts.predict_next_bar(spark, data_dir),
        expected_rows,
        "symbol",
        **FIT_TOLERANCE,
    )


def test_tuned_forecast(spark, data_dir):
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir).items():
        pairs = brute.build_next_day_pairs(rows)
        model = brute.fit(
            pairs, "target", penalty=Decimal(10) ** brute.tune_regularization(pairs)[1]
        )
        forecast = brute.forecast_bars(rows, model, 7)
        expected_rows += [
            {"symbol": symbol, **select_columns(bar, expected.FORECAST_COLUMNS)}
            for bar in forecast
        ]
    actual_df = forecasts.tuned_forecast(spark, data_dir)
    assert_rows_equal(
        actual_df, decimals_to_floats(expected_rows), "symbol step", **FIT_TOLERANCE
    )


def test_tuning_reduces_extreme_forecast_returns(spark, sample_dir):
    last_closes = {
        s: float(rows[-1]["close"]) for s, rows in expected.enriched(sample_dir).items()
    }

    def sum_top_decile_abs_returns(query):
        final_rows = query(spark, sample_dir).filter("step = 7").collect()
        abs_returns = [
            abs(r.predicted_close / last_closes[r.symbol] - 1)
            for r in final_rows
            if last_closes[r.symbol]
        ]
        return sum(sorted(abs_returns)[-len(abs_returns) // 10 :])

    assert sum_top_decile_abs_returns(
        forecasts.tuned_forecast
    ) < sum_top_decile_abs_returns(forecasts.recursive_forecast)


def test_published_forecast_accuracy(spark, data_dir):
    updated_bars_sql = f"FROM ({refresh_sql.MERGED_BARS}) WHERE update_id IS NOT NULL AND close IS NOT NULL"
    observed_closes = {
        (b["symbol"], b["date"]): b["close"]
        for b in tables.run_sql(data_dir, updated_bars_sql)
    }
    forecasts_by_method = expected_forecasts_by_method(data_dir)
    forecasts_by_method["no_change"] = {
        symbol: [
            bar | {"predicted_close": brute.last_close(history)}
            for bar in forecasts_by_method["trend"][symbol]
        ]
        for symbol, history in expected.histories(data_dir).items()
    }
    expected_rows = []
    for method, forecasts_by_symbol in forecasts_by_method.items():
        for symbol, forecast in forecasts_by_symbol.items():
            matched_bars = [
                bar for bar in forecast if (symbol, bar["date"]) in observed_closes
            ]
            errors = [
                abs(
                    bar["predicted_close"]
                    - Decimal(observed_closes[symbol, bar["date"]])
                )
                for bar in matched_bars
            ]
            if forecast:
                expected_rows.append(
                    {"symbol": symbol, "method": method, "n_scored": len(errors)}
                )
                expected_rows[-1]["rmse"] = (
                    brute.root_mean_square(errors) if errors else None
                )
                expected_rows[-1]["mae"] = brute.mean(errors) if errors else None
    assert any(row["n_scored"] for row in expected_rows)
    actual_df = forecasts.published_forecast_accuracy(spark, data_dir)
    assert_rows_equal(
        actual_df,
        decimals_to_floats(expected_rows),
        "symbol method",
        relative=1e-7,
        absolute=1e-6,
    )


def test_pooled_next_close(spark, data_dir):
    series = expected.enriched(data_dir).values()
    model = brute.fit(brute.build_pooled_training_set(series), "target")
    expected_rows = decimals_to_floats(
        {
            "symbol": last_bar["symbol"],
            "based_on": last_bar["date"],
            "last_close": last_bar["close"],
            "predicted_close": (
                last_bar["close"] * brute.predict(model, brute.normalize_row(last_bar))
                if last_bar["close"] > 0
                else None
            ),
        }
        for *_, last_bar in series
    )
    assert_rows_equal(
        forecasts.pooled_next_close(spark, data_dir),
        expected_rows,
        "symbol",
        **FIT_TOLERANCE,
    )


def test_supplied_model_forecast(spark, data_dir):
    valid_models_sql = f"""FROM supplied_models SEMI JOIN
                 (FROM ({models_sql.SUPPLIED_MODEL_SCORES}) WHERE status = 'ok') USING (model_id)"""
    expected_rows = []
    for row in tables.run_sql(data_dir, valid_models_sql):
        weights = map(brute.exact, [*row["coefficients"], row["intercept"]])
        model = list(zip([*row["features"], "intercept"], weights, strict=True))
        forecast = brute.forecast_bars(
            expected.enriched(data_dir)[row["symbol"]], model, 60
        )
        columns = "model_id symbol step date open high low close volume"
        expected_rows += [select_columns(row | bar, columns) for bar in forecast]
    actual_df = forecasts.supplied_model_forecast(spark, data_dir)
    assert_rows_equal(
        actual_df, decimals_to_floats(expected_rows), "model_id step", **FIT_TOLERANCE
    )


def test_extend_series(spark, data_dir):
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir).items():
        for index, bar in enumerate(
            brute.add_indicators(rows + expected.forecasts(data_dir)[symbol])
        ):
            relative_change = (bar["close"] - bar["open"]) / max(1, abs(bar["open"]))
            expected_rows.append(
                {
                    "symbol": symbol,
                    "predicted": index >= len(rows),
                    "candle": (
                        "flat"
                        if abs(relative_change) <= 1e-9
                        else "up" if relative_change > 0 else "down"
                    ),
                    **{
                        name: bar[name]
                        for name in (
                            "date",
                            *tables.BAR_VALUE_COLUMNS,
                            *brute.INDICATORS,
                        )
                    },
                }
            )
    actual_df = forecasts.extend_series(spark, data_dir)
    assert_rows_equal(
        actual_df, decimals_to_floats(expected_rows), "symbol date", **FIT_TOLERANCE
    )


def test_rank_forecast_returns(spark, data_dir):
    last_bars = {
        symbol: bars[-1] for symbol, bars in expected.histories(data_dir).items()
    }
    latest_date = max(bar["date"] for bar in last_bars.values())
    expected_rows = []
    for method, forecasts_by_symbol in expected_forecasts_by_method(data_dir).items():
        candidates = [
            {
                "method": method,
                "symbol": symbol,
                "last_close": bar["close"],
                "predicted_close": forecasts_by_symbol[symbol][-1]["predicted_close"],
                "expected_return": forecasts_by_symbol[symbol][-1]["predicted_close"]
                / bar["close"]
                - 1,
            }
            for symbol, bar in last_bars.items()
            if bar["date"] == latest_date and (bar["close"] or 0) > 0
        ]
        candidates.sort(
            key=lambda row: (-round(row["expected_return"], 6), row["symbol"].encode())
        )
        expected_rows += [
            row | {"place": rank} for rank, row in enumerate(candidates[:20], start=1)
        ]
    actual_df = forecasts.rank_forecast_returns(spark, data_dir)
    assert_rows_equal(
        actual_df, decimals_to_floats(expected_rows), "method place", **FIT_TOLERANCE
    )


def test_backtest_forecasts(spark, data_dir):
    expected_rows = []
    for symbol, bars in expected.histories(data_dir).items():
        train_bars, holdout_bars = bars[:-7], bars[-7:]
        if None in (brute.last_close(train_bars), brute.last_close(holdout_bars)):
            continue
        forecasts_by_method = {
            "recursive": brute.recursive_forecast(brute.add_indicators(train_bars)),
            "trend": brute.trend_forecast(train_bars),
            "no_change": [{"predicted_close": brute.last_close(train_bars)}] * 7,
        }
        for method, forecast in forecasts_by_method.items():
            errors = [
                abs(prediction["predicted_close"] - bar["close"])
                for prediction, bar in zip(forecast, holdout_bars, strict=True)
                if bar["close"] is not None
            ]
            metrics = {
                "rmse": brute.root_mean_square(errors),
                "mae": brute.mean(errors),
            }
            expected_rows.append(
                {"symbol": symbol, "method": method, "n_scored": len(errors), **metrics}
            )
    actual_df = forecasts.backtest_forecasts(spark, data_dir)
    assert_rows_equal(
        actual_df, decimals_to_floats(expected_rows), "symbol method", **FIT_TOLERANCE
    )


def test_portfolio_path(spark, data_dir):
    expected_rows = []
    for method, forecasts_by_symbol in expected_forecasts_by_method(data_dir).items():
        for symbol, forecast in forecasts_by_symbol.items():
            last_close = brute.last_close(expected.histories(data_dir)[symbol])
            expected_rows += [
                {
                    "symbol": symbol,
                    "method": method,
                    **select_columns(bar, "step date predicted_close"),
                    "shares": 10_000 / last_close if last_close else None,
                    "portfolio_value": (
                        10_000 / last_close * bar["predicted_close"]
                        if last_close
                        else None
                    ),
                }
                for bar in forecast
            ]
    actual_df = portfolios.portfolio_path(spark, data_dir)
    assert_rows_equal(
        actual_df,
        decimals_to_floats(expected_rows),
        "symbol method step",
        **FIT_TOLERANCE,
    )


def test_user_portfolio_forecast(spark, data_dir):
    holdings_by_user = defaultdict(list)
    for holding in tables.run_sql(data_dir, portfolios_sql.HOLDING_VALUES):
        if holding["shares"] is not None:
            holdings_by_user[holding["user_id"]].append(holding)
    forecasts_by_symbol = expected.forecasts(data_dir)
    expected_rows = [
        {
            "user_id": user_id,
            "step": step,
            "n_holdings": len(holdings),
            "current_value": sum(h["current_value"] for h in holdings),
            "forecast_value": sum(
                h["shares"]
                * float(forecasts_by_symbol[h["symbol"]][step - 1]["predicted_close"])
                for h in holdings
            ),
        }
        for user_id, holdings in holdings_by_user.items()
        for step in range(1, 8)
    ]
    actual_df = portfolios.user_portfolio_forecast(spark, data_dir)
    assert_rows_equal(actual_df, expected_rows, "user_id step", **FIT_TOLERANCE)

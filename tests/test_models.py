"""Tests that compare the model queries with brute-force reference implementations."""

import itertools

import pytest

from market_series.operators import models as model_tables
from market_series.plans import bars_sql, models, ticks, ticks_sql
from tests.support import brute_force as brute
from tests.support import expected
from tests.support.brute_force import FEATURES, decimals_to_floats, compute_target_rmse
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.expected import COEFFICIENT_TOLERANCE, FIT_TOLERANCE


def build_coefficient_rows(rows, label, **keys):
    model = brute.fit(rows, label)
    return [
        {**keys, "term": name, "coefficient": x, "n_train": len(rows)}
        for name, x in model
    ]


def held_out_predictions(data_dir):
    for symbol, rows in expected.enriched(data_dir).items():
        train, test = brute.split(rows)
        model = brute.fit(train, "close")
        yield [
            {
                "symbol": symbol,
                "date": row["date"],
                "label": row["close"],
                "prediction": brute.predict(model, row),
            }
            for row in test
            if train
        ]


def test_assemble_features(spark, data_dir):
    unpacked = [
        brute.select_columns(row, "symbol date label")
        | dict(zip(FEATURES, row["features"], strict=True))
        for row in collect_rows(models.assemble_features(spark, data_dir))
    ]
    assert_rows_equal(
        unpacked,
        models.train_test_split(spark, data_dir).drop("is_train"),
        "symbol date",
    )


def test_fit_same_day(spark, data_dir):
    expected_rows = [
        term
        for symbol, rows in expected.enriched(data_dir).items()
        if (train := brute.split(rows)[0])
        for term in build_coefficient_rows(train, "close", symbol=symbol)
    ]
    actual = models.fit_same_day(spark, data_dir)
    assert_rows_equal(
        actual,
        decimals_to_floats(expected_rows),
        "symbol term",
        **COEFFICIENT_TOLERANCE,
    )


def test_fit_next_day(spark, data_dir):
    expected_rows = [
        term
        for symbol, rows in expected.enriched(data_dir).items()
        for term in build_coefficient_rows(
            brute.build_next_day_pairs(rows), "target", symbol=symbol
        )
    ]
    actual = models.fit_next_day(spark, data_dir)
    assert_rows_equal(
        actual,
        decimals_to_floats(expected_rows),
        "symbol term",
        **COEFFICIENT_TOLERANCE,
    )


def test_score_same_day(spark, data_dir):
    expected_rows = decimals_to_floats(
        itertools.chain.from_iterable(held_out_predictions(data_dir))
    )
    assert_rows_equal(
        models.score_same_day(spark, data_dir),
        expected_rows,
        "symbol date",
        **FIT_TOLERANCE,
    )


def test_sample_predictions(spark, data_dir):
    expected_rows = decimals_to_floats(
        row | {"sample_no": sample_no}
        for rows in held_out_predictions(data_dir)
        for sample_no, row in enumerate(rows[:20], start=1)
    )
    actual = models.sample_predictions(spark, data_dir)
    assert_rows_equal(actual, expected_rows, "symbol sample_no", **FIT_TOLERANCE)


def test_same_day_metrics(spark, data_dir):
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir).items():
        train, test = brute.split(rows)
        if train and test:
            metrics = brute.compute_same_day_metrics(train, test)
            expected_rows.append({"symbol": symbol, "n_test": len(test), **metrics})
    assert_rows_equal(
        models.same_day_metrics(spark, data_dir),
        decimals_to_floats(expected_rows),
        "symbol",
        **FIT_TOLERANCE,
    )


def test_cross_validate_same_day(spark, data_dir):
    expected_rows = []
    for (symbol, rows), fold in itertools.product(
        expected.enriched(data_dir).items(), range(5)
    ):
        train, test = brute.split(rows, fold)
        if train and test:
            sizes = {"n_train": len(train), "n_test": len(test)}
            metrics = brute.compute_same_day_metrics(train, test)
            expected_rows.append({"symbol": symbol, "fold": fold, **sizes, **metrics})
    actual = models.cross_validate_same_day(spark, data_dir)
    assert_rows_equal(
        actual, decimals_to_floats(expected_rows), "symbol fold", **FIT_TOLERANCE
    )


def test_walk_forward_next_day(spark, data_dir):
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir).items():
        train = []
        pairs = brute.build_next_day_pairs(rows)
        for month, month_pairs in itertools.groupby(
            pairs, lambda p: p["target_date"].replace(day=1)
        ):
            test = list(month_pairs)
            if len(train) >= 30:
                expected_rows.append(
                    {
                        "symbol": symbol,
                        "month_start": month,
                        "n_train": len(train),
                        "n_test": len(test),
                        "rmse": compute_target_rmse(brute.fit(train, "target"), test),
                        "no_change_rmse": compute_target_rmse(
                            [("close", 1), ("intercept", 0)], test
                        ),
                    }
                )
            train += test
    actual = models.walk_forward_next_day(spark, data_dir)
    assert_rows_equal(
        actual, decimals_to_floats(expected_rows), "symbol month_start", **FIT_TOLERANCE
    )


def test_tune_next_day_model(spark, data_dir):
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir).items():
        rmse_by_exponent, best_exponent = brute.tune_regularization(
            brute.build_next_day_pairs(rows)
        )
        expected_rows += [
            {
                "symbol": symbol,
                "penalty_exponent": e,
                "rmse": rmse,
                "is_best": e == best_exponent,
            }
            for e, rmse in rmse_by_exponent.items()
        ]
    actual = models.tune_next_day_model(spark, data_dir)
    assert_rows_equal(
        actual,
        decimals_to_floats(expected_rows),
        "symbol penalty_exponent",
        **FIT_TOLERANCE,
    )


def test_fit_pooled_next_day(spark, data_dir):
    pooled_rows = brute.build_pooled_training_set(expected.enriched(data_dir).values())
    actual = models.fit_pooled_next_day(spark, data_dir)
    assert_rows_equal(
        actual,
        decimals_to_floats(build_coefficient_rows(pooled_rows, "target")),
        "term",
        **COEFFICIENT_TOLERANCE,
    )


def test_train_models(spark, data_dir, tmp_path):
    last_year = expected.enriched(data_dir, bars_sql.LAST_YEAR_BARS)
    expected_rows = []
    for symbol in expected.histories(data_dir):
        rows = last_year.get(symbol, [])
        train, test = brute.split(rows)
        model = brute.fit(brute.build_next_day_pairs(rows), "target")
        expected_rows.append(
            {
                "symbol": symbol,
                "status": "ok" if rows else "no_data",
                "n_bars": len(rows),
                "n_train": len(train),
                "n_test": len(test),
                **brute.compute_same_day_metrics(train, test),
                "next_close": brute.predict(model, rows[-1]) if rows else None,
            }
        )
    actual = models.train_models(spark, data_dir, tmp_path)
    assert_rows_equal(
        actual, decimals_to_floats(expected_rows), "symbol", **FIT_TOLERANCE
    )


def test_retraining_overwrites_models_and_stored_models_reproduce_predictions(
    spark, awkward_dir, tmp_path
):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    models.train_models(spark, awkward_dir, tmp_path, period="max")
    report = collect_rows(
        models.train_models(spark, awkward_dir, tmp_path, period="6mo")
    )

    assert read_output("enriched_bars").count() == sum(row["n_bars"] for row in report)
    assert read_output("next_day_models").count() == sum(
        row["status"] == "ok" for row in report
    )
    predictions = read_output("held_out_predictions").select(
        "symbol", "date", "prediction"
    )
    test_df = read_output("enriched_bars").join(predictions, ["symbol", "date"], "semi")
    scored_df = test_df.join(read_output("same_day_models"), "symbol").selectExpr(
        "symbol",
        "date",
        f"{model_tables.prediction_by_name_sql(test_df)} AS prediction",
    )
    assert_rows_equal(scored_df, predictions, "symbol date")


@pytest.mark.parametrize("sliced", [False, True])
def test_fit_next_tick(spark, data_dir, settings, request, sliced):
    features = ("ma50", "ma200", "rsi", "bb_upper", "bb_lower")
    ticks_as_bars_sql = f"""SELECT symbol, row_number() OVER (ORDER BY ts, seq) AS date, price AS close
                  FROM ({ticks_sql.CLEAN_TICKS})"""
    expected_rows = []
    for symbol, rows in expected.enriched(data_dir, ticks_as_bars_sql).items():
        pairs = brute.build_next_day_pairs(rows)
        model = brute.fit(pairs, "target", features)
        has_enough_rows = len(pairs) >= 30
        expected_rows.append(
            {
                "symbol": symbol,
                "n_train": len(pairs),
                "train_rmse": (
                    compute_target_rmse(model, pairs) if has_enough_rows else None
                ),
                "predicted_price": (
                    brute.predict(model, rows[-1]) if has_enough_rows else None
                ),
            }
        )
    if sliced:
        request.getfixturevalue("low_skew_threshold")
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = ticks.fit_next_tick(spark, data_dir)
    assert_rows_equal(
        actual, decimals_to_floats(expected_rows), "symbol", **FIT_TOLERANCE
    )

"""Brute-force reference indicators, regressions and forecasts for one series, at 150-digit precision.

A series is a date-ordered list of dicts with Decimal numeric values. No code is shared with the
library, and at this precision rounding error and ill-conditioning can be ignored.
"""

import datetime
import decimal
import hashlib
import itertools
import math
from collections import defaultdict
from decimal import Decimal

from tests.support.tables import BAR_VALUE_COLUMNS

decimal.getcontext().prec = 150

FEATURES = (
    "open",
    "high",
    "low",
    "volume",
    "ma50",
    "ma200",
    "rsi",
    "bb_upper",
    "bb_lower",
)
INDICATORS = ("ma50", "ma200", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower")
ZERO = Decimal(0)

# As the ridge penalty approaches zero, the fit converges to the minimum-norm least-squares solution.
EPSILON_PENALTY = Decimal("1e-50")


def exact(value):
    """Convert a float to a Decimal via its repr, mapping NaN to None. Other types pass through."""
    if not isinstance(value, float):
        return value
    return None if math.isnan(value) else Decimal(repr(value))


def decimals_to_floats(rows):
    """Return the rows with Decimal values converted to floats."""
    return [
        {k: float(v) if isinstance(v, Decimal) else v for k, v in row.items()}
        for row in rows
    ]


def select_columns(row, columns):
    return {name: row[name] for name in columns.split()}


def group_series_by(rows, *keys):
    """Group already deduplicated rows into one series per key, using tuples for composite keys."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["date"]):
        key = tuple(row[name] for name in keys)
        groups[key if len(keys) > 1 else key[0]].append(
            {k: exact(v) for k, v in row.items()}
        )
    return dict(groups)


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def root_mean_square(errors):
    return mean(error * error for error in errors).sqrt()


def last_close(series):
    return next(
        (bar["close"] for bar in series[::-1] if bar["close"] is not None), None
    )


def compute_latest_indicators(closes):
    """Compute the indicators for the last entry in `closes`, without forward-filling nulls."""
    bb_window = [close for close in closes[-20:] if close is not None]
    bb_mid, bb_std = mean(bb_window), ZERO
    if len(bb_window) > 1:
        bb_std = (
            sum((close - bb_mid) ** 2 for close in bb_window) / (len(bb_window) - 1)
        ).sqrt()
    deltas = [b - a for a, b in itertools.pairwise(closes[-15:]) if None not in (a, b)]
    rsi = Decimal(50)
    if len(closes) >= 14 and any(deltas):
        rsi = 100 * sum(delta for delta in deltas if delta > 0) / sum(map(abs, deltas))
    bands = [None if bb_mid is None else bb_mid + n_std * bb_std for n_std in (2, -2)]
    values = (mean(closes[-50:]), mean(closes[-200:]), rsi, bb_mid, bb_std, *bands)
    return dict(zip(INDICATORS, values, strict=True))


def add_indicators(series):
    closes = [bar["close"] for bar in series]
    filled_row = dict.fromkeys(BAR_VALUE_COLUMNS + INDICATORS, ZERO)
    enriched = []
    for length, bar in enumerate(series, start=1):
        row = bar | compute_latest_indicators(closes[:length])
        filled_row = filled_row | {
            name: value for name, value in row.items() if value is not None
        }
        enriched.append(filled_row)
    return enriched


def fit(rows, label, features=FEATURES, penalty=ZERO):
    """Fit a ridge regression and return (term, coefficient) pairs, with the intercept last."""
    if not rows:
        return [(term, ZERO) for term in (*features, "intercept")]
    means = {name: mean(row[name] for row in rows) for name in (*features, label)}
    centred = {
        name: [row[name] - col_mean for row in rows] for name, col_mean in means.items()
    }
    system = [
        [math.sumprod(centred[a], centred[b]) for b in (*features, label)]
        for a in features
    ]
    for i, equation in enumerate(system):
        equation[i] += penalty * equation[i] + EPSILON_PENALTY
    for i in range(len(system)):
        pivot = [entry / system[i][i] for entry in system[i]]
        system = [
            [a - row[i] * b for a, b in zip(row, pivot, strict=True)] for row in system
        ]
        system[i] = pivot
    slopes = [
        (name, equation[-1]) for name, equation in zip(features, system, strict=True)
    ]
    return [
        *slopes,
        ("intercept", means[label] - sum(means[name] * x for name, x in slopes)),
    ]


def predict(model, row):
    return model[-1][1] + sum(
        weight * row.get(name, ZERO) for name, weight in model[:-1]
    )


def draw(row):
    return int(
        hashlib.md5(f"42|{row['symbol']}|{row['date']}".encode()).hexdigest()[:8], 16
    )


def split(enriched, test_fold=4):
    """Split rows into train and test sets, holding out one of five hash-based folds."""
    train, test = [], []
    for row in enriched:
        (test if draw(row) * 5 // 2**32 == test_fold else train).append(row)
    return train, test


def compute_same_day_metrics(train, test):
    if not (train and test):
        return {"rmse": None, "r2": None}
    model = fit(train, "close")
    close_mean = mean(row["close"] for row in test)
    rmse = root_mean_square(predict(model, row) - row["close"] for row in test)
    close_std = root_mean_square(row["close"] - close_mean for row in test)
    return {"rmse": rmse, "r2": 1 - (rmse / close_std) ** 2 if close_std else None}


def build_next_day_pairs(enriched):
    pairs = itertools.pairwise(enriched)
    return [
        row | {"target": next_row["close"], "target_date": next_row["date"]}
        for row, next_row in pairs
    ]


def compute_target_rmse(model, pairs):
    return root_mean_square(predict(model, pair) - pair["target"] for pair in pairs)


def tune_regularization(pairs):
    """Return the validation RMSE for each penalty exponent, and the best exponent."""
    train = pairs[: len(pairs) * 4 // 5]
    validation = pairs[len(pairs) * 4 // 5 :]
    errors = {
        exponent: compute_target_rmse(
            fit(train, "target", penalty=Decimal(10) ** exponent), validation
        )
        for exponent in range(-4, 1)
        if len(train) >= 30
    }
    best_exponents = (
        exponent
        for exponent, rmse in errors.items()
        if rmse - min(errors.values()) <= 1e-6
    )
    return errors, max(best_exponents, default=0)


def normalize_row(row):
    """Normalize a row for the pooled model: divide prices by the close and log-transform volume."""
    price_columns = {*FEATURES, "target"}.intersection(row) - {"volume", "rsi"}
    non_price_features = {
        "volume": (1 + max(row["volume"], ZERO)).ln(),
        "rsi": row["rsi"],
    }
    return {
        name: row[name] / row["close"] for name in price_columns
    } | non_price_features


def build_pooled_training_set(all_enriched):
    pairs = (
        pair for enriched in all_enriched for pair in build_next_day_pairs(enriched)
    )
    return [normalize_row(pair) for pair in pairs if pair["close"] > 0]


def forecast_bars(enriched, model, days):
    """Forecast the next `days` bars, feeding each prediction back into the model."""
    closes, bar, forecast = [row["close"] for row in enriched], enriched[-1], []
    for step in range(1, days + 1):
        close = predict(
            model,
            {name: bar[name] for name in BAR_VALUE_COLUMNS}
            | compute_latest_indicators(closes),
        )
        low, high = sorted((closes[-1], close))
        bar = {"open": closes[-1], "high": high, "low": low, "volume": bar["volume"]}
        closes.append(close)
        date = enriched[-1]["date"] + datetime.timedelta(days=step)
        bar |= {"step": step, "date": date, **compute_latest_indicators(closes)}
        bar |= dict.fromkeys(("close", "adj_close", "predicted_close"), close)
        forecast.append(bar)
    return forecast


def recursive_forecast(enriched, days=7):
    return forecast_bars(enriched, fit(build_next_day_pairs(enriched), "target"), days)


def trend_forecast(series, days=7):
    rows = [
        bar | {"t": Decimal(t)}
        for t, bar in enumerate(series)
        if bar["close"] is not None
    ]
    trend_model = fit(rows, "close", ["t"])
    return [
        {
            "step": step,
            "date": series[-1]["date"] + datetime.timedelta(days=step),
            "predicted_close": predict(trend_model, {"t": len(series) - 1 + step}),
        }
        for step in range(1, days + 1)
        if rows
    ]

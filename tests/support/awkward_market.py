"""A small market dataset of edge cases. All symbols, prices, users and files are synthetic."""

import datetime
import itertools
import math
import random

from tests.support.tables import BAR_VALUE_COLUMNS, make_timestamp

NAN = math.nan

# Six months earlier there is no 31st, so period starts have to be clamped.
LAST_DAY = datetime.date(2024, 8, 31)

EDGE_CASE_SYMBOLS = ("^A&B=C.X", "a/b %41+'\"", "株価", "007", "", "A_B", "busy")


def build_tables():
    """Return rows by input table name, adding duplicates and shuffling where duplicates are allowed."""
    rng = random.Random(7)
    bars = _make_bars(rng)
    symbols = [*sorted({bar["symbol"] for bar in bars}), "UNKNOWN"]
    return {
        "daily_bars": _with_duplicates(rng, bars),
        "ticks": _with_duplicates(rng, _make_ticks(rng)),
        "bar_updates": _with_duplicates(rng, _make_updates(rng)),
        "bar_files": _make_files(),
        "wide_bars": _with_duplicates(rng, _make_wide_rows()),
        "analysis_requests": _with_duplicates(rng, _make_requests(rng, symbols)),
        "holdings": _make_holdings(rng, symbols),
        "supplied_models": _make_models(),
    }


def _days_ago(days):
    return LAST_DAY - datetime.timedelta(days=days)


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, repeat one row to fill about a third of the table, and shuffle."""
    all_rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 4]] * (len(rows) // 2)
    )
    return rng.sample(all_rows, len(all_rows))


def _random_walk(rng, length, start_price, decimals=2):
    factors = (math.exp(rng.gauss(0, 0.02)) for _ in range(length - 1))
    prices = itertools.accumulate(
        factors, lambda price, factor: price * factor, initial=start_price
    )
    return [round(price, decimals) for price in prices]


def _make_bar(rng, symbol, date, close, max_volume=10**6):
    if close is None or math.isnan(close):
        return {
            "symbol": symbol,
            "date": date,
            **dict.fromkeys(BAR_VALUE_COLUMNS, close),
        }
    open_delta, high_delta, low_delta = (
        round(close * rng.uniform(-0.01, 0.02), 4) for _ in range(3)
    )
    prices = (
        close + open_delta,
        close + high_delta,
        close - low_delta,
        close,
        close * 0.9,
    )
    values = (*(round(price, 4) for price in prices), float(rng.randrange(max_volume)))
    return {
        "symbol": symbol,
        "date": date,
        **dict(zip(BAR_VALUE_COLUMNS, values, strict=True)),
    }


def _make_bars(rng):
    def make_series(symbol, closes, end_days_ago=0, max_volume=10**6):
        day_offsets = itertools.accumulate(
            (rng.choice((1, 1, 1, 3)) for _ in closes), initial=end_days_ago
        )
        return [
            _make_bar(rng, symbol, _days_ago(n), c, max_volume)
            for c, n in zip(closes[::-1], day_offsets)
        ][::-1]

    def make_flat_bars(symbol, closes):
        return [
            bar | dict.fromkeys(BAR_VALUE_COLUMNS, bar["close"])
            for bar in make_series(symbol, closes)
        ]

    sparse_bars = make_series("GAPPY", [None, NAN, *_random_walk(rng, 150, 40), None])
    for bar in rng.sample(sparse_bars, 60):
        bar[rng.choice(BAR_VALUE_COLUMNS)] = rng.choice((None, NAN))
    return [
        *make_series("BUSY", _random_walk(rng, 560, 100)),
        *make_series("DEAR", _random_walk(rng, 45, 600_000)),
        *make_series("PENNY", _random_walk(rng, 120, 0.05, 4), max_volume=10**10),
        *make_series("ENDED", _random_walk(rng, 70, 20), end_days_ago=900),
        *make_series("HALTED", [*_random_walk(rng, 60, 30), *[None] * 205]),
        *make_series(
            "SIGNED",
            [*_random_walk(rng, 70, 5), 0.0, -2.5, *_random_walk(rng, 40, 5), 0.0],
        ),
        *make_series("EMPTY", [None, NAN] * 10),
        *make_series("LATE", [*[None] * 8, 10.0, 11.5]),
        *make_flat_bars("FLAT", [123456.7] * 80),
        *make_flat_bars("STALE", [25.1, 26.4, 24.9, *[25.3] * 230]),
        *make_flat_bars("RISING", [round(10 + 0.1 * n, 1) for n in range(70)]),
        *make_flat_bars("FALLING", [round(90 - 0.3 * n, 1) for n in range(25)]),
        *sparse_bars,
        *(
            bar
            for n in (1, 2, 3, 6, 9, 13, 14, 21)
            for bar in make_series(f"N{n}", _random_walk(rng, n, 50))
        ),
        *(
            bar
            for symbol in EDGE_CASE_SYMBOLS
            for bar in make_series(symbol, _random_walk(rng, 16, 70), end_days_ago=2)
        ),
    ]


def _make_ticks(rng):
    sequence_numbers = iter(rng.sample(range(-(10**6), 10**6), 10**4))

    def make_series(symbol, prices, seconds):
        return [
            (
                symbol,
                make_timestamp(second),
                next(sequence_numbers),
                price,
                rng.choice((None, 1, 100, 2500)),
            )
            for price, second in zip(prices, sorted(seconds), strict=True)
        ]

    # Half of the BUSY ticks share one timestamp; the rest span four days.
    seconds = [3600] * 1500 + [
        rng.randrange(-86_400, 3 * 86_400, 20) for _ in range(1500)
    ]
    prices = [
        rng.choice((p,) * 30 + (None, NAN, 0.0, 10 * p))
        for p in _random_walk(rng, 3000, 100, 0)
    ]
    return [
        *make_series("BUSY", prices, seconds),
        *make_series("FLAT", [123456.7] * 700, range(700)),
        *make_series(
            "GAPPY", _random_walk(rng, 45, 40), [86_399.5 + n / 40 for n in range(45)]
        ),
        *make_series("ENDED", _random_walk(rng, 31, 90), range(31)),
        *make_series("HALTED", [1.0, 500.0], [5, 6]),
        *make_series("NOBARS", _random_walk(rng, 30, 9), range(30)),
        *make_series("N1", [0.0], [0]),
        *make_series("EMPTY", [None, NAN], [-5 * 86_400, 7]),
        *make_series("", [70.0, 71.0, 71.0], [1, 2, 3]),
    ]


def _make_updates(rng):
    keys = [
        ("BUSY", _days_ago(days))
        for days in (-2, -1, 0, 1, 2, 300, 2000)
        for _ in range(4)
    ]
    keys += [
        ("GAPPY", _days_ago(30)),
        ("N1", _days_ago(-1)),
        ("NEW", _days_ago(-1)),
        ("HALTED", _days_ago(100)),
    ]
    keys += [(None, LAST_DAY), ("FLAT", None), (None, None)]
    bars = [
        _make_bar(rng, symbol, date, round(rng.uniform(40, 60), 2))
        for symbol, date in keys
    ]
    bars += [
        _make_bar(rng, "N13", LAST_DAY, None),
        _make_bar(rng, "N21", LAST_DAY, NAN),
    ]
    update_ids = rng.sample(range(1000), len(bars))
    return [
        {"update_id": update_id, "fetched_at": make_timestamp(rng.randrange(3)), **bar}
        for update_id, bar in zip(update_ids, bars, strict=True)
    ]


def _make_files():
    # Synthetic CSV downloads, most of them intentionally malformed.
    numbers = (
        "+1.5 -.5 7. 1E+2 1e999 1.5d 0x10 inf nan NULL null NaN １２ . - 1e 1_0".split()
    )
    dates = (
        "2024-02-29|2023-02-29|2024-13-01|2024-1-05|0000-01-01|2024-03-01T|2024-03-02x|"
        "2024-03-03 23:00:00-04:00| 2024-03-04 |2024-03-05\t|03/06/2024||1500-01-01"
    ).split("|")
    bodies = [
        None,
        "",
        "\n\r\n\n",
        "  \nDate,Close\n2024-01-01,1\n",
        "<html>\n<body>Try later, please</body>\n</html>",
        "date,close\n2024-01-01,1",
        "Date,Open\n2024-01-01,1",
        "Date,Close",
        "\r\n Close , Note,Date,Close\r\n\r\n 2 ,確定,2024-01-01,x\r\n3,,2024-01-01,x\r\n",
        "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-01,1,2,3,4,5,6\n2024-01-02,,,,,,\n",
        "Date,Close\nDate,Close\n2024-01-02,8\n2024-01-03\n2024-01-04,1,2\n \n2024-01-05,9\r",
        "Date,Close\n"
        + "".join(f"2024-05-{n + 1:02},{x}\n" for n, x in enumerate(numbers)),
        "Date,Close\n" + "".join(f"{text},1\n" for text in dates),
    ]
    return [
        (n, "BUSY", make_timestamp(int(n == 8)), body) for n, body in enumerate(bodies)
    ]


def _make_wide_rows():
    headers = [
        "Close_A",
        "Adj Close_A_B",
        None,
        "close_A",
        "Close_",
        "Close",
        "Note_A",
        "Close_A",
    ]
    return [
        (
            1,
            _days_ago(0),
            [*headers, "Volume_ A"],
            [None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0],
        ),
        (1, _days_ago(1), headers, [NAN]),
        (1, _days_ago(2), headers, None),
        (
            2,
            _days_ago(0),
            ["Open_A", "High_A", "Low_A", "Close_A"],
            [1.0, 4.0, 0.5, 2.0],
        ),
        (3, _days_ago(0), None, [1.0]),
        (4, _days_ago(0), [], []),
    ]


def _make_requests(rng, symbols):
    periods = (None, "6mo", "1y", "2y", "5y", "max")
    requests = [
        (s, p, rng.choice((None, 1, 3)), None) for s in symbols for p in ("6mo", "max")
    ]
    requests += [
        (
            rng.choice(("BUSY", " busy\t", "\r\nBusy")),
            rng.choice(periods),
            days,
            1000 * days,
        )
        for days in range(1, 61)
    ]
    requests += [
        (symbol, "1y", 7, 5000)
        for symbol in (None, " \t", "BUSY\xa0", "straße", "x" * 3000)
    ] * 6
    requests += [("BUSY", period, 0, 0) for period in ("", "1Y", " 2y", "10y")]
    requests += [("BUSY", "1y", days, 0) for days in (0, -7, 61, 2**31 - 1)]
    requests += [("BUSY", "1y", 7, amount) for amount in (999, 0, -5, 2**62)]
    seconds = (-(10**6), 0, 3599, 3600, 3600, 86_400, 10**6)
    return [
        (
            request_id,
            rng.choice((None, 1, 2, 3, 4)),
            make_timestamp(rng.choice(seconds)),
            *request,
        )
        for request_id, request in enumerate(requests)
    ]


def _make_holdings(rng, symbols):
    dates = (
        None,
        _days_ago(-40),
        _days_ago(0),
        _days_ago(3),
        _days_ago(45),
        _days_ago(200),
        _days_ago(950),
        _days_ago(5000),
    )
    amounts = (None, 0, -100, 1000, 2500, 2500, 40_000, 40_000)
    return [
        (
            holding_id,
            rng.choice((1, 1, 1, 2, 3, 4, 5, 6)),
            symbol,
            rng.choice(dates),
            rng.choice(amounts),
        )
        for holding_id, symbol in enumerate(symbols * 4 + ["BUSY"] * 60)
    ]


def _make_models():
    valid_models = [
        (["close", "ma50"], [0.7, 0.3], 0.1),
        (
            ["rsi", "bb_std", "bb_mid", "adj_close", "volume"],
            [-0.001, 0.1, 0.5, 0.5, 1e-9],
            0.2,
        ),
        (["open", "open", "MA200", "mood", "date"], [0.5, 0.5, 9.0, 9.0, 9.0], 1.0),
        (["high", "low", "ma200", "bb_upper", "bb_lower"], [0.2] * 5, -0.5),
        ([], [], 4.0),
    ]
    invalid_models = [
        (None, [1.0], 0.0),
        (["close"], None, 0.0),
        (["close"], [1.0, 2.0], 0.0),
        ([None], [1.0], 0.0),
        (["mood"], [None], 0.0),
        (["close"], [NAN], 0.0),
        (["close"], [1.0], None),
        (["close"], [1.0], NAN),
    ]
    rows = [
        (s, *m)
        for s in ("BUSY", "GAPPY", "HALTED", "EMPTY", "N1", "UNKNOWN")
        for m in valid_models
    ]
    rows += [
        (symbol, *model) for symbol in ("BUSY", "UNKNOWN") for model in invalid_models
    ]
    return [(model_id, *row) for model_id, row in enumerate(rows)]

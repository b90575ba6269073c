"""Column names, defaults and limits shared by all jobs."""

# Provider column names and their mapping to bar columns.
PROVIDER_DATE = "Date"
PROVIDER_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
BAR_VALUE_COLUMNS = tuple(PROVIDER_FIELDS.values())
INDICATORS = ("ma50", "ma200", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower")
ENRICHED_VALUE_COLUMNS = BAR_VALUE_COLUMNS + INDICATORS

# Model features. The close is excluded because it is the prediction target.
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

# Indicator settings. Window sizes are in rows, not calendar days.
MA_WINDOWS = {"ma50": 50, "ma200": 200}
RSI_WINDOW = 14
NEUTRAL_RSI = 50.0
BOLLINGER_WINDOW = 20
BOLLINGER_NUM_STD = 2
MAX_WINDOW = max(MA_WINDOWS.values())

# Relative tolerance for comparing computed prices.
PRICE_TOLERANCE = 1e-9

# Train/test split settings for the same-day model.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
SAMPLE_ROWS = 20

# With fewer training rows than this, error metrics are too noisy to be meaningful.
MIN_TRAINING_ROWS = 30

# Allowed values and defaults for request parameters.
PERIOD_MONTHS = {"6mo": 6, "1y": 12, "2y": 24, "5y": 60}
FULL_HISTORY_PERIOD = "max"
PERIODS = (*PERIOD_MONTHS, FULL_HISTORY_PERIOD)
DEFAULT_PERIOD = "1y"
MIN_DAYS = 1
MAX_DAYS = 60
DEFAULT_DAYS = 7
MIN_INVESTMENT = 1_000
DEFAULT_INVESTMENT = 10_000

# Number of points in a symbol's live ticker view.
TICKER_POINTS = 50


def validate_days(days: int) -> None:
    """Raise ValueError if the forecast horizon is outside the supported range."""
    if days not in range(MIN_DAYS, MAX_DAYS + 1):
        raise ValueError(f"days must be from {MIN_DAYS} to {MAX_DAYS}, not {days!r}")


def validate_period(period: str) -> None:
    """Raise ValueError if the history period is not supported."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")


def validate_investment(investment: float) -> None:
    """Raise ValueError if the investment is below the minimum."""
    if not investment >= MIN_INVESTMENT:
        raise ValueError(
            f"investment must be at least {MIN_INVESTMENT}, not {investment!r}"
        )

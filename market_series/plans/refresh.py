"""Incrementally refresh the stored bars, indicators and forecasts from bar updates.

A store is seeded from the history on its first run and only applies updates after that. Every
symbol in the updates is recomputed, whether or not its data changed, so a run that failed between
two table writes can be recovered by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import cached, run_concurrently
from market_series.functions.expressions import named_exprs
from market_series.operators import forecast, indicators, models, versions
from market_series.operators.partitioning import distribute
from market_series.parameters import DEFAULT_DAYS, INDICATORS, validate_days
from market_series.sources import schemas
from market_series.sources.keyed_table import BY_DATE
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs

VERSIONED_BARS_SCHEMA = f"{schemas.BARS}, update_id bigint, fetched_at timestamp"
REJECTED_UPDATES_SCHEMA = f"{schemas.BAR_UPDATES}, reason string"
ENRICHED_BARS_SCHEMA = f"{schemas.BARS}, {schemas.double_fields(INDICATORS)}"
FORECASTS_SCHEMA = (
    "symbol string, step int, based_on date, date date, "
    f"{schemas.double_fields(forecast.FORECAST_VALUES)}, refreshed boolean"
)

# A low estimate, used to approximate the row count from the table size without running a count.
STORED_BYTES_PER_BAR = 10


class BarStore:
    """Stores the unfilled history in `bars` and updates with no bar key in `rejected_updates`."""

    def __init__(self, spark: SparkSession, outputs: Outputs):
        self._spark = spark
        self.bars = outputs.table(
            "bars", VERSIONED_BARS_SCHEMA, versions.BAR_KEY, BY_DATE
        )
        self.quarantine = outputs.table(
            "rejected_updates", REJECTED_UPDATES_SCHEMA, ["update_id"]
        )

    def seed(self, market: Market) -> None:
        """Load the initial market history. The source is not read if the table already exists."""
        if not self.bars.exists():
            self.bars.upsert(market.history())

    def absorb(self, updates_df: DataFrame) -> None:
        """Upsert updates that are newer than the stored bars, and quarantine rejected updates."""
        version_cols = versions.UPDATE_VERSION_COLUMNS
        accepted_df = versions.get_accepted_updates(updates_df)
        latest_df = versions.get_latest_versions(accepted_df, version_cols)
        stored_df = self.bars.read_near(accepted_df)
        run_concurrently(
            self._spark,
            lambda: self.bars.upsert(
                versions.filter_newer_versions(latest_df, stored_df, version_cols)
            ),
            lambda: self.quarantine.upsert(versions.get_rejected_updates(updates_df)),
        )

    def history(self) -> DataFrame:
        """Return the stored bars for all symbols."""
        return self._by_symbol(self.bars.read())

    def touched_history(self, updates_df: DataFrame) -> DataFrame:
        """Return the stored bars for symbols with an accepted update in `updates_df`."""
        updated_symbols_df = versions.get_accepted_updates(updates_df).select("symbol")
        return self._by_symbol(self.bars.read_matching(updated_symbols_df))

    def _by_symbol(self, stored_df: DataFrame) -> DataFrame:
        return distribute(stored_df, n_rows=self.bars.size() // STORED_BYTES_PER_BAR)


class IndicatorStore(BarStore):
    """A bar store that also maintains the enriched bars in `indicators`."""

    def __init__(self, spark: SparkSession, outputs: Outputs):
        super().__init__(spark, outputs)
        self.indicators = outputs.table(
            "indicators", ENRICHED_BARS_SCHEMA, versions.BAR_KEY, BY_DATE
        )

    def seed(self, market: Market) -> None:
        super().seed(market)
        if not self.indicators.exists():
            self.indicators.upsert(indicators.add_indicators(self.history()))

    def absorb(self, updates_df: DataFrame) -> None:
        """Upsert the updates, then recompute each symbol from its earliest updated date onwards."""
        super().absorb(updates_df)
        start_dates_df = (
            versions.get_accepted_updates(updates_df)
            .groupBy("symbol")
            .agg(*named_exprs(since="min(date)"))
        )
        affected_df = self.touched_history(updates_df).join(start_dates_df, "symbol")
        recomputed_df = indicators.add_indicators(
            indicators.trim_to_lookback_since(affected_df, "since")
        )
        self.indicators.upsert(recomputed_df.filter("date >= since"))


class ForecastStore(BarStore):
    """A bar store that also maintains `next_day_models` and their `forecasts`."""

    def __init__(self, spark: SparkSession, outputs: Outputs, days: int = DEFAULT_DAYS):
        validate_days(days)
        super().__init__(spark, outputs)
        self._days = days
        self.models = outputs.table("next_day_models", schemas.MODELS, ["symbol"])
        self.forecasts = outputs.table("forecasts", FORECASTS_SCHEMA, ["symbol"])

    def publish_all(self) -> None:
        """Publish initial models and forecasts for all stored symbols, unless both tables exist."""
        if not (self.models.exists() and self.forecasts.exists()):
            self._publish(self.history(), refreshed=False)

    def absorb(self, updates_df: DataFrame) -> None:
        """Upsert the updates, then retrain the affected symbols and replace their forecasts."""
        super().absorb(updates_df)
        self._publish(self.touched_history(updates_df), refreshed=True)

    def _publish(self, history: DataFrame, refreshed: bool) -> None:
        with cached(
            forecast.fit_origin_models(indicators.add_indicators(history))
        ) as origins_df:
            forecast_df = forecast.roll_forward(origins_df, self._days)
            run_concurrently(
                self._spark,
                lambda: self.models.upsert(
                    origins_df.select("symbol", *models.MODEL_COLUMNS)
                ),
                lambda: self.forecasts.upsert(
                    forecast_df.selectExpr("*", f"{refreshed} AS refreshed")
                ),
            )


def upsert_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched and corrected bars into the stored history.

    Maintains the `bars` and `rejected_updates` tables.
    """
    market = Market(spark, data_dir)
    store = BarStore(spark, Outputs(spark, output_dir))
    store.seed(market)
    store.absorb(market.table("bar_updates"))
    return store.bars.read().drop("fetched_at")


def refresh_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored indicators, recomputing only the symbols that have updates.

    Maintains `indicators` in addition to the tables written by `upsert_bars`.
    """
    market = Market(spark, data_dir)
    store = IndicatorStore(spark, Outputs(spark, output_dir))
    store.seed(market)
    store.absorb(market.table("bar_updates"))
    return store.indicators.read()


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Run the nightly refresh: upsert the latest bars, then retrain and republish affected symbols.

    Maintains `next_day_models` and `forecasts` in addition to the tables written by `upsert_bars`.
    A forecast is marked `refreshed` once its symbol has received an update.
    """
    market = Market(spark, data_dir)
    store = ForecastStore(spark, Outputs(spark, output_dir), days)
    store.seed(market)
    store.publish_all()
    store.absorb(market.table("bar_updates"))
    return store.forecasts.read()

"""Conflict resolution for multiple versions of the same bar.

Versions are ordered by their version columns, most significant first, such as fetch time and then
update ID. The highest version is kept, so the result does not depend on arrival order or batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.operators.bars import conform_bars
from market_series.operators.partitioning import distribute
from market_series.parameters import BAR_VALUE_COLUMNS

BAR_KEY = ("symbol", "date")
UPDATE_VERSION_COLUMNS = ("fetched_at", "update_id")


def get_accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null symbol and date, replacing NaN values with null."""
    valid_updates = updates.filter("symbol IS NOT NULL AND date IS NOT NULL")
    return valid_updates.withColumns(
        {name: F.expr(sql.nan_to_null(name)) for name in BAR_VALUE_COLUMNS}
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null symbol or date, unchanged except for a `reason`."""
    invalid_updates = updates.filter("symbol IS NULL OR date IS NULL").distinct()
    return invalid_updates.selectExpr(
        "*", "IF(symbol IS NULL, 'no_symbol', 'no_date') AS reason"
    )


def get_latest_versions(versions: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return each bar's latest version. Partial aggregation drops older ones before the shuffle."""
    non_key_cols = ", ".join(name for name in versions.columns if name not in BAR_KEY)
    latest_expr = f"max_by(struct({non_key_cols}), struct({', '.join(version_cols)}))"
    return (
        versions.groupBy(*BAR_KEY)
        .agg(*named_exprs(winner=latest_expr))
        .select(*BAR_KEY, "winner.*")
    )


def filter_newer_versions(
    candidates: DataFrame, stored: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Return the candidates whose stored bar is older, unversioned or missing."""
    version_expr = f"struct({', '.join(version_cols)})"
    stored_versions = stored.filter(f"{version_cols[0]} IS NOT NULL").selectExpr(
        *BAR_KEY, f"{version_expr} AS rival"
    )
    # With few candidates, the semi join filters the stored bars during the scan, before any shuffle.
    matching_versions = stored_versions.join(candidates, list(BAR_KEY), "left_semi")
    joined = candidates.join(matching_versions, list(BAR_KEY), "left")
    return joined.filter(f"rival IS NULL OR {version_expr} > rival").drop("rival")


def merge_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert raw updates into raw stored bars, returning one clean bar per symbol and date."""
    all_versions = conform_bars(stored).unionByName(
        get_accepted_updates(updates), allowMissingColumns=True
    )
    return get_latest_versions(all_versions, UPDATE_VERSION_COLUMNS).drop(
        *UPDATE_VERSION_COLUMNS
    )


def merge_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the output of `merge_bars`, partitioned by symbol for time series operations."""
    return distribute(merge_bars(stored, updates))


def consolidate_sources(**sources: DataFrame) -> DataFrame:
    """For each symbol and date, select the entire bar from the first source with a non-null close.

    The first source is the primary: its bars are kept even if no source has a close. Each source
    must have at most one bar per symbol and date. `n_sources`, `min_close` and `max_close` show how
    well the closes agree across sources.
    """
    all_bars, *fallbacks = (
        bars.selectExpr("*", f"{priority} AS rank", f"'{name}' AS source")
        for priority, (name, bars) in enumerate(sources.items())
    )
    for fallback in fallbacks:
        all_bars = all_bars.unionByName(
            fallback.filter("close IS NOT NULL"), allowMissingColumns=True
        )
    close_stats = dict(
        n_sources="INT(count(close))", min_close="min(close)", max_close="max(close)"
    )
    preferred_bar = f"min_by(struct({', '.join(BAR_VALUE_COLUMNS)}, source), struct(close IS NULL, rank))"
    consolidated = all_bars.groupBy(*BAR_KEY).agg(
        *named_exprs(bar=preferred_bar, **close_stats)
    )
    return consolidated.select(*BAR_KEY, "bar.*", *close_stats)

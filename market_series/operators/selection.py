"""Model selection from a small set of candidate hyperparameters per symbol."""

from pyspark.sql import DataFrame

# RMSEs within this tolerance are tied, so floating-point noise does not affect the selection.
RMSE_TOLERANCE = 1e-6


def flag_best_trial(trials: DataFrame, preference: str) -> DataFrame:
    """Flag each symbol's lowest-`rmse` trial as `is_best`, breaking ties by lowest `preference`."""
    symbol_window = "(PARTITION BY symbol)"
    rank_expr = f"IF(rmse <= min(rmse) OVER {symbol_window} + {RMSE_TOLERANCE}, {preference}, NULL)"
    return trials.selectExpr("*", f"{rank_expr} AS _rank").selectExpr(
        *trials.columns, f"_rank <=> min(_rank) OVER {symbol_window} AS is_best"
    )

"""CLI entry point for `python -m market_series` and `spark-submit`."""

from market_series.cli import main

if __name__ == "__main__":
    main()

"""Run a corpus query and save its result. See `python -m market_series.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from market_series.llm import queries
from market_series.session import session_builder
from market_series.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and save the result under its name. Cluster settings come from `spark-submit`."""
    parser = argparse.ArgumentParser(
        "python -m market_series.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="name", metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
            subparser.add_argument("--output-dir", required=True, help="where to write")
    options = parser.parse_args(argv)

    spark = session_builder().appName(f"market-series {options.name}").getOrCreate()
    result_df = getattr(queries, options.name)(spark, options.data_dir)
    Outputs(spark, options.output_dir).save(options.name, result_df).show()


if __name__ == "__main__":
    main()

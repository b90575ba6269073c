"""Command-line interface with one subcommand per query, job and stream.

Each subcommand is named after its function and exposes the function's parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from market_series.plans import (
    analysis,
    bars,
    downloads,
    exports,
    forecasts,
    indicators,
    models,
    portfolios,
    refresh,
    requests,
    signals,
    stored_models,
    ticks,
    trends,
)
from market_series.session import session_builder
from market_series.sources.outputs import Outputs
from market_series.streaming import bars as bar_streams
from market_series.streaming import requests as request_streams
from market_series.streaming import ticks as tick_streams
from market_series.streaming.runner import Pace

MODULES = (
    analysis,
    requests,
    downloads,
    bars,
    indicators,
    signals,
    models,
    trends,
    forecasts,
    stored_models,
    portfolios,
    exports,
    refresh,
    ticks,
    tick_streams,
    bar_streams,
    request_streams,
)

CommandFunction = Callable[..., DataFrame]


def get_commands() -> dict[str, CommandFunction]:
    """Return the functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: func
        for module in MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show its first rows. Cluster settings come from `spark-submit`."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    command = get_commands()[name]
    parameters = inspect.signature(command).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    # Jobs write their own outputs. Query results are saved here if an output directory is given.
    query_output_dir = None if "output_dir" in parameters else options.pop("output_dir")

    spark = session_builder().appName(f"market-series {name}").getOrCreate()
    result_df = command(spark, **options)
    if query_output_dir:
        result_df = Outputs(spark, query_output_dir).save(name, result_df)
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="market-series", description="Price-series analytics."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in get_commands().items():
        doc = inspect.getdoc(command)
        summary = doc.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=doc), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: CommandFunction) -> None:
    parameters = inspect.signature(command).parameters
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output-dir", required="output_dir" in parameters, help="where to write"
    )
    if "pace" in parameters:
        parser.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="bound on a micro-batch"
        )
    for name, parameter in parameters.items():
        if name in ("spark", "data_dir", "output_dir", "pace"):
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int if parameter.annotation is int else str,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )

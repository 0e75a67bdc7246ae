"""Parse command-line arguments, run the selected command and print its result."""

import json
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carebeacon.cli.commands import COMMANDS
from carebeacon.jobs.load_plan import LoadFailedError, LoadReport
from carebeacon.jobs.snapshot import SourceChangedError
from carebeacon.session import build_session
from carebeacon.sources.scratch import scratch_scope
from carebeacon.sources.versions import ConcurrentUpdateError, Version

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a handled error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("carebeacon").setLevel(logging.INFO)
    try:
        with scratch_scope():
            _print_result(COMMANDS[args.command].handler(build_session(), args))
    except (
        LoadFailedError,
        ConcurrentUpdateError,
        SourceChangedError,
        FileNotFoundError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("carebeacon", description="Health-event alerts on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
    return parser


def _print_result(result: object) -> None:
    match result:
        case Version():
            tables = {name: result.paths(name) for name in result.tables}
            print(
                json.dumps({"version": result.number, "tables": tables, **result.notes})
            )
        case LoadReport():
            for file in result.files:
                print(json.dumps(asdict(file)))
            print(json.dumps({"totals": result.totals}))
            result.raise_for_failure()
        case StreamingQuery():
            result.awaitTermination()
        case list():
            for line in result:
                print(line)
        case DataFrame():
            result.show(_MAX_DISPLAY_ROWS, truncate=False)

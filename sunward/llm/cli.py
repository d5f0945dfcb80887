"""Command-line interface for the built-in corpus reports: `python -m sunward.llm`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from sunward.llm import queries
from sunward.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="sunward.llm",
        description="Show or store a report on a training corpus.",
        epilog="\n".join(
            f"{name:20}{inspect.getdoc(report)}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of the reports below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)

    result = reports[args.report](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)

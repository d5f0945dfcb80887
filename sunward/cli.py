"""Command-line interface. Run `python -m sunward`, or `spark-submit` a script that calls `main`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sunward import queries
from sunward.jobs.daily import run_daily
from sunward.jobs.deployment import Environment
from sunward.operators.completion import MODEL_SETTING, configured_model
from sunward.plans.monitoring import run_history
from sunward.session import build_session
from sunward.sources.raw import Sources
from sunward.sources.schemas import SCHEMAS
from sunward.sources.tables import AppendTable
from sunward.streaming.inbox import STREAMS, open_stream

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions in `sunward.queries` that take (spark, data_dir), keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _list(arguments: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    query = get_named_queries()[arguments.name]
    query_kwargs = (
        {"as_of": arguments.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(_create_session(arguments), arguments.data, **query_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _run(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    environment = Environment(
        arguments.environment,
        arguments.root,
        arguments.project,
        arguments.retention_days,
        arguments.attractions,
        arguments.branch,
    )
    sources = Sources(spark, arguments.data, stage_dir=arguments.stage)
    deployment = run_daily(
        sources,
        environment,
        arguments.run_id,
        arguments.recipient,
        configured_model(spark),
    )
    outbox = deployment.outbox.read()
    for message in outbox.where(outbox.run_id == arguments.run_id).toLocalIterator():
        print(
            f"To: {message.recipient}\nSubject: {message.subject}\n\n{message.body}\n"
        )


def _history(arguments: argparse.Namespace) -> None:
    path = Environment(arguments.environment, arguments.root).table("gold", "run_log")[
        "path"
    ]
    log_table = AppendTable(
        build_session(arguments.master, {}), path, SCHEMAS["run_log"]
    )
    run_history(log_table.read(), arguments.as_of).show(100, truncate=60)


def _stream(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    job = open_stream(
        arguments.name,
        Sources(spark, arguments.data),
        arguments.inbox,
        arguments.folder,
    )
    if arguments.every:
        job.start(arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.run_once()
        job.read().show(truncate=60)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master, {MODEL_SETTING: arguments.model} if arguments.model else {}
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--data", required=True, help="the folder of raw tables")
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="a text model: a function from prompt to answer",
    )

    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the UTC time of a report on runs; default: now",
    )

    parser = argparse.ArgumentParser(
        prog="sunward", description="Find vacation spots with PySpark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        handler=_list
    )

    query = commands.add_parser(
        "query",
        parents=[common_parser, as_of_parser],
        help="show or store a query's result",
    )
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the listed queries",
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.set_defaults(handler=_query)

    run = commands.add_parser(
        "run",
        parents=[common_parser],
        help="deploy an environment and do or resume a daily run",
    )
    run.add_argument(
        "--root", required=True, help="the folder that holds the environments"
    )
    run.add_argument(
        "--recipient", required=True, help="who the recommendation is addressed to"
    )
    run.add_argument("--environment", default="prod")
    run.add_argument(
        "--project", default=Environment.project, help="the prefix of the databases"
    )
    run.add_argument(
        "--run-id",
        type=int,
        default=int(f"{datetime.now(UTC):%Y%m%d}"),
        help="default: today's date",
    )
    run.add_argument(
        "--stage",
        help="the folder of configuration files; default: the table stage_files",
    )
    run.add_argument(
        "--branch",
        default=Environment.branch,
        help="the folder of the stage to configure from",
    )
    run.add_argument("--retention-days", type=int, default=Environment.retention_days)
    run.add_argument(
        "--attractions",
        action=argparse.BooleanOptionalAction,
        default=Environment.with_attractions,
    )
    run.set_defaults(handler=_run)

    history = commands.add_parser(
        "history",
        parents=[as_of_parser],
        help="show an environment's own runs of the last day",
    )
    history.add_argument(
        "--root", required=True, help="the folder that holds the environments"
    )
    history.add_argument("--environment", default="prod")
    history.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    history.set_defaults(handler=_history)

    stream = commands.add_parser(
        "stream", parents=[common_parser], help="run or resume a streaming job"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder with a subfolder of arriving files for each feed",
    )
    stream.add_argument(
        "--folder", required=True, help="the folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1440 minutes'; default: run once",
    )
    stream.set_defaults(handler=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.handler(arguments)

"""Command-line interface: one subcommand per named query, plus ``watch`` for live streaming jobs.

A query's keyword arguments become its options, with defaults overridden so that a command runs once
and at the current time. The exit status is 1 if a blocking data quality check fails, or if the
result is a report in which any row has ``passed`` set to false.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from playmart.errors import DataCheckError
from playmart.plans.directory import QUERIES
from playmart.session import build_session, checkpoint
from playmart.streaming.feeds import POLL_INTERVAL
from playmart.streaming.live import LIVE_JOBS, watch

logger = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_HELP = {
    "output_dir": "where the job stores its output; default: a new folder in spark.checkpoint.dir",
    "landing_dir": "a folder of files to read in place of the landed_files table",
    "typed_dir": "the output of the responses_to_* and releases_to_catalog jobs, to use as input",
    "index_dir": "the output of similarity_index_upkeep, to answer from without fitting anything",
}


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(options.pop("local_cores"))
    try:
        if command == "watch":
            _run_watch(spark, **options)
        else:
            _run_query(spark, queries[command], **options)
    except DataCheckError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_query(
    spark: SparkSession, query: Query, show: int, save: str | None, **settings
) -> None:
    result = query(spark, **settings)
    is_report = "passed" in result.columns
    if save:
        result.write.parquet(save)
        result = spark.read.parquet(save)
    elif is_report:
        result = checkpoint(result)
    result.show(show, truncate=40)
    if is_report:
        _raise_on_failed_checks(query.__name__, result)


def _raise_on_failed_checks(name: str, report: DataFrame) -> None:
    total_count, failed_count = report.agg(count("*"), count_if(~col("passed"))).first()
    if not total_count:
        raise DataCheckError(f"{name}: there was nothing to check")
    if failed_count:
        raise DataCheckError(f"{name}: {failed_count} of {total_count} failed")


def _run_watch(spark: SparkSession, interval: str, once: bool, **settings) -> None:
    watch(spark, interval=None if once else interval, **settings).awaitTermination()


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playmart", description="A music analytics warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--local-cores", type=int, help="run here instead of on a cluster"
        )
        return subparser

    for name, query in queries.items():
        _add_query_options(add_command(name, inspect.getdoc(query)), query)
    if queries is QUERIES:
        _add_watch_options(
            add_command("watch", "Run a streaming job on newly landed files.")
        )
    return parser


def _add_watch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=LIVE_JOBS)
    parser.add_argument("--input-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    parser.add_argument("--file-format", default="parquet", choices=["parquet", "json"])
    parser.add_argument(
        "--interval", default=POLL_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument("--once", action="store_true", help="catch up, then stop")
    parser.add_argument("--max-bytes-per-batch", type=int)


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("--data-dir", default=".", help="the folder of input tables")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    defaults = _command_line_defaults()
    for name, parameter in inspect.signature(query).parameters.items():
        if name in defaults:
            parameter = parameter.replace(default=defaults[name])
        if name not in ("spark", "data_dir"):
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_get_argument_options(parameter)
            )


def _command_line_defaults() -> dict[str, object]:
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    time_defaults = {
        "run_time": now,
        "run_date": now.date(),
        "as_of": now,
        "times": [now],
    }
    return {**time_defaults, "reruns": 0, "earlier_exports": [], "earlier_loads": []}


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    """Derive ``add_argument`` options from a type hint: a flag, scalar or list, maybe optional."""
    arg_type = parameter.annotation
    default = parameter.default
    if arg_type is bool:
        return {"action": "store_true"}
    options = {
        "default": default,
        "help": _HELP.get(parameter.name, f"default: {default}"),
    }
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type = typing.get_args(arg_type)[0]
        default_text = (
            "all" if default is None else ", ".join(map(str, default)) or "none"
        )
        options |= {"nargs": "*", "help": f"default: {default_text}"}
    return {**options, "type": _PARSERS.get(arg_type, arg_type)}

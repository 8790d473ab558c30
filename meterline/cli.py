"""Run smart-meter jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from meterline.jobs import Job, find_jobs
from meterline.rules import DEFAULT_RULES, Rules
from meterline.session import build_session
from meterline.sources.tables import Source
from meterline.streaming.alerts import CONSOLE, AlertProcessor


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_CONVERTERS = {
    datetime: instant,
    datetime | None: instant,
    timedelta: seconds,
    Mapping[str, str] | None: json.loads,
    Mapping[str, int] | None: json.loads,
    Source | None: lambda text: Source(**json.loads(text)),
    int: int,
    float: float,
}
_HELP = {
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "output_dir": "folder for the job's tables; by default a new one under spark.checkpoint.dir",
    "every": 'keep running and look for new input this often, such as "1 minute"',
    "source": "JSON object with the table, path, format, options and renames of another source",
    "sink_options": "JSON object of options of the sink",
    "target_options": "JSON object of options of the target",
    "positions": "JSON object with the last sequence number to skip in each shard",
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, value_type: type, default: object
) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_CONVERTERS.get(value_type, str),
        required=default is inspect.Parameter.empty,
        default=default,
        help=_HELP.get(name, "default: %(default)s"),
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in _get_job_parameters(job):
        if parameter.annotation is Rules:
            for rule in fields(Rules):
                _add_option(parser, rule.name, rule.type, rule.default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--result", help="new folder for the result; by default it is previewed"
    )
    parser.set_defaults(run=partial(_run_job, job))


def _run_job(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Rules:
            return Rules(
                **{rule.name: getattr(options, rule.name) for rule in fields(Rules)}
            )
        return getattr(options, parameter.name)

    result_df = job(
        spark,
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in _get_job_parameters(job)
        },
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _add_processor_options(parser: argparse.ArgumentParser) -> None:
    pair_kwargs = {
        "type": pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--source", help="file, folder or pattern of records; none for a broker"
    )
    parser.add_argument(
        "--format", default="parquet", help="Spark data source of the records"
    )
    parser.add_argument("--option", help="option of that data source", **pair_kwargs)
    parser.add_argument(
        "--rename", help="name a source column, such as value=data", **pair_kwargs
    )
    parser.add_argument(
        "--sink", default=CONSOLE, help="folder for the alerts, or console"
    )
    parser.add_argument(
        "--progress-dir", help="folder in which a stream keeps its position"
    )
    parser.add_argument(
        "--threshold", type=float, default=DEFAULT_RULES.alert_threshold
    )
    parser.add_argument("--mode", choices=("streaming", "batch"), default="streaming")
    parser.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    parser.add_argument("--every", help=_HELP["every"])
    parser.set_defaults(run=_run_processor)


def _run_processor(spark: SparkSession, options: argparse.Namespace) -> None:
    source = Source(
        "stream_records",
        options.source,
        options.format,
        dict(options.option),
        dict(options.rename),
    )
    processor = AlertProcessor(source, options.sink, options.threshold)
    if options.mode == "batch":
        processor.run_batch(spark)
    else:
        skip_before = datetime.now(UTC) if options.start == "latest" else None
        processor.start(
            spark, options.progress_dir, skip_before, options.every
        ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and one for the alert processor.

    Job parameters are exposed as command-line options.
    """
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: object) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(handler)
        return subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )

    _add_processor_options(add_command("alert_processor", AlertProcessor))
    for name, job in find_jobs().items():
        _add_job_options(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "alert_processor":
        if options.mode == "streaming" and not options.progress_dir:
            parser.error("streaming mode needs --progress-dir")
        if not options.source and not options.option:
            parser.error(
                "name the records with --source, or a broker with --format and --option"
            )
    options.run(spark or build_session(), options)

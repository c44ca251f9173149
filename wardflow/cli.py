"""Command-line interface. See `python -m wardflow --help`."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.catalog import AREAS, all_jobs, get_area_jobs
from wardflow.cohorts.selection import Criteria
from wardflow.plans.dataset import Source
from wardflow.plans.jobs import full_extract_run, prepare_stay_tables
from wardflow.session import build_session
from wardflow.sources.binding import SchemaError
from wardflow.sources.delimited import write_csv
from wardflow.sources.tables import publish_table, read_table, save_table
from wardflow.sources.views import sql_over_views
from wardflow.streaming.runs import StreamConfig

WRITERS = {"parquet": save_table, "csv": write_csv, "catalog": publish_table}


class UsageError(ValueError):
    """Raised when the arguments do not match the selected job's signature."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
    except (SchemaError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _cmd_list(_: argparse.Namespace) -> None:
    for area in (*AREAS, "studies", "incremental", "streaming"):
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_prepare(options: argparse.Namespace) -> None:
    _show(
        prepare_stay_tables(
            _get_session(options), _build_source(options), options.output
        )
    )


def _cmd_extract(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    source = _build_source(options)
    _show(full_extract_run(spark, source, options.output, **_criteria_kwargs(options)))


def _cmd_run(options: argparse.Namespace) -> None:
    job = _batch_jobs()[options.job]
    signature = inspect.signature(job)
    job_kwargs = {
        name: _parse_value(text) for name, text in options.set
    } | _criteria_kwargs(options)
    job_writes_output = (
        "output" in signature.parameters and options.output and not options.format
    )
    if job_writes_output:
        job_kwargs["output"] = options.output
    try:
        signature.bind(None, options.source, **job_kwargs)
    except TypeError as error:
        raise UsageError(f"{options.job}: {error}") from error
    result = job(_get_session(options), _build_source(options), **job_kwargs)
    if job_writes_output:
        _show(result)
    else:
        _write_or_show(result, options)


def _cmd_sql(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    tables = {name: read_table(spark, path) for name, path in options.view}
    _write_or_show(sql_over_views(spark, tables, options.statement), options)


def _cmd_stream(options: argparse.Namespace) -> None:
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    partition_period = (
        timedelta(days=options.period_days) if options.period_days else None
    )
    config = StreamConfig(
        options.feeds,
        options.output,
        options.files_per_batch,
        trigger_interval,
        partition_period,
    )
    get_area_jobs("streaming")[options.job](
        _get_session(options), _build_source(options), config
    )


def _batch_jobs() -> dict:
    return all_jobs() | get_area_jobs("studies") | get_area_jobs("incremental")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _build_source(options: argparse.Namespace) -> Source:
    return Source(
        options.source, *(getattr(options, field.name) for field in fields(Source)[1:])
    )


def _criteria_kwargs(options: argparse.Namespace) -> dict[str, Criteria]:
    cli_values = {
        field.name: getattr(options, field.name) for field in fields(Criteria)
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return {"criteria": Criteria(**overrides)} if overrides else {}


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        WRITERS[options.format or "parquet"](result, options.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(truncate=40)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    """Parse a value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardflow", description="Prepare intensive-care records."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    cohort_parser = argparse.ArgumentParser(add_help=False)
    for field in fields(Criteria):
        flag = "--" + field.name.replace("_", "-")
        cohort_parser.add_argument(
            flag, type=field.type, help=f"cohort criterion (default {field.default})"
        )
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--static-table", help="ready-made table to select cohorts from"
    )
    source_parser.add_argument(
        "--lookback-hours", type=float, help="reach of a stay for earlier labs"
    )
    for flag, help_text in (
        ("--one-item-per-label", "clean only the highest item of each label"),
        ("--keep-unitless", "keep readings without a unit in hourly results"),
    ):
        source_parser.add_argument(flag, action="store_true", help=help_text)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="where to store the result; without it, show a few rows"
    )
    output_parser.add_argument(
        "--format", choices=WRITERS, help="how to store it (default: the job's own)"
    )
    source_help = "folder of raw tables, or catalog:DATABASE"

    add_command("list", _cmd_list, "list the jobs")
    prepare = add_command(
        "prepare", _cmd_prepare, "store the sixteen prepared tables", source_parser
    )
    extract = add_command(
        "extract",
        _cmd_extract,
        "store the cohort, cleaned readings and hourly data",
        cohort_parser,
        source_parser,
    )
    for pipeline_parser in (prepare, extract):
        pipeline_parser.add_argument("source", help=source_help)
        pipeline_parser.add_argument(
            "output", help="folder of the run; name it again to resume"
        )

    run = add_command(
        "run", _cmd_run, "run one job", cohort_parser, source_parser, output_parser
    )
    run.add_argument("job", choices=_batch_jobs(), metavar="job")
    run.add_argument("source", help=source_help)
    run.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    sql = add_command("sql", _cmd_sql, "query stored tables", output_parser)
    sql.add_argument("statement")
    sql.add_argument(
        "--view",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=PATH",
    )

    stream = add_command(
        "stream", _cmd_stream, "keep a table current from arriving files", source_parser
    )
    stream.add_argument("job", choices=get_area_jobs("streaming"), metavar="job")
    stream.add_argument("source", help=source_help)
    stream.add_argument(
        "feeds", help="folder with a subfolder of arriving files per raw table"
    )
    stream.add_argument("output", help="folder of the table; name it again to resume")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument(
        "--period-days", type=float, help="days per folder of a new table"
    )
    return parser

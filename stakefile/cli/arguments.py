"""Command-line argument parsing. Validates as much as possible before Spark starts."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_type_hints

from stakefile.cli import commands
from stakefile.conventions import Conventions
from stakefile.functions.layout import FOLDERS
from stakefile.plans.filing import Refile
from stakefile.queries import QUERIES
from stakefile.reports.documents import MAX_FILE_BYTES
from stakefile.settings import Days, Profile
from stakefile.sources.warehouse import WAREHOUSE_SCHEMAS
from stakefile.streaming.replay import MAX_BATCH_ROWS

_FILING_COMMANDS = {
    "file": (Refile.ALWAYS, "file reports, by default all four for yesterday"),
    "backfill": (Refile.NEVER, "file the days that the manifest does not list yet"),
    "refile": (Refile.IF_CHANGED, "file again only the reports whose records changed"),
}
_TYPE_PARSERS: dict[type, Callable[[str], Any]] = {
    Days: Days.parse,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    float: float,
    int: int,
    str: str,
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        if "day" in arguments:
            arguments.days = _resolve_report_days(arguments)
        if "conventions" in arguments:
            arguments.conventions = Conventions(**arguments.conventions)
        if arguments.command is commands.file_reports:
            arguments.profile = Profile(
                *(getattr(arguments, name) for name in asdict(Profile()))
            )
        if arguments.command is commands.run_query:
            arguments.settings = _parse_query_settings(
                arguments.name, arguments.settings
            )
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    return arguments


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("stakefile", description="Regulatory reporting on Spark.")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., None], summary: str, **defaults: Any
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, **defaults)
        return subparser

    for name, (refile, summary) in _FILING_COMMANDS.items():
        _add_filing_options(
            add_command(name, commands.file_reports, summary, refile=refile)
        )

    subparser = add_command(
        "deliver", commands.deliver_packages, "verify filed packages and hand them over"
    )
    subparser.add_argument(
        "--root", required=True, help="the output root of the filing"
    )
    destination_group = subparser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--url", help="address of the regulator's receiving service"
    )
    destination_group.add_argument(
        "--drop-folder", help="folder that a transfer gateway collects from"
    )
    subparser.add_argument(
        "--headers", type=_load_json_file, help="JSON file of HTTP headers"
    )
    subparser.add_argument(
        "--schema", help="the regulator's XSD; default: this library's layout"
    )
    subparser.add_argument(
        "--connections", type=_parse_positive_int, help="most packages sent at once"
    )
    _add_conventions_option(subparser)
    _add_day_options(subparser)

    subparser = add_command(
        "archive", commands.archive_reports, "store filed reports as a table of files"
    )
    subparser.add_argument(
        "--root", required=True, help="the output root of the filing"
    )
    subparser.add_argument("--output", required=True, help="new Parquet folder")

    subparser = add_command(
        "extract", commands.extract_tables, "copy tables out of a relational database"
    )
    tables = list(WAREHOUSE_SCHEMAS)
    subparser.add_argument("--tables", nargs="+", choices=tables, default=tables)
    subparser.add_argument(
        "--database", required=True, type=_load_json_file, help="JSON settings file"
    )
    subparser.add_argument(
        "--output", required=True, help="folder that can then serve as --input"
    )

    subparser = add_command(
        "update", commands.update_table, "bring a stored table up to date"
    )
    subparser.add_argument("table", choices=commands.MATERIALIZED_TABLES)
    subparser.add_argument("--output", required=True, help="folder of the stored table")
    _add_source_options(subparser)

    subparser = add_command(
        "stream", commands.run_stream, "start or resume a streaming job"
    )
    subparser.add_argument("job", choices=commands.STREAM_JOBS)
    subparser.add_argument(
        "--input", required=True, help="tables with the history to start from"
    )
    subparser.add_argument(
        "--output", required=True, help="folder of the job's inbox and tables"
    )
    subparser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    subparser.add_argument(
        "--max-batch-rows", type=_parse_positive_int, default=MAX_BATCH_ROWS
    )

    subparser = add_command("query", commands.run_query, "run a ready-made query")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument("--input", required=True, help="folder of tables")
    _add_result_options(
        subparser, "an argument of the query, such as: days 2024-01-01..2024-01-07"
    )

    subparser = add_command(
        "sql", commands.run_sql_text, "run SQL text over the warehouse tables"
    )
    subparser.add_argument("text", help="Spark SQL")
    _add_source_options(subparser)
    _add_result_options(subparser, "the value of the parameter :NAME")
    return parser


def _add_filing_options(parser: ArgumentParser) -> None:
    _add_source_options(parser)
    parser.add_argument(
        "--output", required=True, help="root of the reports and the manifest"
    )
    parser.add_argument("--reports", nargs="+", choices=FOLDERS, default=FOLDERS)
    _add_day_options(parser)
    for setting, default in asdict(Profile()).items():
        parser.add_argument(
            f"--{setting}", default=default, help="default: %(default)s"
        )
    parser.add_argument(
        "--max-file-bytes", type=_parse_positive_int, default=MAX_FILE_BYTES
    )
    parser.add_argument(
        "--reports-at-once", type=_parse_positive_int, default=len(FOLDERS)
    )
    _add_conventions_option(parser)


def _add_conventions_option(parser: ArgumentParser) -> None:
    help_text = "JSON file of folders, currencies, spellings and legacy_balances"
    parser.add_argument(
        "--conventions", type=_load_json_file, default={}, help=help_text
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of tables")
    source_group.add_argument(
        "--database", type=_load_json_file, help="JSON file of JDBC settings"
    )


def _add_day_options(parser: ArgumentParser) -> None:
    now = datetime.now().replace(microsecond=0)
    parser.add_argument(
        "--day", "--first-day", type=date.fromisoformat, help="default: yesterday"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the first day"
    )
    parser.add_argument(
        "--run-time", type=_parse_local_time, default=now, help="default: now"
    )


def _add_result_options(parser: ArgumentParser, setting_help: str) -> None:
    key_value_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    parser.add_argument("--set", dest="settings", help=setting_help, **key_value_kwargs)
    parser.add_argument(
        "--output", help="new Parquet folder; without it, some rows are shown"
    )


def _resolve_report_days(arguments: Namespace) -> Days:
    first_day = arguments.day or Days.yesterday(arguments.run_time).first
    days = Days(first_day, arguments.last_day or first_day)
    if days.last >= arguments.run_time.date():
        raise ValueError(f"{days.last} is not over at the run time")
    return days


def _parse_query_settings(
    query_name: str, settings: Iterable[tuple[str, str]]
) -> dict[str, Any]:
    """Parse each value according to the type hint of the matching query parameter."""
    hints = get_type_hints(QUERIES[query_name])
    parsed = {}
    for name, text in settings:
        hint = hints.get(name)
        param_type = get_args(hint)[0] if isinstance(hint, UnionType) else hint
        if param_type not in _TYPE_PARSERS:
            raise ValueError(
                f"{query_name} has no argument {name} that can be set from here"
            )
        parsed[name] = _TYPE_PARSERS[param_type](text)
    return parsed


def _parse_local_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ArgumentTypeError("give business-local time, without an offset")
    return timestamp


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _load_json_file(path: str) -> dict[str, Any]:
    """Load settings from a JSON file, which keeps secrets out of process lists and logs."""
    try:
        return json.loads(Path(path).read_text("utf-8"))
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error

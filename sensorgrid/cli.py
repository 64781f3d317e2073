"""Command-line interface: ``python -m sensorgrid JOB TABLES [options]``. Options come from each job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from sensorgrid.catalog import all_jobs
from sensorgrid.runtime import build_session

# Jobs set these fields internally, so they are not exposed as options.
_EXCLUDED_OPTIONS = ("metrics", "metadata", "scope", "scope_minutes", "active_minutes")


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _add_option(parser, name: str, kind, default) -> None:
    if isinstance(kind, types.UnionType):
        kind = typing.get_args(kind)[0]
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Mapping:
        kwargs = {
            "type": assignment,
            "nargs": "+",
            "action": _StoreDictAction,
            "metavar": "KEY=VALUE",
        }
    elif typing.get_origin(kind):
        kwargs = {"type": typing.get_args(kind)[0], "nargs": "+"}
    else:
        kwargs = {"type": moment if kind is datetime else kind}
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=help_text,
        **kwargs,
    )


def _get_job_parameters(job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m sensorgrid",
        description="Clean and gap-fill sensor time series.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows; without it the first ones are shown",
        )
        subparser.add_argument(
            "--conf",
            type=assignment,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for param in _get_job_parameters(job):
            if not dataclasses.is_dataclass(param.default):
                _add_option(
                    subparser,
                    param.name,
                    typing.get_type_hints(job)[param.name],
                    param.default,
                )
                continue
            group = subparser.add_argument_group(param.name)
            for field_name, field_type in typing.get_type_hints(
                type(param.default)
            ).items():
                if field_name not in _EXCLUDED_OPTIONS:
                    _add_option(
                        group,
                        field_name,
                        field_type,
                        getattr(param.default, field_name),
                    )
    return parser


def build_job_kwargs(job, cli_args: dict) -> dict:
    """Build a job's keyword arguments, grouping flat CLI options into their settings dataclasses."""
    job_kwargs = {}
    for param in _get_job_parameters(job):
        if dataclasses.is_dataclass(param.default):
            overrides = {
                name: cli_args[name] for name in vars(param.default) if name in cli_args
            }
            job_kwargs[param.name] = dataclasses.replace(param.default, **overrides)
        elif param.name in cli_args:
            job_kwargs[param.name] = cli_args[param.name]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    cli_args = vars(build_parser().parse_args(argv))
    job = all_jobs()[cli_args["job"]]
    job_kwargs = build_job_kwargs(job, cli_args)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("sensorgrid").setLevel(logging.INFO)
    spark = build_session(f"sensorgrid {cli_args['job']}", dict(cli_args["conf"] or ()))
    result_df = job(spark, cli_args["tables"], **job_kwargs)
    if cli_args["result"]:
        result_df.write.parquet(cli_args["result"])
    else:
        result_df.show(truncate=40)

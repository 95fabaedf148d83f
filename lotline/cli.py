"""Command-line interface: ``python -m lotline JOB --input FOLDER [--output FOLDER] [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
Secrets are read from environment variables and are never passed as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from lotline.functions.projection import TransverseMercator
from lotline.jobs import JOBS
from lotline.policy import Policy, RuleSet, rules_from_json
from lotline.session import start_session
from lotline.sinks.files import write_parquet
from lotline.sources.exports import read_csv_tables
from lotline.sources.landed import read_landing_folder, apply_file_aliases
from lotline.sources.tables import Source


def _load_rules(path: str) -> RuleSet:
    return rules_from_json(Path(path).read_text(encoding="utf-8"))


def _load_crs(path: str) -> TransverseMercator:
    return TransverseMercator(**json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# argparse settings by type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "RuleSet": {
        "type": _load_rules,
        "metavar": "JSON_FILE",
        "help": "an ordered rule set",
    },
    "TransverseMercator": {
        "type": _load_crs,
        "metavar": "JSON_FILE",
        "help": "a planar coordinate system",
    },
}
_NON_OPTION_PARAMS = ("spark", "source", "output", "passphrase")
_SOURCE_FORMATS = ("parquet", "csv", "downloads")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotline", description="Link parcel records and estimate vacancy."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    input_dir = options.pop("input")
    result_dir = options.pop("result", None)
    job = JOBS[job_name]
    aliases = dict(options.pop("alias", []))
    layout = options.pop("layout", "parquet")
    line_breaks = not options.pop("single_line", False)
    parameters = inspect.signature(job).parameters
    if aliases and "aliases" in parameters:
        options["aliases"], aliases = aliases, {}
    if "policy" in parameters:
        override_keys = [
            field.name for field in fields(Policy) if field.name in options
        ]
        options["policy"] = Policy(**{key: options.pop(key) for key in override_keys})
    spark = start_session(f"lotline {job_name}", settings=dict(options.pop("conf", [])))
    result_df = job(
        spark, _open_source(spark, input_dir, layout, aliases, line_breaks), **options
    )
    if result_dir:
        write_parquet(result_df, f"{result_dir}/{job_name}.parquet")
    else:
        result_df.show()


def _open_source(
    spark: SparkSession,
    folder: str,
    layout: str,
    aliases: dict[str, str],
    line_breaks: bool,
) -> Source:
    if layout == "csv":
        return read_csv_tables(spark, folder, aliases, line_breaks)
    if layout == "downloads":
        return {
            "landed_files": apply_file_aliases(
                read_landing_folder(spark, folder), aliases
            )
        }
    if aliases:
        raise SystemExit(
            "for this job, --alias needs --layout csv or --layout downloads"
        )
    return folder


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the tables as NAME.parquet, or the files",
    )
    if parameters["source"].annotation == "Source":
        parser.add_argument(
            "--layout",
            choices=_SOURCE_FORMATS,
            help="csv: NAME.csv; downloads: delivery_id=N/FILE",
        )
        parser.add_argument(
            "--alias",
            type=_parse_key_value,
            action="append",
            metavar="FOUND=DECLARED",
            help="another name",
        )
        parser.add_argument(
            "--single-line",
            action="store_true",
            help="no CSV field holds a line break: split files",
        )
    if "output" in parameters:
        parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the job keeps what it writes",
        )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="save the returned rows there instead of showing some",
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for name, parameter in parameters.items():
        if (
            name not in _NON_OPTION_PARAMS
            and (type_name := parameter.annotation.removesuffix(" | None"))
            in _ARGPARSE_KWARGS_BY_TYPE
        ):
            base_kwargs = {
                "help": f"default: {parameter.default}",
                "required": parameter.default is parameter.empty,
            }
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **(base_kwargs | _ARGPARSE_KWARGS_BY_TYPE[type_name]),
            )
    if "policy" in parameters:
        default_policy = Policy()
        parser.add_argument("--as-of-year", type=int, help="default: the current year")
        parser.add_argument(
            "--permit-since", type=int, help=f"default: {default_policy.permit_since}"
        )
        parser.add_argument(
            "--survey-since", type=int, help=f"default: {default_policy.survey_since}"
        )
        parser.add_argument("--rules", **_ARGPARSE_KWARGS_BY_TYPE["RuleSet"])
        parser.add_argument(
            "--lenient",
            action="store_true",
            help="skip unknown service codes and undated bills",
        )

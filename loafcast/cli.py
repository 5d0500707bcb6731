"""Command-line interface: `python -m loafcast JOB DATA_DIR [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from loafcast.jobs import discover_jobs
from loafcast.sources.inputs import InputError


def _converter(target_type: type) -> Callable[[str], Any]:
    def json_object(text: str) -> Any:
        return target_type(**json.loads(text))

    if target_type in (date, datetime):
        return target_type.fromisoformat
    return json_object if is_dataclass(target_type) else target_type


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the `add_argument` options for a job parameter. Rules and settings are passed as JSON objects."""
    arg_type = parameter.annotation
    if parameter.name == "now":
        return {
            "type": _converter(arg_type),
            "default": datetime.now(),
            "help": "default: the current time",
        }
    if parameter.name == "run_times":
        return {
            "type": datetime.fromisoformat,
            "nargs": "+",
            "default": [datetime.now()],
            "help": "default: now",
        }
    base_options = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction, **base_options}
    if get_origin(arg_type) is Sequence:
        return {"type": _converter(get_args(arg_type)[0]), "nargs": "+", **base_options}
    return {
        "type": _converter(
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        ),
        **base_options,
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loafcast", description="Replenishment forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save",
            help="a new folder to write the result to, instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job in a session configured by `spark-submit` or the Spark defaults."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    output_path = options.pop("save")
    spark = SparkSession.builder.appName(f"loafcast {job.__name__}").getOrCreate()
    try:
        result = job(spark, **options)
    except InputError as error:
        raise SystemExit(str(error)) from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()

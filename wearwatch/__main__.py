"""CLI entry point: ``python -m wearwatch <job> [arguments]``. Arguments are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from wearwatch.plans import (
    deliveries,
    end_to_end,
    features,
    history,
    live,
    messages,
    scoring,
    services,
    training,
)
from wearwatch.session import start_session

JOB_MODULES = (
    history,
    features,
    deliveries,
    messages,
    training,
    scoring,
    live,
    end_to_end,
    services,
)
_DESCRIPTION = "Predict machine failures from sensor readings."


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    members = (member for module in modules for member in vars(module).values())
    return {
        member.__name__: member
        for member in members
        if getattr(member, "is_job", False) is True
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    arg_type = get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif get_origin(arg_type) is list:
        parser.add_argument(option, type=get_args(arg_type)[0], nargs="+")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wearwatch", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring.replace("``", ""),
        )
        subparser.set_defaults(function=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--save",
                help="write the result to this new Parquet folder instead of showing it",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    description: str = _DESCRIPTION,
) -> None:
    args = vars(build_parser(modules, description).parse_args(argv))
    job = args.pop("function")
    output_path = args.pop("save", None)
    result = job(start_session(f"wearwatch {job.__name__}"), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show()


if __name__ == "__main__":
    main()

"""Run any query or job by name: ``python -m pantrylens NAME --source FOLDER``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame

from pantrylens import jobs, models, streaming
from pantrylens.functions.geo import EarthConstants
from pantrylens.jobs.erasure import IncompleteErasureError
from pantrylens.plans import activity, catalog, customers, delivery, profiles, reports
from pantrylens.session import build_session
from pantrylens.sources.schemas import SchemaError
from pantrylens.sources.tables import Warehouse
from pantrylens.streaming.runner import MicroBatchConfig

PACKAGES = (
    reports,
    delivery,
    customers,
    catalog,
    activity,
    profiles,
    models,
    jobs,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

# Parameters that are deserialized from a JSON object into a config class.
_PARAMETER_TYPES = {"earth": EarthConstants, "pace": MicroBatchConfig}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and show or write the result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    params = dict(args.set)
    if getattr(args, "target", None):
        params["target"] = args.target
    valid_params = list(inspect.signature(query).parameters)[2:]
    if unknown_params := sorted(set(params) - set(valid_params)):
        parser.error(f"{args.query} takes {valid_params}, not {unknown_params}")
    if not (args.source or args.database or args.table):
        parser.error("say where the tables are, with --source, --database or --table")
    source = Warehouse(dict(args.table), dict(args.column), args.source, args.database)

    try:
        result_df = query(build_session(args.master), source, **params)
        if args.output:
            result_df.write.save(args.output, format=args.format, header=True)
        else:
            result_df.show(args.rows, truncate=40)
    except (
        SchemaError,
        IncompleteErasureError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pantrylens", description="Run a query or job by name."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="NAME", required=True)
    for name, query in QUERIES.items():
        docstring, params = inspect.getdoc(query), inspect.signature(query).parameters
        param_help = [
            f"  {param.name}={param.default!r}"
            for param in params.values()
            if param.kind is param.KEYWORD_ONLY
        ]
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=(
                "\n".join(["parameters and their defaults:", *param_help])
                if param_help
                else None
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        add_arg = subparser.add_argument
        add_arg("--source", help="folder of the source tables")
        add_arg(
            "--database", help="database in the catalog that holds the source tables"
        )
        kv_options = {"type": _parse_key_value, "action": "append", "default": []}
        add_arg(
            "--table",
            **kv_options,
            metavar="TABLE=NAME",
            help="catalog name of one source table",
        )
        add_arg(
            "--column",
            **kv_options,
            metavar="TABLE.COLUMN=NAME",
            help="stored name of one column",
        )
        if "target" in params:
            add_arg(
                "--target",
                required=True,
                help="folder in which the job keeps its tables",
            )
        add_arg(
            "--output", help="new folder to write the result to, instead of showing it"
        )
        add_arg("--format", default="parquet", help="file format of the output")
        add_arg("--rows", type=int, default=20, help="how many rows to show")
        add_arg("--master", help="Spark master, unless spark-submit names one")
        add_arg(
            "--set",
            type=_parse_parameter,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter, as JSON or plain text",
        )
    return parser


def _parse_key_value(assignment: str) -> tuple[str, str]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected {name}=VALUE")
    return name, value


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    name, raw_value = _parse_key_value(assignment)
    try:
        value = json.loads(
            raw_value.lower() if raw_value in ("True", "False") else raw_value
        )
    except json.JSONDecodeError:
        value = raw_value
    return name, _PARAMETER_TYPES[name](**value) if name in _PARAMETER_TYPES else value

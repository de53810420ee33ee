"""Command-line interface that exposes each job, stream and report under its function name."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from worthcast.errors import WorthcastError
from worthcast.jobs import features as feature_jobs
from worthcast.jobs import (
    prediction,
    preparation,
    scoring_run,
    studies,
    training,
    uploads,
)
from worthcast.plans import (
    accuracy,
    approximate,
    explanations,
    exploration,
    features,
    quality,
)
from worthcast.runtime import build_session
from worthcast.sources.workspace import Workspace
from worthcast.streaming import accounts, quotes, requests

logger = logging.getLogger("worthcast")

Commands = dict[str, Callable[..., DataFrame]]


def _discover_commands(*modules: ModuleType) -> Commands:
    """Return the public functions defined in `modules` whose first two parameters are `spark` and `data`."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data"]
    }


JOBS = _discover_commands(
    preparation, feature_jobs, prediction, scoring_run, training, studies, uploads
)
STREAMS = _discover_commands(requests, quotes, accounts)
REPORTS = _discover_commands(
    exploration, quality, features, accuracy, explanations, approximate
)
COMMANDS = JOBS | STREAMS | REPORTS

# Default to strict mode so that schedulers can detect a validation failure from the exit code.
_DEFAULTS = {"batch_scoring_run": {"strict": True}}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)

    try:
        config = _load_config(args.config) if args.config else {}
    except (OSError, ValueError, WorthcastError) as exc:
        parser.error(f"cannot read the configuration: {exc}")
    input_dir = args.input or config.get("input")
    output_dir = args.output or config.get("output")
    if not input_dir or not (output_dir or args.command in REPORTS):
        parser.error(
            "name the folders with --input and --output, or in the configuration file"
        )

    command = COMMANDS[args.command]
    parameters = _DEFAULTS.get(args.command, {}) | config.get("parameters", {}).get(
        args.command, {}
    )
    parameters |= {name: _parse_value(value) for name, value in args.set}
    try:
        inspect.signature(command).bind(spark, input_dir, **parameters)
    except TypeError as exc:
        parser.error(f"{args.command} {exc}")

    spark = spark or build_session(
        args.master, config.get("spark", {}) | dict(args.conf)
    )
    try:
        workspace = Workspace(
            spark,
            input_dir,
            output_dir,
            config.get("locations", {}) | dict(args.location),
        )
        result = command(spark, workspace, **parameters)
        if args.command in REPORTS and output_dir:
            result = workspace.write(f"reports/{args.command}", result)
        if args.show:
            result.show(args.show)
    except (WorthcastError, ValueError) as exc:
        logger.error("%s failed: %s", args.command, exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    sections = {"jobs": JOBS, "streams": STREAMS, "reports": REPORTS}
    epilog = "\n".join(
        f"\n{title}:\n"
        + "\n".join(
            f"  {name:31}{func.__doc__.splitlines()[0]}"
            for name, func in commands.items()
        )
        for title, commands in sections.items()
    )
    parser = argparse.ArgumentParser(
        "worthcast", epilog=epilog, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "command", choices=COMMANDS, metavar="COMMAND", help="one of those listed below"
    )
    parser.add_argument("--input", help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the results; without it a report is only shown"
    )
    parser.add_argument(
        "--config", type=Path, help="JSON or YAML file that holds these options"
    )
    parser.add_argument(
        "--location", help="put one input or output elsewhere", **key_value_kwargs
    )
    parser.add_argument(
        "--set",
        help="a parameter of the command, as JSON or plain text",
        **key_value_kwargs,
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    return parser


def _assignment(argument: str) -> tuple[str, str]:
    name, value = argument.split("=", 1)
    return name, value


def _parse_value(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _load_config(path: Path) -> dict:
    if path.suffix == ".json":
        return json.loads(path.read_text(encoding="utf-8"))
    try:
        import yaml
    except ImportError as exc:
        raise WorthcastError(
            "A YAML configuration needs PyYAML; JSON works without it"
        ) from exc
    return yaml.safe_load(path.read_text(encoding="utf-8"))

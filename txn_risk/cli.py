"""Command-line interface with one subcommand per function registered in `commands`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from txn_risk.commands import COMMANDS
from txn_risk.models.learners import LEARNERS
from txn_risk.plans.catalog import all_queries
from txn_risk.session import build_session
from txn_risk.streaming.runner import STATE_STORE_PROVIDERS, StreamOptions

_PAYMENTS_HELP = "a Parquet table, or CSV files with a header"
_TOPIC_HELP = "kafka://host:port/name, or a folder"

OPTIONS = {
    "alias": {"help": "alias of the model to load"},
    "archive": {"help": f"stored transaction messages: {_TOPIC_HELP}"},
    "batch_size": {
        "type": int,
        "help": "most Kafka messages per micro-batch, or files if they are dated in order",
    },
    "checkpoint": {"help": "folder for the stream's progress and state"},
    "console": {"action": "store_true", "help": "also show the events on the console"},
    "console_rows": {"type": int, "help": "rows shown per micro-batch; 0 for all"},
    "count": {"type": int, "help": "size of the sample"},
    "data": {"help": "folder of input tables, each as <table>.parquet"},
    "dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "score and replace only these days",
    },
    "days": {
        "type": float,
        "help": "days of arrivals between two trials of a new model",
    },
    "errors": {"help": "table of scoring errors"},
    "exports": {"help": "folder of CSV exports"},
    "features": {"help": f"feature topic: {_TOPIC_HELP}"},
    "history": {"help": f"payments: {_PAYMENTS_HELP}"},
    "interval": {
        "help": "keep running and poll this often, say '5 seconds'; else stop when drained"
    },
    "learner": {"choices": sorted(LEARNERS), "help": "kind of model"},
    "lines": {"help": "table of archived CSV lines"},
    "log": {"help": "table of logged predictions"},
    "name": {"help": "name of the query, model or load"},
    "output": {"help": "folder for what the command writes"},
    "registry": {"help": "a model registry, or the 'model' folder of a training run"},
    "reports": {"help": "table of fraud reports"},
    "requests": {"help": "table of scoring requests"},
    "salts": {
        "type": int,
        "help": "tasks over which one event's predictions are spread",
    },
    "seed": {"type": int, "help": "seed of the draw"},
    "settings": {
        "type": json.loads,
        "help": 'learner settings as JSON, say {"trees": 50}',
    },
    "sink": {"help": f"topic to publish to: {_TOPIC_HELP}"},
    "source": {"help": f"topic to read: {_TOPIC_HELP}"},
    "state_store": {
        "choices": sorted(STATE_STORE_PROVIDERS),
        "help": "where state is kept; RocksDB on a cluster",
    },
    "table": {"help": "also append the events to this typed table"},
    "test": {"help": f"held-out payments: {_PAYMENTS_HELP}"},
    "threshold": {"type": float, "help": "decision threshold"},
    "train": {"help": f"training payments: {_PAYMENTS_HELP}"},
    "tuned": {"help": "output folder of a 'tune' run, whose threshold to use"},
}

_STREAM_OPTIONS = [field.name for field in fields(StreamOptions)]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the command signatures.

    Parameters without defaults become required options, and `options` expands to the `StreamOptions` fields.
    """
    parser = argparse.ArgumentParser(
        prog="txn-risk", description="Fraud scoring of card payments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        parameters = dict(inspect.signature(function).parameters)
        del parameters["spark"]
        if parameters.pop("options", None):
            parameters |= inspect.signature(StreamOptions).parameters
        for option, parameter in parameters.items():
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **OPTIONS[option], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a Spark session if none is provided."""
    arguments = vars(build_parser().parse_args(argv))
    command_name = arguments.pop("command")
    if command_name == "queries":
        for query_name, function in all_queries().items():
            print(f"{query_name}: {function.__doc__.splitlines()[0]}")
        return
    if "checkpoint" in arguments:
        arguments["options"] = StreamOptions(
            *[arguments.pop(option) for option in _STREAM_OPTIONS]
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    COMMANDS[command_name](spark or build_session(), **arguments)

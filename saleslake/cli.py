"""Command-line interface: ``python -m saleslake COMMAND ...``. All paths are passed as arguments."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from saleslake.commands import ANALYSIS_STREAMS, COMMANDS, Run
from saleslake.operators.silver import DEFAULT_WINDOW_CONFIG
from saleslake.plans.catalog import get_named_queries
from saleslake.session import build_session
from saleslake.sources import delta
from saleslake.sources.tables import TARGET_FILE_BYTES, TableError

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``10m``, ``1h`` or ``28d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def _path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _key_value_option(help_text: str) -> dict:
    return {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


# Shared option groups. Each command declares the groups it accepts.
OPTIONS = {
    "bronze": {"--bronze": _path_option("the Bronze table")},
    "silver": {"--silver": _path_option("the Silver table")},
    "checkpoint": {
        "--checkpoint": _path_option("where the stream keeps its progress and state")
    },
    "data": {"--data": _path_option("the folder of input tables")},
    "output": {"--output": _path_option("the table to write")},
    "topic": {
        "--topic": {
            "required": True,
            "help": "a Kafka topic, or a folder of message files",
        },
        "--topic-format": {
            "choices": ["jsonl", "parquet", "kafka"],
            "default": "jsonl",
        },
        "--kafka-servers": {"metavar": "HOST:PORT", "help": "required for Kafka"},
        "--topic-option": _key_value_option(
            "an option for Spark's Kafka or file source"
        ),
    },
    "start": {
        "--start": {
            "choices": ["latest", "earliest"],
            "default": "latest",
            "help": "where in the topic the first run begins (default: latest)",
        }
    },
    "trigger": {
        "--once": {
            "action": "store_true",
            "help": "stop when the input that exists now is used up",
        },
        "--every": {"type": duration, "help": "time between batches (default: none)"},
    },
    "window": {
        "--window": {
            "type": duration,
            "help": "window length (default: 1m; 15m for sliding revenue)",
        },
        "--slide": {
            "type": duration,
            "help": "time between window starts (default: the length; 5m when sliding)",
        },
        "--lateness": {
            "type": duration,
            "help": "how long a stream waits for late sales (default: 10m)",
        },
        "--loyal-from": {
            "type": int,
            "default": DEFAULT_WINDOW_CONFIG.loyal_from,
            "help": "purchases in a loyal window",
        },
        "--max-lead": {
            "type": duration,
            "help": "a stream skips sales timed this long after their ingestion",
        },
    },
    "takeover": {
        "--since": {
            "type": instant,
            "help": "leave earlier windows to 'rebuild --before'; repeat at every start",
        },
        "--wait": {
            "type": duration,
            "default": "45s",
            "help": "how long to wait for Bronze (default: 45s)",
        },
    },
    "handover": {
        "--before": {"type": instant, "help": "leave later windows to 'silver --since'"}
    },
    "gold": {
        "--gold": _path_option("the Gold table"),
        "--recount": {
            "action": "store_true",
            "help": "add up all of Silver again after it was repaired, then stop",
        },
    },
    "layout": {
        "--replace": {"action": "store_true", "help": "empty the tables if they exist"},
        "--mergeable": {
            "action": "store_true",
            "help": "lay Silver out by day, so that it can take upserts",
        },
        "--traceable": {
            "action": "store_true",
            "help": "let Bronze keep each message's partition and offset",
        },
    },
    "days": {
        "--first-day": {"type": date.fromisoformat, "required": True},
        "--last-day": {"type": date.fromisoformat, "required": True},
    },
    "delivery": {
        "--delivery": {
            "type": int,
            "required": True,
            "help": "rising number; a repeat changes nothing",
        }
    },
    "refresh": {
        "--silver": {"metavar": "PATH", "help": "the Silver table"},
        "--gold": {
            "metavar": "PATH",
            "help": "the Gold table, to read instead of Silver",
        },
        "--now": {
            "type": instant,
            "help": "the end of the 24-hour trend (default: the current time)",
        },
        "--every": {
            "type": duration,
            "help": "refresh again and again, with this pause",
        },
    },
    "version": {
        "--version": {"type": int, "help": "read this earlier version of a Delta table"}
    },
    "statement": {
        "statement": {"help": "the SQL text"},
        "--bronze": {"metavar": "PATH", "help": "the table behind ventes_bronze"},
        "--silver": {"metavar": "PATH", "help": "the table behind ventes_silver"},
        "--as-of": {"type": instant, "help": "read Bronze as it stood at this moment"},
    },
    "table": {"--table": _path_option("any table")},
    "ids": {
        "--ids": _path_option("Parquet with the ids to erase in the column client_id")
    },
    "size": {"--target-mb": {"type": int, "default": TARGET_FILE_BYTES >> 20}},
    "limit": {
        "--before": {
            "type": date.fromisoformat,
            "required": True,
            "help": "the first date to keep",
        }
    },
    "analysis": {
        "name": {"choices": list(ANALYSIS_STREAMS)},
        "--data": {
            "metavar": "PATH",
            "help": "the folder with the price bands or the catalogue, if needed",
        },
    },
    "query": {
        "name": {
            "choices": list(get_named_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    },
    "result": {
        "--output": {
            "metavar": "PATH",
            "help": "write the whole result to this new folder instead of printing it",
        },
        "--rows": {
            "type": int,
            "default": 20,
            "help": "how many rows to print (default: 20)",
        },
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="saleslake", description="Sales analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of the Spark configuration)"
    )
    parser.add_argument("--conf", **_key_value_option("a Spark setting"))
    parser.add_argument(
        "--table-format", choices=["parquet", "delta"], default="parquet"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log each change to a table and start of a stream",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(action=handler)
        for group in option_groups:
            for flag, kwargs in OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    spark_conf = {
        **(delta.SESSION_SETTINGS if options.table_format == "delta" else {}),
        **dict(options.conf),
    }
    try:
        options.action(
            Run(build_session("saleslake", options.master, spark_conf), options)
        )
    except (TableError, argparse.ArgumentError) as error:
        print(f"saleslake: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0

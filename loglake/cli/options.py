"""Shared CLI option definitions. An option has the same name and meaning in every command."""

import argparse
from datetime import date, datetime

from loglake.cli import reports, streams
from loglake.layout import Lake
from loglake.plans.catalog import named_queries
from loglake.sources.tables import TABLE_FORMATS


class KeyValueAction(argparse.Action):
    """Collect the ``KEY=VALUE`` arguments of a repeated option into a dictionary."""

    def __init__(self, option_strings, dest, **kwargs):
        super().__init__(option_strings, dest, metavar="KEY=VALUE", **kwargs)

    def __call__(self, parser, namespace, values, option_string=None):
        key, separator, value = values.partition("=")
        if not separator:
            raise argparse.ArgumentError(self, f"expected KEY=VALUE, not {values!r}")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


_SECONDS_OPTION = {"type": int, "metavar": "SECONDS"}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "source": {
        "help": "kafka://host:port, or a folder with a Parquet folder for each topic"
    },
    "source_option": {
        "action": KeyValueAction,
        "help": "passed to Spark's Kafka or file source",
    },
    "topic": {"help": "the topic's name (default: %(default)s)"},
    "lake": {"type": Lake, "help": "the root of the lake's folders and checkpoints"},
    "landing": {"help": "the landing folder of JSON Lines files"},
    "merged": {"help": "the folder of compacted JSON Lines files"},
    "metrics": {"help": "the parent of the metric folders"},
    "table": {
        "help": "the lake table; commands that only read also accept a Parquet folder"
    },
    "table_format": {
        "choices": TABLE_FORMATS,
        "help": "of a new table (default: %(default)s)",
    },
    "staged": {"help": "a Parquet folder of logs"},
    "labels": {"help": "a Parquet folder of verdicts: ip, automated, reviewed_at"},
    "model": {"help": "the folder of the robot classifier"},
    "capture": {"help": "a folder with the Parquet tables of a capture"},
    "output": {
        "help": "a new Parquet folder for the result; without it, 20 rows are shown"
    },
    "every": {
        **_SECONDS_OPTION,
        "help": "keep running at this interval instead of catching up once",
    },
    "window": {
        **_SECONDS_OPTION,
        "help": "the length of a window (default: %(default)s)",
    },
    "lateness": {
        **_SECONDS_OPTION,
        "help": "how long to wait for stragglers (default: %(default)s)",
    },
    "max_ahead": {
        **_SECONDS_OPTION,
        "help": "leave out records dated this long after their arrival",
    },
    "first_day": {**_DATE_OPTION, "help": "the first UTC day"},
    "last_day": {**_DATE_OPTION, "help": "the last UTC day"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "an ISO time, in UTC unless it says so",
    },
    "target_bytes": {
        "type": int,
        "help": "the size of a large file (default: %(default)s)",
    },
    "increment": {
        "help": "a name for this input; one that was applied before is skipped"
    },
    "key": {"help": "a column of the table, or day"},
    "zone": {"help": "a time zone, such as Europe/Paris"},
    "console": {
        "action": "store_true",
        "help": "also show up to 10 rows of each delivery",
    },
    "validate": {
        "action": "store_true",
        "help": "quarantine bad records instead of landing them",
    },
    "keep_further": {
        "action": "store_true",
        "help": "let a new table keep all JSON fields",
    },
    "without_table": {
        "action": "store_true",
        "help": "retire files without waiting for a load",
    },
    "missing_rows": {
        "type": int,
        "help": "accept that so many rows were cleared away untaken",
    },
    "run_log": {"help": "a folder in which to log what this run did"},
    "view": {"choices": streams.LIVE_VIEWS},
    "report": {"choices": [*reports.TABLE_REPORTS, *reports.LABEL_REPORTS]},
    "check": {"choices": reports.TOPIC_CHECKS},
    "audit": {"choices": reports.LANDING_AUDITS},
    "stored": {"choices": reports.STORED_RESULTS},
    "query": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

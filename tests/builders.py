"""Test data builders. All IP addresses, agents and malformed records in the tests are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from loglake.layout import Lake
from loglake.schemas import LOG_FIELDS
from loglake.sources.topics import FolderTopic
from loglake.streaming.ingest import start_ingest
from loglake.streaming.runner import await_all

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
LOG_COLUMNS = dict.fromkeys(LOG_FIELDS, TEXT)
TABLE_COLUMNS = {
    "topic_records": {
        "partition_id": LONG,
        "msg_offset": LONG,
        "topic": TEXT,
        "broker_time": TIME,
        "timestamp_type": pa.int32(),
        "msg_key": pa.binary(),
        "value": pa.binary(),
    },
    "landing_lines": {"file_name": TEXT, "line_no": LONG, "json_line": TEXT},
    "landing_files": {"file_name": TEXT, "size_bytes": LONG, "modified_at": TIME},
    "landing_commits": {
        "file_name": TEXT,
        "batch_id": LONG,
        "size_bytes": LONG,
        "committed_at": TIME,
    },
    "lake_logs": LOG_COLUMNS,
    "staged_logs": LOG_COLUMNS,
    "ip_labels": {"ip": TEXT, "automated": pa.bool_(), "reviewed_at": TIME},
}
NOON = datetime(2024, 3, 28, 12, tzinfo=UTC)


def make_arrow_table(columns: dict, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_logs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, **LOG_COLUMNS)


def format_timestamp(seconds: float, start: datetime = datetime(2024, 3, 1)) -> str:
    """Format ``start`` plus ``seconds`` in the standard log timestamp format."""
    return f"{start + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}"


def deliver(topic: FolderTopic, payloads: list[str | bytes | None]) -> None:
    """Append one file of records to a folder topic, starting at the next offset."""
    folder = Path(topic.path)
    first_offset = sum(
        pq.read_metadata(file).num_rows for file in folder.glob("*.parquet")
    )
    records = [
        (
            0,
            offset,
            topic.name,
            NOON,
            1,
            None,
            value.encode() if isinstance(value, str) else value,
        )
        for offset, value in enumerate(payloads, first_offset)
    ]
    pq.write_table(
        make_arrow_table(TABLE_COLUMNS["topic_records"], records),
        folder / f"{first_offset:06}.parquet",
    )


def ingest_payloads(
    spark: SparkSession, topic: FolderTopic, lake: Lake, payloads: list
) -> str:
    """Run payloads through the real ingest stream and return the landing path."""
    deliver(topic, payloads)
    await_all(start_ingest(spark, topic, lake))
    return lake.landing(topic.name).path


def write_logs(folder: Path, rows: list[tuple], columns: dict = LOG_COLUMNS) -> str:
    folder.mkdir(parents=True)
    pq.write_table(make_arrow_table(columns, rows), folder / "rows.parquet")
    return str(folder)


def with_task_failure(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return rows.repartition(2).filter(assert_true(spark_partition_id() < 0).isNull())


def list_data_files(folder: str) -> set[Path]:
    """List data files recursively, skipping hidden and metadata paths."""
    return {
        path
        for path in Path(folder).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }


def read_json_rows(folder: str) -> list[dict]:
    """Read a JSON Lines folder directly, as a non-Spark consumer would."""
    lines = [
        line
        for path in list_data_files(folder)
        for line in path.read_text().splitlines()
    ]
    return [json.loads(line) for line in sorted(lines)]


def write_capture(folder: Path, **tables: list[tuple]) -> str:
    """Write a capture dataset, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


# Synthetic malformed and edge-case values.
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "1711627200",
    "28/03/2024 11:00:00",
    "2024-02-30 10:00:00",
    "2024-03-28 24:10:00",
    "2024-03-27",
    "\t2024-03-28 11:50:00 \r",
    "2024-03-28T11:59:59.999Z",
    "2024-03-28T05:20:00+05:30",
    "2024-03-27T23:30:00-02:00",
    "2024-03-10 07:00:00",
    "2024-03-10 23:59:59.999",
    "2024-03-11 00:00:00",
    "2000-01-01 00:00:00",
]
EDGE_CASE_IPS = [
    None,
    "",
    "-",
    " 10.0.0.1",
    "010.0.0.1",
    "10.0.0.256",
    "10.0.0.1:80",
    "10.0.0.1\n",
    "::1",
]
EDGE_CASE_AGENTS = [
    None,
    "",
    "null",
    '"A/1',
    " a/01",
    "B (x, y)",
    "é/1",
    "é/1",
    "🦎/2",
    "Ｚ/3",
    "A/1\r\n",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"junk",
    b",",
    b",,",
    b"2024-03-28 11:00:00,10.0.0.1",
    b"x,\xff,\xe2\x82",
]
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "{}",
    "null",
    '{"ip":"10.0.0.1","age',
    '{"ip":"a"}{"ip":"b"}',
    '[{"ip":"a"}]',
    '{"ip":"a"},{"ip":"b"}]',
    "{'ip':'a'}",
    '{"ip":7,"agent":{"v":[1,2]},"timestamp":null,"IP":"x","port":"80","tls":true}',
]


def make_edge_case_logs() -> list[tuple]:
    """Build rows covering every edge-case field value, plus a duplicated all-null row."""
    return [
        *zip(EDGE_CASE_TIMESTAMPS, cycle(EDGE_CASE_IPS[::-1]), cycle(EDGE_CASE_AGENTS)),
        *[(None, None, None)] * 2,
    ]


def write_edge_case_capture(folder: Path, seed: int = 0) -> str:
    """Write a capture dataset with nulls, duplicates, ties and boundary timestamps."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def make_log_row(minute: int) -> tuple:
        delay = rng.choice([0, 0, 0, 10, 20, 30, 1500])
        second = 60 * (minute - delay) + rng.choice([0, 0, -1, 59])
        ip = rng.choice(
            ["10.0.0.1", "10.0.0.1", f"10.{rng.randrange(3)}.7.{rng.randrange(9)}"]
        )
        agent = rng.choice(["A/1", "A/2.0 (x)", f"App/3 (build {rng.randrange(60)})"])
        fields = (format_timestamp(second, NOON), ip, agent)
        return tuple(
            map(
                maybe_inject_edge_case,
                (EDGE_CASE_TIMESTAMPS, EDGE_CASE_IPS, EDGE_CASE_AGENTS),
                fields,
            )
        )

    def make_log_rows(count: int) -> list[tuple]:
        rows = [make_log_row(10 * rng.randrange(-500, 30)) for _ in range(count)]
        return rows + rng.sample(rows, count // 5)

    records, offset = [], 0
    for minute in sorted(5 * rng.randrange(-160, 160) for _ in range(600)):
        line = ",".join(
            field for field in make_log_row(minute) if field is not None
        ).encode()
        for value in [maybe_inject_edge_case(EDGE_CASE_PAYLOADS, line)] * rng.choice(
            [1] * 30 + [2] * 5 + [20]
        ):
            offset += rng.choice([1] * 20 + [2, 2**20])
            broker_time = NOON + timedelta(minutes=minute)
            records.append((minute % 2, offset, "logs", broker_time, 1, None, value))

    lines, files, commits = [], [], []
    for batch_id in range(24):
        file_name, modified_at = f"part-{batch_id}.json", NOON + timedelta(
            hours=2 * (batch_id - 12)
        )
        rows = make_log_rows(rng.choice([0, 5, 20]))
        json_lines = [
            maybe_inject_edge_case(
                EDGE_CASE_JSON_LINES, json.dumps(dict(zip(LOG_FIELDS, row)))
            )
            for row in rows
        ]
        size = sum(map(len, json_lines))
        if batch_id % 7:
            files.append((file_name, size, modified_at))
            lines += [
                (file_name, line_no, text) for line_no, text in enumerate(json_lines, 1)
            ]
        commits += [(file_name, batch_id, size + (batch_id % 5 == 0), modified_at)] * (
            batch_id % 3
        )

    history = make_log_rows(900) + [
        ("1969-12-31 23:59:59.5", "-", "A/1"),
        ("2099-12-31", "-", ""),
    ]
    labels = [
        (
            ip,
            rng.choice([True, False, None]),
            NOON + timedelta(hours=rng.choice([30, 60, 70])),
        )
        for _, ip, _ in make_log_rows(40)
        if ip is not None
    ]
    return write_capture(
        folder,
        topic_records=records,
        landing_lines=lines,
        landing_files=files,
        landing_commits=commits,
        lake_logs=history,
        staged_logs=make_log_rows(100) + history[:40],
        ip_labels=labels,
    )

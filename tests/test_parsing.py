"""Test parsing of payloads, timestamps, JSON lines and IPs. All malformed input is synthetic."""

import ipaddress
import json
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglake.analytics.landing import profile_fields
from loglake.functions.addresses import canonical_ip
from loglake.operators.records import (
    decode_records,
    encode_records,
    parse_records,
    validate_records,
    with_day,
)
from loglake.operators.salvage import repair_records
from loglake.schemas import LOG_FIELDS
from loglake.sources.folders import parse_json_lines, read_json_folder
from tests.builders import (
    EDGE_CASE_JSON_LINES,
    TEXT,
    deliver,
    make_df,
    make_logs_df,
    make_edge_case_logs,
)
from tests.comparison import assert_rows, collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

TIMESTAMP_CASES = {
    "2024-03-01 10:00:00": datetime(2024, 3, 1, 10),
    "2024-03-01T10:00:00": datetime(2024, 3, 1, 10),
    "\t2024-03-01 10:00:00 \r\n": datetime(2024, 3, 1, 10),
    "2024-03-01T23:30:00-02:00": datetime(2024, 3, 2, 1, 30),
    "2024-03-01T00:00:00.250Z": datetime(2024, 3, 1, 0, 0, 0, 250_000),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-02-29         ": datetime(2024, 2, 29),
    "2024-10-06 02:15:00": datetime(2024, 10, 6, 2, 15),
    "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    "2024-02-30 10:00:00": None,
    "2024-03-01 24:00:00": None,
    "01/03/2024 10:00:00": None,
    "1709287200": None,
    "10:00:00": None,
    "": None,
    None: None,
}


@pytest.fixture(params=["UTC", "Australia/Lord_Howe"])
def zoned_spark(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_event_time_and_day_are_independent_of_session_timezone(zoned_spark):
    logs_df = make_logs_df(
        zoned_spark, [(text, None, None) for text in TIMESTAMP_CASES]
    )
    expected = [
        (text, ts, ts and str(ts.date())) for text, ts in TIMESTAMP_CASES.items()
    ]
    assert_rows(with_day(logs_df).select("timestamp", "event_time", "day"), expected)


def test_encoding_normalizes_valid_timestamps_and_preserves_field_positions(
    zoned_spark,
):
    logs_df = make_logs_df(zoned_spark, [(text, None, "A") for text in TIMESTAMP_CASES])
    normalized = [
        f"{ts:%F %T}" if ts else text or "" for text, ts in TIMESTAMP_CASES.items()
    ]
    assert_rows(
        decode_records(encode_records(logs_df)),
        [(f"{text},,A",) for text in normalized],
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-720, 840),
        ),
        min_size=20,
    )
)
def test_timestamps_with_offsets_are_converted_to_utc(spark, cases):
    aware_timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in cases
    ]
    logs_df = make_logs_df(
        spark, [(ts.isoformat(), None, None) for ts in aware_timestamps]
    )
    expected = [(ts.astimezone(UTC).replace(tzinfo=None),) for ts in aware_timestamps]
    assert_rows(with_day(logs_df).select("event_time"), expected)


@few_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b",", b"a", b" ", b'"', b"\n", b"\xff", b"\xe2\x82", b"\xac"]
            )
        ),
        min_size=30,
    )
)
def test_parse_records_matches_python_split(spark, payload_parts):
    payloads = [b"".join(parts) for parts in payload_parts]
    records_df = make_df(
        spark, [(value,) for value in [*payloads, None]], value=pa.binary()
    )
    for keep_commas, max_splits in ((False, -1), (True, 2)):
        split_payloads = [
            value.decode(errors="replace").split(",", max_splits) for value in payloads
        ]
        expected = [(*fields, None, None, None)[:3] for fields in [*split_payloads, []]]
        assert_rows(parse_records(records_df, keep_agent_commas=keep_commas), expected)


@few_examples
@given(st.lists(st.text(), min_size=20))
def test_encode_and_parse_round_trip(spark, agents):
    rows = [("2024-03-01 10:00:00", "10.0.0.1", agent) for agent in agents]
    records_df = encode_records(make_logs_df(spark, rows))
    assert_rows(parse_records(records_df, keep_agent_commas=True), rows)


def test_record_validation_and_repair(spark, topic):
    valid_row = ("2024-03-01 10:00:00", "10.0.0.1", "A")
    unrepaired = (None, None, None, None)
    cases = {
        None: ("empty", *unrepaired),
        b"": ("empty", *unrepaired),
        b"2024-03-01 10:00:00,a,\xff": (
            "bad_encoding",
            "replaced_bad_bytes",
            valid_row[0],
            "a",
            "�",
        ),
        b"\xff": ("bad_encoding", *unrepaired),
        b"2024-03-01 10:00:00,,A": ("missing_field", *unrepaired),
        b"2024-03-01 10:00:00;10.0.0.1;A": ("missing_field", "semicolons", *valid_row),
        b"1709287200,10.0.0.1": ("missing_field", *unrepaired),
        b"1709287200,10.0.0.1,A": ("bad_time", "epoch_time", *valid_row),
        b"01/03/2024 10:00:00,10.0.0.1,A": ("bad_time", "day_first_time", *valid_row),
        b"30/02/2024 10:00:00,10.0.0.1,A": ("bad_time", *unrepaired),
        b"10.0.0.1,2024-03-01T11:00:00+01:00,A": (
            "bad_time",
            "swapped_fields",
            *valid_row,
        ),
        b"timestamp,ip,agent": ("bad_time", *unrepaired),
    }
    deliver(topic, [*cases, ",".join(valid_row)])
    rejected_df = validate_records(topic.read(spark)).filter("status != 'ok'")
    expected = [(0, offset, *outcome) for offset, outcome in enumerate(cases.values())]
    assert_rows(repair_records(rejected_df), expected)


@few_examples
@given(st.lists(st.tuples(*[st.text('a,:"{}\\\t\x7fé🦎')] * 3), min_size=20))
def test_json_lines_round_trip_and_truncated_lines_parse_to_nulls(spark, rows):
    rows += make_edge_case_logs()
    lines = [
        json.dumps(
            dict(zip(LOG_FIELDS, row)), separators=(",", ":"), ensure_ascii=False
        )
        for row in rows
    ]
    truncated_lines = [line[: -1 - index % 20] for index, line in enumerate(lines)]
    parsed_df = parse_json_lines(
        make_df(spark, [(line,) for line in lines + truncated_lines], json_line=TEXT)
    )
    assert_rows(
        parsed_df,
        [(*row, None) for row in rows]
        + [(None, None, None, t) for t in truncated_lines],
    )


def test_read_json_folder_returns_same_rows_with_inferred_schema(spark, tmp_path):
    assert read_json_folder(spark, str(tmp_path)).count() == 0
    assert read_json_folder(spark, str(tmp_path), infer=True).count() == 0
    (tmp_path / "odd.json").write_text("\n".join(EDGE_CASE_JSON_LINES))
    malformed_rows = [(None, None, None, line) for line in EDGE_CASE_JSON_LINES[3:-1]]
    expected = [(None,) * 4, (None, "7", '{"v":[1,2]}', None), *malformed_rows]
    inferred_df = read_json_folder(spark, str(tmp_path), infer=True)
    assert_rows(read_json_folder(spark, str(tmp_path)), expected)
    assert_rows(inferred_df.drop("port", "tls"), expected)
    assert ("80", "true") in collect_rows(inferred_df.select("port", "tls"))


def test_parse_json_lines_preserves_number_formatting(spark):
    values = [
        "1711627200.5",
        "1.50",
        "-0",
        "1E+2",
        "0." + "123456789" * 5,
        '[1.0,{"n1":"s2"}]',
    ]
    lines_df = make_df(
        spark, [(f'{{"timestamp": {value} }}',) for value in values], json_line=TEXT
    )
    assert_rows(
        parse_json_lines(lines_df), [(value, None, None, None) for value in values]
    )


def test_parse_json_lines_requires_one_valid_object_per_line(spark):
    malformed_lines = [
        '{"ip":"a"},{"ip":"end of line"}',
        '{"ip":"a"},{"end":"end"}',
        '{"ip":"a"},{"\\u0065nd":"end"}]',
        '{"ip":"a"},{"',
        '{"ip":"a"} 1',
        '{1:"a"}',
        '{"ip":01}',
        '{"ip":1.}',
        '{"ip":-}',
    ]
    lines_df = make_df(spark, [(line,) for line in malformed_lines], json_line=TEXT)
    assert_rows(
        parse_json_lines(lines_df),
        [(None, None, None, line) for line in malformed_lines],
    )


def test_profile_fields_counts_lines_with_duplicate_nested_keys(spark):
    lines_df = make_df(
        spark, [("f", '{"ip":"a","x":{"k":1,"k":2}}')], file_name=TEXT, json_line=TEXT
    )
    assert_rows(
        profile_fields(lines_df), [("ip", "string", 1, 1), ("x", "object", 1, 1)]
    )


def test_canonical_ip_matches_standard_library(spark):
    rng = random.Random(0)
    cases = dict.fromkeys(
        [
            None,
            "",
            "-",
            "1.2.3",
            "1.2.3.256",
            "1::2::3",
            "1:2:3:4:5:6:7",
            "1:2:3:4::5:6:7:8",
            ":::",
        ]
    )
    for _ in range(200):
        v4 = ipaddress.ip_address(
            bytes(rng.choice([0, 7, 10, 100, 255]) for _ in range(4))
        )
        v6 = ipaddress.ip_address(
            ":".join(rng.choice(["0", "0", "a", "b00"]) for _ in range(8))
        )
        padded = ".".join(f"{octet:03}" for octet in v4.packed)
        cases |= dict.fromkeys([str(v4), padded, f" {v4}:080\n"], str(v4))
        cases |= dict.fromkeys(
            [str(v6), v6.exploded.upper(), f"[{v6}]:443", f"[{v6}]"], str(v6)
        )
    ips_df = make_df(spark, [(raw_ip,) for raw_ip in cases], ip=TEXT)
    assert_rows(ips_df.select("ip", canonical_ip(ips_df.ip)), list(cases.items()))

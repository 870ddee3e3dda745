"""End-to-end CLI tests on a small lake, from topic ingestion to reports."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from loglake.cli.main import COMMANDS, build_parser, main
from loglake.jobs.lake_table import read_logs
from loglake.layout import Lake
from tests.builders import (
    TABLE_COLUMNS,
    NOON,
    list_data_files,
    deliver,
    read_json_rows,
    ingest_payloads,
    write_capture,
    write_logs,
)
from tests.comparison import assert_rows


@pytest.fixture
def run(spark):
    def run_command(command: str, *flags: str, **options: object) -> None:
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([command, *flags, *option_args], spark)

    return run_command


@pytest.fixture
def result(spark, run, tmp_path_factory):
    def run_and_read(command: str, **options: object):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        run(command, output=output_path, **options)
        return spark.read.parquet(output_path)

    return run_and_read


@pytest.fixture
def source(topic) -> str:
    lines = ["2024-03-01 10:00:00,10.0.0.1,A/1", "2024-03-02 10:00:00,10.0.0.2,B/2"]
    deliver(topic, [*lines, "1709287200,10.0.0.3,A/1"])
    return topic.path.removesuffix(topic.name)


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [[], ["load", "--landing=x"], ["--conf=novalue", "preview", "--table=x"]],
)
def test_rejects_incomplete_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_pipeline_stages_run_as_separate_jobs(run, source, lake, capsys):
    landing = lake.landing("logs").path
    run("ingest", source=source, lake=lake.root, source_option="maxFilesPerTrigger=5")
    run("stream-metrics", source=source, lake=lake.root, window=3600)
    run("batch-metrics", landing=landing, metrics=lake.metrics)
    run(
        "load",
        "--keep-further",
        landing=landing,
        table=lake.table,
        run_log=lake.run_log,
    )
    assert "10.0.0.3" in capsys.readouterr().out
    run("compact", landing=landing, merged=lake.merged, run_log=lake.run_log)
    assert [entry["rows_taken"] for entry in read_json_rows(lake.run_log)] == [3, 3]
    run("count", table=lake.table, key="agent", metrics=lake.metrics)
    run("unused", lake=lake.root)
    assert "retired file" in capsys.readouterr().out
    agent_counts = [{"agent": "A/1", "count": 2}, {"agent": "B/2", "count": 1}]
    assert read_json_rows(f"{lake.metrics}/batch/agent") == agent_counts
    assert read_json_rows(f"{lake.metrics}/by/agent") == agent_counts
    (closed_window,) = read_json_rows(f"{lake.metrics}/streaming/daily")
    assert closed_window["window"]["end"] == "2024-03-01T11:00:00.000Z"
    assert len(read_json_rows(lake.merged)) == 3


def test_salvaged_records_can_be_merged_and_replayed(
    spark, run, source, lake, tmp_path
):
    run("ingest", "--validate", source=source, lake=lake.root)
    run("load", landing=lake.landing("logs").path, table=lake.table)
    run("new-addresses", source=source, lake=lake.root)
    assert_rows(
        spark.read.parquet(lake.live("new_addresses").path).select("ip"),
        [("10.0.0.3",)],
    )
    run("salvage", lake=lake.root, output=tmp_path / "salvaged")
    run("merge", staged=tmp_path / "salvaged", table=lake.table)
    run("replay", table=lake.table, source=source, topic="again")
    run("live", view="daily_totals", source=source, topic="again", lake=lake.root)
    assert_rows(spark.read.parquet(lake.live("daily_totals").path), [("2024-03-01", 2)])


def test_table_maintenance_commands(spark, run, source, lake, tmp_path):
    rows = [
        ("2024-02-01", "old", "A"),
        ("2024-03-01", "damaged", "A"),
        ("2024-03-05", "x", None),
    ]
    staged_path = write_logs(tmp_path / "staged", rows)
    labels_path = write_logs(
        tmp_path / "labels", [("10.0.0.1", False, NOON)], TABLE_COLUMNS["ip_labels"]
    )
    run("append", staged=staged_path, table=lake.table)
    run("clean-append", staged=staged_path, table=lake.table)
    run("consolidate", table=lake.table)
    day = "2024-03-01"
    run("rebuild-days", source=source, table=lake.table, first_day=day, last_day=day)
    run("expire", table=lake.table, cutoff="2024-03-01")
    run("clean-table", table=lake.table)
    run("mask", table=lake.table, labels=labels_path)
    assert_rows(read_logs(spark, lake.table).select("ip"), [("10.0.0.0",)])


def test_audits_live_landing_directory_against_commit_log(spark, result, topic, lake):
    landing = Path(lake.landing(topic.name).path)
    files = {}
    for status in ("ok", "resized", "missing"):
        ingest_payloads(spark, topic, lake, [f"2024-03-01,{status},A"])
        (files[status],) = list_data_files(landing) - set(files.values())
    files["missing"].unlink()
    files["uncommitted"] = landing / "part-orphan.json"
    files["uncommitted"].write_text('{"port":80}\n')
    # Simulate a partial write with a truncated JSON line.
    files["resized"].write_text('{"ip":"res')
    (landing / f".{files['resized'].name}.crc").unlink()
    audit = partial(result, "check-landing", landing=landing)
    statuses_df = audit(audit="files").select("status", "file_name")
    assert_rows(statuses_df, [(status, file.name) for status, file in files.items()])
    assert_rows(audit(audit="corrupt_lines").select("corrupt_line"), [('{"ip":"res',)])
    assert_rows(
        audit(audit="fields").filter("field = 'port'"), [("port", "number", 1, 1)]
    )


def test_stored_results_are_queryable_without_raw_logs(
    run, result, source, lake, tmp_path
):
    rows = [("2024-03-01", "a", "A"), ("2024-03-01", "b", "A")]
    staged_path = write_logs(tmp_path / "staged", rows)
    run("append", staged=staged_path, table=lake.table)
    run("summarize", lake=lake.root)
    for _ in range(2):
        run("upsert", staged=staged_path, lake=lake.root, increment="first")
    assert_rows(
        result("screen", staged=staged_path, lake=lake.root),
        [(*row, True) for row in rows],
    )
    daily_df = result("show", stored="running_metrics", lake=lake.root).filter(
        "metric = 'daily'"
    )
    assert_rows(daily_df, [("daily", "2024-03-01", 2, "inserted")])

    run("cycle", source=source, lake=lake.root)
    run("expire", table=lake.table, cutoff="2024-03-02")
    run("summarize", lake=lake.root)
    overall_df = result("show", stored="distinct_ips", lake=lake.root).filter(
        "period = 'all'"
    )
    assert_rows(overall_df, [("all", None, 3, 3)])


def test_report_and_model_commands(run, result, source, lake, tmp_path):
    run("cycle", source=source, lake=lake.root)
    top_ips_df = result(
        "analyze", report="top_ips", table=lake.table, first_day="2024-03-02"
    )
    assert_rows(top_ips_df.select("day", "ip"), [("2024-03-02", "10.0.0.2")])
    local_days_df = result("local-days", table=lake.table, zone="Pacific/Kiritimati")
    assert_rows(local_days_df, [("2024-03-02", 1), ("2024-03-03", 1), (None, 1)])
    assert_rows(result("check-topic", check="offset_gaps", source=source), [])

    labels_path = write_logs(
        tmp_path / "labels", [("10.0.0.1", True, NOON)], TABLE_COLUMNS["ip_labels"]
    )
    model_options = {"table": lake.table, "model": tmp_path / "model"}
    run("train", labels=labels_path, cutoff=NOON + timedelta(days=1), **model_options)
    assert_rows(result("score", **model_options).select("score"), [(1.0,)] * 3)

    capture = write_capture(tmp_path / "capture", lake_logs=[("t", "ip", "A")] * 25)
    assert_rows(
        result("rehearse", query="lake_preview", capture=capture),
        [("A", "ip", "t")] * 20,
    )


def test_commands_combining_stream_table_and_labels(
    spark, run, result, source, tmp_path
):
    lake = Lake(str(tmp_path / "lake"))
    labels_path = write_logs(
        tmp_path / "labels", [("10.0.0.1", True, NOON)], TABLE_COLUMNS["ip_labels"]
    )
    stream_options = {"source": source, "lake": lake.root}
    run("cycle", **stream_options)
    run("serving-view", cutoff="2024-03-02", **stream_options)
    serving_df = result("show", stored="serving_view", lake=lake.root)
    assert_rows(
        serving_df, [("2024-03-01", "A/1", 1, 0, 1), ("2024-03-02", "B/2", 0, 1, 1)]
    )

    run("stream-metrics", **stream_options)
    open_windows_df = result("show", stored="open_windows", lake=lake.root)
    assert_rows(
        open_windows_df.select("label"), [("10.0.0.2",), ("B/2",), ("2024-03-02",)]
    )
    run("backfill", table=lake.table, metrics=lake.metrics)
    assert len(read_json_rows(f"{lake.metrics}/backfill/ip")) == 2

    run("sender-counts", labels=labels_path, **stream_options)
    senders_df = spark.read.parquet(lake.live("sender_counts").path)
    assert_rows(senders_df.select("sender", "count"), [("robot", 1)])
    limits_df = result(
        "analyze", report="rate_limits", table=lake.table, labels=labels_path
    )
    assert_rows(
        limits_df.select("sender", "ips").distinct(), [("robot", 1), ("unknown", 1)]
    )
    with pytest.raises(SystemExit, match="needs --labels"):
        run("analyze", report="rate_limits", table=lake.table)

    date_range = {"first_day": "2024-03-01", "last_day": "2024-03-01"}
    assert result("forecast", table=lake.table, **date_range).count() == 168

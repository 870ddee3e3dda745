"""Tests that compaction, load and recount process each committed file once, despite failures."""

import os
import shutil
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from loglake.jobs.compaction import compact_landing, read_merged
from loglake.jobs.cycle import run_cycle
from loglake.jobs.housekeeping import find_unused_paths
from loglake.jobs.lake_table import (
    append_logs,
    clean_in_place,
    load_landing,
    open_lake_table,
)
from loglake.jobs.metrics import read_metrics, recount_landing
from loglake.jobs.run_log import log_compaction, read_run_log
from loglake.layout import Lake
from loglake.plans.maintenance import compact_and_load_all_fields
from loglake.schemas import SchemaMismatchError
from loglake.sources.landing import COMPACT, LOAD, LandingZone
from loglake.sources.outputs import RunFolder
from loglake.sources.storage import Storage
from loglake.sources.tables import open_table
from loglake.streaming.runner import await_all
from loglake.streaming.running_totals import read_serving_view, start_serving_view
from tests.builders import (
    NOON,
    list_data_files,
    deliver,
    read_json_rows,
    ingest_payloads,
    make_logs_df,
    write_capture,
)
from tests.comparison import assert_rows, collect_rows
from tests.test_execution_plans import count_rows_read


def line(ip: str) -> str:
    return f"2024-03-01 10:00:00,{ip},A"


def collect_ips(logs_df) -> list[str]:
    return sorted(ip for (ip,) in collect_rows(logs_df.select("ip")))


@pytest.mark.parametrize("target_bytes, files", [(10**6, 1), (44, 3)])
def test_compacted_file_count_depends_on_input_and_target_size(
    spark, tmp_path, lake, target_bytes, files
):
    landing = tmp_path / "plain"
    landing.mkdir()
    for index in range(12):
        (landing / f"{index}.json").write_text(f'{{"ip":"{index % 10}"}}\n')
    compact_landing(spark, str(landing), lake.merged, target_bytes=target_bytes)
    assert len(list_data_files(lake.merged)) == files
    assert read_json_rows(lake.merged) == [{"ip": ip} for ip in "001123456789"]


def test_uncommitted_files_are_neither_read_nor_retired(spark, topic, lake):
    landing = ingest_payloads(spark, topic, lake, [line("a")])
    Path(landing, "part-orphan.json").write_text('{"ip":"orphan"}\n')
    assert collect_ips(LandingZone(spark, landing).read()) == ["a"]
    files_before = list_data_files(landing)
    compact_landing(spark, landing, lake.merged, without_table=True)
    assert collect_ips(read_merged(spark, lake.merged)) == ["a"]
    ((retired_file,),) = collect_rows(LandingZone(spark, landing).retired_files())
    assert "orphan" not in retired_file and list_data_files(landing) == files_before


def test_file_arriving_mid_run_is_processed_by_next_run(spark, tmp_path, lake):
    landing = tmp_path / "a [plain] folder"
    original_publish = RunFolder.publish
    landing.mkdir()
    (landing / "first+1 %.json").write_text('{"ip":"a"}\n')

    def add_file_then_publish(*args):
        (landing / "second+1 %.json").write_text('{"ip":"b"}\n')
        original_publish(*args)

    zone = LandingZone(spark, str(landing))
    with patch.object(RunFolder, "publish", add_file_then_publish):
        compact_landing(spark, zone.path, lake.merged, without_table=True)
    assert collect_ips(zone.read()) == ["b"]
    os.utime(landing / "second+1 %.json", (1e9, 1e9))
    compact_landing(spark, zone.path, lake.merged, without_table=True)
    assert_rows(
        read_merged(spark, lake.merged).select("ip", "run_no"), [("a", 1), ("b", 2)]
    )
    assert collect_ips(zone.read()) == []


def test_initial_load_includes_retired_files_or_fails_if_missing(
    spark, topic, lake, tmp_path
):
    landing = ingest_payloads(spark, topic, lake, [line("a")])
    (retired_file,) = list_data_files(landing)
    compact_landing(spark, landing, lake.merged, without_table=True)
    table, second_table = (
        open_lake_table(spark, path) for path in (lake.table, str(tmp_path / "late"))
    )
    load_landing(table, ingest_payloads(spark, topic, lake, [line("b")]))
    assert collect_ips(table.read()) == ["a", "b"]
    retired_file.unlink()
    with pytest.raises(FileNotFoundError, match="lacks 1 rows"):
        load_landing(second_table, landing)
    load_landing(second_table, landing, missing_rows=1)
    assert collect_ips(second_table.read()) == ["b"]


def test_run_records_only_new_files_and_idle_run_writes_nothing(spark, topic, lake):
    for ip in "ab":
        deliver(topic, [line(ip)])
        run_cycle(spark, topic, lake)
    zone = LandingZone(spark, lake.landing(topic.name).path)
    for job in (COMPACT, LOAD):
        processed_files_df = zone.taken_by(job).read("file_name string, run_no int")
        assert_rows(processed_files_df.select("run_no"), [(1,), (2,)])
    paths_before = set(Path(lake.root).rglob("*"))
    run_cycle(spark, topic, lake)
    assert set(Path(lake.root).rglob("*")) == paths_before


def test_moved_lake_skips_processed_files_and_rejects_other_landing_zone(
    spark, lake, tmp_path
):
    landing = Path(lake.landing("logs").path)
    landing.mkdir(parents=True)
    (landing / "0.json").write_text('{"ip":"a"}\n')
    load_landing(open_lake_table(spark, lake.table), str(landing))
    moved_lake = Lake(str(shutil.copytree(lake.root, tmp_path / "moved")))
    Path(moved_lake.landing("logs").path, "1.json").write_text('{"ip":"b"}\n')
    table = open_lake_table(spark, moved_lake.table)
    load_landing(table, moved_lake.landing("logs").path)
    assert collect_ips(table.read()) == ["a", "b"]
    with pytest.raises(ValueError, match="another folder of the same name"):
        load_landing(table, str(landing))


def test_compaction_and_load_preserve_all_fields(spark, tmp_path):
    lines = [
        ("early", 1, '{"timestamp":1711627200.50,"port":80}'),
        ("early", 2, '{"ip":"torn'),
        (
            "late",
            1,
            '{"ip":"a","port":"8\\u0030","Geo":{"z": [1.10, true], "a":{}},"gone":null}',
        ),
    ]
    commits = [("early", 0, 1, NOON - timedelta(hours=1)), ("late", 1, 1, NOON)]
    capture = write_capture(tmp_path, landing_lines=lines, landing_commits=commits)
    expected_per_store = [
        ("1711627200.50", None, None, "port", "80"),
        (None, None, None, None, None),
        (None, "a", None, "port", "80"),
        (None, "a", None, "Geo", '{"a":{},"z":[1.10,true]}'),
    ]
    expected = [
        (store, *row) for store in ("merged", "table") for row in expected_per_store
    ]
    assert_rows(compact_and_load_all_fields(spark, capture), expected)


def test_rows_from_run_interrupted_before_logging_are_logged_once(spark, topic, lake):
    for payloads in ([line("a")], [line("b"), line("c")]):
        compact_landing(
            spark, landing := ingest_payloads(spark, topic, lake, payloads), lake.merged
        )
    for _ in range(2):
        log_compaction(spark, lake.run_log, landing, lake.merged)
    entries = [(1, "compact", 3, 0, 3, 3), (2, "compact", 0, 0, 3, 3)]
    assert_rows(read_run_log(spark, lake.run_log), entries)


def test_files_are_retired_only_after_both_load_and_compaction(spark, topic, lake):
    landing = ingest_payloads(spark, topic, lake, [line("a")])
    table = open_lake_table(spark, lake.table)
    compact_landing(spark, landing, lake.merged)
    assert collect_ips(LandingZone(spark, landing).read()) == ["a"]
    load_landing(table, landing)
    ingest_payloads(spark, topic, lake, [line("b")])
    compact_landing(spark, landing, lake.merged)
    assert collect_ips(LandingZone(spark, landing).read()) == ["b"]
    load_landing(table, landing)
    load_landing(table, landing)
    assert (
        collect_ips(table.read())
        == collect_ips(read_merged(spark, lake.merged))
        == ["a", "b"]
    )


def test_processed_files_are_not_reopened(spark, topic, lake):
    landing = ingest_payloads(spark, topic, lake, [line("a")])
    table = open_lake_table(spark, lake.table)
    load_landing(table, landing)
    # Corrupt the file so that reading it again would fail checksum verification.
    (processed_file,) = list_data_files(landing)
    processed_file.write_text(processed_file.read_text().upper())
    load_landing(table, ingest_payloads(spark, topic, lake, [line("b")]))
    assert collect_ips(table.read()) == ["a", "b"]


def test_load_and_compaction_each_scan_input_once(spark, topic, lake):
    landing = ingest_payloads(spark, topic, lake, [line("a")] * 100)
    table = open_lake_table(spark, lake.table)
    line_and_file_count = 100 + len(list_data_files(landing))
    assert (
        100
        <= count_rows_read(spark, lambda: load_landing(table, landing))
        <= line_and_file_count + 1
    )
    compaction_rows_read = count_rows_read(
        spark, lambda: compact_landing(spark, landing, lake.merged)
    )
    assert 100 <= compaction_rows_read <= line_and_file_count + 1


def test_compacting_many_files_leaves_session_config_unchanged(spark, tmp_path, lake):
    landing = tmp_path / "plain"
    original_conf = spark.conf.getAll
    landing.mkdir()
    for index in range(50):
        (landing / f"{index}.json").write_text('{"ip":"a"}\n')
    compact_landing(spark, str(landing), lake.merged)
    assert read_json_rows(lake.merged) == [{"ip": "a"}] * 50
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("partition_by", ["day", None])
def test_row_counts_are_exact_with_malformed_lines_and_empty_files(
    spark, tmp_path, lake, partition_by
):
    landing = tmp_path / "plain"
    landing.mkdir()
    zone = LandingZone(spark, str(landing))
    table = open_table(spark, lake.table, partition_by=partition_by)
    # Synthetic empty or corrupt files, each with cumulative [total, malformed] row counts.
    input_files = [
        (b"", [0, 0]),
        (
            b'{"ip":"a"}\r\n{"ip":"a"}\n\n{}\n{"ip":null}\n[1]\n\xff\n{"ip":"torn',
            [7, 3],
        ),
        (b" \n\n", [7, 3]),
        (b'{"ip":"a"}\nnull\n', [9, 4]),
    ]
    for index, (content, totals) in enumerate(input_files):
        (landing / f"{index}.json").write_bytes(content)
        load_landing(table, zone.path)
        compact_landing(spark, zone.path, lake.merged)
        assert (
            zone.rows_taken(table)
            == zone.rows_taken(RunFolder(spark, lake.merged))
            == totals
        )
    for stored_df in (table.read(), read_merged(spark, lake.merged)):
        assert_rows(stored_df.select("ip"), [("a",)] * 3 + [(None,)] * 6)
    columns = [
        "timestamp",
        "ip",
        "agent",
        *(["event_time", "day"] if partition_by else []),
    ]
    assert table.read().columns == spark.read.parquet(lake.table).columns == columns
    assert sorted(
        Path(path).stem for (path,) in collect_rows(zone.retired_files())
    ) == ["1", "2", "3"]


def test_load_rejects_table_with_mismatched_schema(spark, topic, lake):
    mismatched_table = open_table(spark, lake.table)
    mismatched_table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        load_landing(
            open_lake_table(spark, lake.table),
            ingest_payloads(spark, topic, lake, [line("a")]),
        )
    assert_rows(open_table(spark, lake.table).read(), [(0,)])


def test_jobs_continue_after_retired_files_are_deleted(spark, topic, lake):
    deliver(topic, [line("a")])
    run_cycle(spark, topic, lake)
    ((kind, path),) = collect_rows(find_unused_paths(spark, lake, topic.name))
    assert kind == "retired file"
    Path(path.removeprefix("file:")).unlink()
    assert collect_ips(
        LandingZone(spark, ingest_payloads(spark, topic, lake, [line("b")])).read()
    ) == ["b"]
    run_cycle(spark, topic, lake)
    assert collect_ips(open_lake_table(spark, lake.table).read()) == ["a", "b"]
    assert collect_ips(read_merged(spark, lake.merged)) == ["a", "b"]
    unused_counts = Counter(
        kind for kind, _ in collect_rows(find_unused_paths(spark, lake, topic.name))
    )
    assert unused_counts == {"retired file": 1, "superseded folder": 3}
    for folder in LandingZone(
        spark, lake.landing(topic.name).path
    ).superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    deliver(topic, [line("c")])
    run_cycle(spark, topic, lake)
    assert collect_ips(open_lake_table(spark, lake.table).read()) == ["a", "b", "c"]


def test_jobs_continue_after_superseded_folders_are_deleted(spark, topic, lake):
    history_df = make_logs_df(spark, [("2024-02-01", "old", "A")])
    view = lake.live("serving_view")
    for ip in "abc":
        deliver(topic, [line(ip)])
        run_cycle(spark, topic, lake)
        await_all(
            start_serving_view(spark, topic, view, history_df, datetime(2024, 3, 1))
        )
    open_lake_table(spark, lake.table).consolidate(target_bytes=10**6)
    with patch.object(Storage, "rename", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            append_logs(open_lake_table(spark, lake.table), history_df)
    assert (
        find_unused_paths(spark, lake, topic.name)
        .filter("kind = 'failed draft'")
        .isEmpty()
    )
    unused_df = find_unused_paths(spark, lake, topic.name, timedelta(0)).filter(
        "kind != 'retired file'"
    )
    folders = [Path(path.removeprefix("file:")) for _, path in collect_rows(unused_df)]
    counts_by_dataset = Counter(
        folder.relative_to(lake.root).parts[0] for folder in folders
    )
    assert counts_by_dataset == {"table": 2, "metrics": 2, "live": 2}
    for folder in folders:
        shutil.rmtree(folder)
    run_cycle(spark, topic, lake)
    assert collect_ips(open_lake_table(spark, lake.table).read()) == ["a", "b", "c"]
    assert collect_ips(read_merged(spark, lake.merged)) == ["a", "b", "c"]
    assert_rows(read_serving_view(spark, view.path).select("count"), [(1,), (3,)])


def test_cycle_counts_incrementally_unless_table_was_rewritten(spark, topic, lake):
    def run_cycle_and_get_counts(*new_ips: str) -> list[int]:
        deliver(topic, list(map(line, new_ips)))
        run_cycle(spark, topic, lake)
        return [row["count"] for row in read_json_rows(f"{lake.metrics}/batch/ip")]

    assert run_cycle_and_get_counts("a", "a") == [2]
    (counted_file,) = list_data_files(lake.table)
    content = counted_file.read_bytes()
    # Temporarily corrupt the file so that opening it would fail.
    counted_file.write_bytes(bytes(len(content)))
    assert run_cycle_and_get_counts("a", "b") == [3, 1]
    counted_file.write_bytes(content)
    clean_in_place(open_lake_table(spark, lake.table))
    assert run_cycle_and_get_counts("b") == [1, 2]


def test_cycle_recovers_from_failure_before_each_commit(spark, topic, lake):
    deliver(topic, [line("a"), line("a")])
    original_rename = Storage.rename
    for stage in ("/_changes", "/table", "/load", "/merged", "/compact", "/metrics"):

        def fail_at_stage(storage, src, dst, stage=stage):
            if storage.uri.endswith(stage):
                raise InterruptedError(stage)
            original_rename(storage, src, dst)

        with patch.object(Storage, "rename", fail_at_stage), pytest.raises(
            InterruptedError
        ):
            run_cycle(spark, topic, lake)
    deliver(topic, [line("b")])
    run_cycle(spark, topic, lake)
    assert collect_ips(open_lake_table(spark, lake.table).read()) == ["a", "a", "b"]
    assert [row["ip"] for row in read_json_rows(lake.merged)] == ["a", "a", "b"]
    counts = read_json_rows(f"{lake.metrics}/batch/ip")
    assert counts == [{"ip": "a", "count": 2}, {"ip": "b", "count": 1}]


def test_recount_overwrites_all_three_json_metric_folders(spark, topic, lake):
    recount_landing(spark, lake.landing(topic.name).path, lake.metrics)
    assert_rows(read_metrics(spark, lake.metrics), [])
    recount_landing(
        spark, ingest_payloads(spark, topic, lake, [line("a")]), lake.metrics
    )
    recount_landing(
        spark, ingest_payloads(spark, topic, lake, [line("a"), "junk"]), lake.metrics
    )
    labels = {
        "ip": {"ip": "a"},
        "agent": {"agent": "A"},
        "daily": {"day": "2024-03-01"},
    }
    for metric, label in labels.items():
        counts = read_json_rows(f"{lake.metrics}/batch/{metric}")
        assert sorted(counts, key=len) == [{"count": 1}, {**label, "count": 2}]

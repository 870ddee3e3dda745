"""Tests for the jobs that modify the lake table and the stored aggregates."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from loglake.jobs import lake_table
from loglake.jobs.metrics import backfill_window_metrics
from loglake.jobs.privacy import mask_personal_addresses
from loglake.jobs.registry import add_to_registry
from loglake.jobs.retention import counts_by_store, expire_before, read_archive
from loglake.operators.upsert import AggregateTable
from loglake.schemas import LOG_FIELDS, SchemaMismatchError
from tests.builders import (
    TABLE_COLUMNS,
    LONG,
    NOON,
    TEXT,
    make_df,
    read_json_rows,
    make_logs_df,
    write_logs,
)
from tests.comparison import assert_rows

DAY1_ROW = ("2024-03-01 10:00:00", "a", "A")
DAY2_MORNING_ROW = ("2024-03-02 08:00:00", "a", None)
DAY2_EVENING_ROW = ("2024-03-02 20:00:00", "b", "B")
DAY3_ROW = ("2024-03-03 00:00:00", "c", "A")
UNDATED_ROW = ("n/a", "d", "A")
ROWS = [DAY1_ROW, DAY1_ROW, DAY2_MORNING_ROW, DAY2_EVENING_ROW, DAY3_ROW, UNDATED_ROW]


@pytest.fixture
def table(spark, lake):
    partitioned_table = lake_table.open_lake_table(spark, lake.table)
    lake_table.append_logs(partitioned_table, make_logs_df(spark, ROWS))
    return partitioned_table


def assert_table_rows(table, expected: list[tuple]) -> None:
    assert_rows(
        lake_table.read_logs(table.spark, table.path).select(*LOG_FIELDS), expected
    )
    assert_rows(table.spark.read.parquet(table.path).select(*LOG_FIELDS), expected)


def list_partition_files(table, *days: str) -> set[str]:
    return {
        file
        for file in table.read().inputFiles()
        if any(f"{day}/" in file for day in days)
    }


def test_append_cleans_only_input_and_in_place_cleans_whole_table(table, tmp_path):
    lake_table.clean_and_append(
        table, write_logs(tmp_path / "staged", [DAY3_ROW, DAY3_ROW, DAY2_MORNING_ROW])
    )
    assert_table_rows(table, [*ROWS, DAY3_ROW])
    lake_table.clean_in_place(table)
    assert_table_rows(table, [DAY1_ROW, DAY2_EVENING_ROW, DAY3_ROW, UNDATED_ROW])


def test_rejects_staged_files_with_mismatched_schema(table, tmp_path):
    missing_column_path = write_logs(
        tmp_path / "lacking", [("t", "a")], {"timestamp": TEXT, "ip": TEXT}
    )
    wrong_type_path = write_logs(
        tmp_path / "numeric", [(1, 2, 3)], dict.fromkeys(LOG_FIELDS, LONG)
    )
    for staging_path in (missing_column_path, wrong_type_path):
        with pytest.raises(SchemaMismatchError):
            lake_table.clean_and_append(table, staging_path)
    (tmp_path / "empty").mkdir()
    lake_table.clean_and_append(table, str(tmp_path / "empty"))
    assert_table_rows(table, ROWS)


def test_merge_is_idempotent(spark, table):
    new_rows = [("2024-03-01T10:00:00", "a", "A"), (None, None, None)]
    for _ in range(2):
        lake_table.merge_new_rows(
            table,
            make_logs_df(
                spark, [DAY1_ROW, DAY2_MORNING_ROW, UNDATED_ROW, *new_rows, *new_rows]
            ),
        )
    assert_table_rows(table, ROWS + new_rows)


def test_rebuild_clears_days_without_records_and_preserves_other_partitions(
    spark, table
):
    untouched_files = list_partition_files(table, "03-03", "PARTITION__")
    replacement = ("2024-03-01 23:59:59", "z", "Z")
    for _ in range(2):
        logs_df = make_logs_df(spark, [replacement, DAY3_ROW, UNDATED_ROW])
        lake_table.rebuild_days(table, logs_df, date(2024, 3, 1), date(2024, 3, 2))
    assert_table_rows(table, [replacement, DAY3_ROW, UNDATED_ROW])
    assert len(untouched_files) == 2 and untouched_files < set(
        table.read().inputFiles()
    )


def test_retention_preserves_counts_across_failures_and_reruns(table):
    cutoff = datetime(2024, 3, 2, 12)
    with patch.object(table, "replace_partitions", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            expire_before(table, cutoff)
    assert_rows(read_archive(table), [])
    for run_cutoff in (datetime(2024, 3, 2), cutoff, cutoff):
        expire_before(table, run_cutoff)
    assert_table_rows(table, [DAY2_EVENING_ROW, DAY3_ROW, UNDATED_ROW])
    archived_df = counts_by_store(table).filter("store = 'archive'").drop("store")
    assert_rows(archived_df, [("2024-03-01", "A", 2), ("2024-03-02", None, 1)])


def test_compacts_only_partitions_with_multiple_small_files(spark, table):
    lake_table.append_logs(table, make_logs_df(spark, [DAY1_ROW, UNDATED_ROW]))
    untouched_files = list_partition_files(table, "03-02", "03-03")
    table.consolidate(target_bytes=1)
    assert len(table.read().inputFiles()) == 6
    table.consolidate(target_bytes=10**6)
    assert len(
        table.read().inputFiles()
    ) == 4 and untouched_files == list_partition_files(table, "03-02", "03-03")
    assert_table_rows(table, [*ROWS, DAY1_ROW, UNDATED_ROW])


def test_masking_uses_latest_label_and_matches_all_ip_formats(spark, lake):
    later = NOON + timedelta(hours=1)
    labels = [
        ("10.1.2.3", True, NOON),
        ("10.1.2.3", False, later),
        ("10.1.2.3", False, later),
        (" 10.1.2.3", False, NOON),
        ("2001:db8::1", False, NOON),
        ("2001:db8::1", None, later),
        ("10.9.9.9:80", False, NOON),
        ("10.9.9.9", True, later),
    ]
    expected_by_ip = {
        "10.1.2.3": "10.1.2.0",
        "010.001.002.003:443": "10.1.2.0",
        "[2001:DB8::1]:80": "masked",
        "10.9.9.9": "10.9.9.9",
        "10.1.2.4": "10.1.2.4",
        "-": "-",
        None: None,
    }
    table = lake_table.open_lake_table(spark, lake.table)
    lake_table.append_logs(
        table,
        make_logs_df(spark, [("2024-03-01", ip, "A") for ip in expected_by_ip] * 2),
    )
    mask_personal_addresses(table, make_df(spark, labels, **TABLE_COLUMNS["ip_labels"]))
    assert_table_rows(
        table, [("2024-03-01", ip, "A") for ip in expected_by_ip.values()] * 2
    )


def test_masks_addresses_inside_misparsed_fields(spark, lake):
    labels = [("10.1.2.3", False, NOON), ("2001:db8::1", False, NOON)]
    expected_by_row = {
        ("2024-03-01;10.1.2.3;A", None, None): ("2024-03-01;10.1.2.0;A", None, None),
        ("2001:DB8:0:0:0:0:0:1", "10:00:00", "A"): ("masked", "10:00:00", "A"),
        ("t", "10.1.2.3 via 10.1.2.33", "10.1.2.3"): (
            "t",
            "10.1.2.0 via 10.1.2.33",
            "10.1.2.0",
        ),
        ("[2001:db8::1]", "-", "010.1.2.3 110.1.2.3"): (
            "[masked]",
            "-",
            "10.1.2.0 110.1.2.3",
        ),
    }
    table = lake_table.open_lake_table(spark, lake.table)
    lake_table.append_logs(table, make_logs_df(spark, list(expected_by_row)))
    mask_personal_addresses(table, make_df(spark, labels, **TABLE_COLUMNS["ip_labels"]))
    assert_table_rows(table, list(expected_by_row.values()))


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_registry_is_independent_of_batch_order(spark, lake, order):
    tied_rows = [("2024-03-05 00:00:00", "a", agent) for agent in (None, "B", "C")]
    batches = {
        "old": [(DAY1_ROW[0], "a", "Z"), tied_rows[0], UNDATED_ROW],
        "new": tied_rows[1:],
    }
    for name in order:
        assert add_to_registry(make_logs_df(spark, batches[name]), lake.registry, name)
    assert not add_to_registry(
        make_logs_df(spark, batches["old"]), lake.registry, "old"
    )
    expected = [("a", datetime(2024, 3, 1, 10), datetime(2024, 3, 5), 4, "C")]
    assert_rows(AggregateTable(spark, lake.registry).read(), expected)


def test_backfill_writes_nested_windows_in_utc(spark, lake):
    backfill_window_metrics(make_logs_df(spark, [DAY2_EVENING_ROW]), lake.metrics)
    backfill_window_metrics(
        make_logs_df(spark, [DAY1_ROW, DAY1_ROW, UNDATED_ROW]), lake.metrics
    )
    window = {"start": "2024-03-01T10:00:00.000Z", "end": "2024-03-01T10:10:00.000Z"}
    assert read_json_rows(f"{lake.metrics}/backfill/ip") == [
        {"window": window, "ip": "a", "count": 2}
    ]

"""Test that folder and table writes are atomic and non-destructive."""

import shutil
from pathlib import Path
from unittest.mock import Mock, call, patch

import pytest
from pyspark.sql import DataFrameWriter

from loglake.schemas import LOG_SCHEMA, SchemaMismatchError, empty_dataframe
from loglake.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    staged,
)
from loglake.sources.outputs import (
    ConcurrentModificationError,
    IncrementId,
    RunFolder,
    WriteMetrics,
    overwrite_folder,
)
from loglake.sources.storage import Storage
from loglake.sources.tables import DeltaTable, ParquetTable, open_table
from loglake.sources.topics import open_topic
from tests.builders import (
    LONG,
    TEXT,
    with_task_failure,
    make_df,
    read_json_rows,
    make_logs_df,
    write_logs,
)
from tests.comparison import assert_rows

A, B = ("t1", "a", "A"), ("t2", "b", None)


def test_overwrite_folder_writes_plain_files_and_archives_old_data(spark, tmp_path):
    folder = str(tmp_path / "out [1]")
    overwrite_folder(make_logs_df(spark, [A]), folder)
    overwrite_folder(make_logs_df(spark, [B]), folder)
    with pytest.raises(Exception, match="is not true"):
        overwrite_folder(with_task_failure(make_logs_df(spark, [A])), folder)
    assert (
        read_json_rows(folder)
        == read_json_rows(str(tmp_path))
        == [{"timestamp": "t2", "ip": "b"}]
    )
    assert read_json_rows(str(tmp_path / "_replaced")) == [
        {"timestamp": "t1", "ip": "a", "agent": "A"}
    ]


def test_run_folder_hides_failed_and_conflicting_writes(spark, tmp_path):
    path = str(tmp_path)
    schema = "ip string, run_no int"
    folder = RunFolder(spark, path, "json")
    concurrent_writer = RunFolder(spark, path, "json")
    assert_rows(folder.read(schema), [])
    folder.append(None, {"kept": 1})
    assert_rows(folder.read(schema), [])
    with pytest.raises(Exception, match="is not true"):
        folder.append(with_task_failure(make_logs_df(spark, [B])), {"kept": 2})
    with pytest.raises(ConcurrentModificationError):
        concurrent_writer.append(make_logs_df(spark, [B]))
    folder.append(make_logs_df(spark, [A]), {"added": True})
    reopened = RunFolder(spark, path, "json")
    assert reopened.notes == {"kept": 1, "added": True}
    assert_rows(reopened.read(schema), [("a", 2)])
    assert len(read_json_rows(path)) == len(list(tmp_path.glob("run_no=*/*.json"))) == 1


def test_run_numbering_is_preserved_after_deleting_oldest_runs(spark, tmp_path):
    for run_no in range(1, 4):
        RunFolder(spark, str(tmp_path / "runs")).append(None, {"number": run_no})
        open_table(spark, str(tmp_path / "table")).append(make_logs_df(spark, [A]))
    shutil.rmtree(tmp_path / "runs" / "run_no=1")
    shutil.rmtree(tmp_path / "table" / "_changes" / "run_no=1")
    folder = RunFolder(spark, str(tmp_path / "runs"))
    assert (folder.runs, folder.notes) == (3, {"number": 3})
    assert_rows(open_table(spark, str(tmp_path / "table")).read(), [A] * 3)


def test_append_creates_table_and_keeps_duplicates(spark, tmp_path):
    path = str(tmp_path / "a {table}")
    with pytest.raises(FileNotFoundError):
        open_table(spark, path).read()
    assert_rows(open_table(spark, path).read(LOG_SCHEMA), [])
    open_table(spark, path).append(make_logs_df(spark, [A, B]))
    open_table(spark, path).append(
        make_logs_df(spark, [A]).select("agent", "ip", "timestamp")
    )
    assert_rows(open_table(spark, path).read(), [A, A, B])


@pytest.mark.parametrize("change", ["append", "replace"])
def test_rejected_or_failed_write_leaves_table_unchanged(spark, tmp_path, change):
    table = ParquetTable(spark, str(tmp_path))
    table.append(make_logs_df(spark, [A]), {"step": 1})
    numeric_ip_df = make_df(spark, [("t", 1, "A")], timestamp=TEXT, ip=LONG, agent=TEXT)
    for mismatched_df in (numeric_ip_df, make_logs_df(spark, [B]).drop("agent")):
        with pytest.raises(SchemaMismatchError):
            getattr(table, change)(mismatched_df)
    with pytest.raises(Exception, match="is not true"):
        getattr(table, change)(with_task_failure(make_logs_df(spark, [B])), {"step": 2})
    reopened = ParquetTable(spark, str(tmp_path))
    assert reopened.notes["step"] == 1
    assert_rows(reopened.read(), [A])
    assert_rows(spark.read.parquet(str(tmp_path)), [A])


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = ParquetTable(spark, str(tmp_path))
    second_writer = ParquetTable(spark, str(tmp_path))
    first_writer.append(make_logs_df(spark, [A]))
    with pytest.raises(ConcurrentModificationError):
        second_writer.append(make_logs_df(spark, [B]))
    assert_rows(ParquetTable(spark, str(tmp_path)).read(), [A])
    assert_rows(spark.read.parquet(str(tmp_path)), [A])


@pytest.mark.parametrize("partitions", [[], ["agent"]])
def test_existing_table_stays_readable_as_plain_parquet_after_writes(
    spark, tmp_path, partitions
):
    path = str(tmp_path / "table")
    make_logs_df(spark, [A, B]).write.partitionBy(partitions).parquet(path)
    table = open_table(spark, path, partition_by="day")
    table.append(make_logs_df(spark, [B]))
    assert_rows(spark.read.parquet(path), [A, B, B])
    table.replace(table.read().dropna())
    assert_rows(spark.read.parquet(path), [A])
    (superseded_folder,) = table.superseded_folders()
    assert_rows(spark.read.parquet(superseded_folder), [A, B, B])


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_commit_is_rolled_forward_or_discarded(spark, tmp_path, renames):
    table = ParquetTable(spark, str(tmp_path), partition_by="agent")
    original_rename = Storage.rename
    table.append(make_logs_df(spark, [A, B]))
    remaining_renames = iter(range(renames))

    def rename_or_interrupt(storage, source, destination):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_rename(storage, source, destination)

    with patch.object(Storage, "rename", rename_or_interrupt), pytest.raises(
        InterruptedError
    ):
        table.replace(make_logs_df(spark, [A, A, B, B]), {"replaced": True})
    assert ("replaced" in open_table(spark, str(tmp_path)).notes) == bool(renames)
    assert_rows(spark.read.parquet(str(tmp_path)), [A, B] * (2 if renames else 1))


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), partition_by="agent")
    table.append(make_logs_df(spark, [A, B, ("t3", "c", "x/y=z")]))
    assert table.partitions() == {"A", "x/y=z"}
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions({"A"}, make_logs_df(spark, [B]))
    table.replace_partitions({"x/y=z"}, make_logs_df(spark, []))
    assert_rows(table.read(), [A, B])


def test_append_to_streaming_sink_folder_is_rejected(spark, tmp_path):
    table = open_table(spark, write_logs(tmp_path / "sink", [A]))
    (tmp_path / "sink" / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="a stream owns"):
        table.append(make_logs_df(spark, [B]))


def test_delta_table_delegates_to_delta_connector(spark, tmp_path):
    table = open_table(spark, str(tmp_path), "delta", "agent")
    logs_df = make_logs_df(spark, [A])
    with patch.object(DataFrameWriter, "save") as mock_save:
        table.append(logs_df, {"loaded": 3}, IncrementId("landing", 3, "stream id"))
        table.replace(logs_df)
        table.replace_partitions({"B", "A"}, logs_df)
        with pytest.raises(SchemaMismatchError):
            table.append(logs_df.drop("ip"))
    assert mock_save.call_args_list == [
        call(table.path, "delta", "append", txnAppId="stream id", txnVersion=3),
        call(table.path, "delta", "overwrite"),
        call(table.path, "delta", "overwrite", replaceWhere="agent IN ('A', 'B')"),
    ]
    (tmp_path / "_delta_log").mkdir()
    with patch.object(type(spark.read), "load", return_value=logs_df) as mock_load:
        reopened = open_table(spark, str(tmp_path))
        assert reopened.read() is logs_df and reopened.notes["loaded"] == 3
    mock_load.assert_called_with(table.path, "delta")


def test_write_metrics_are_recorded_when_delta_skips_write(spark, tmp_path):
    table = open_table(spark, str(tmp_path), "delta", "agent")
    original_save = DataFrameWriter.save
    logs_df = make_logs_df(spark, [A, B, B]).selectExpr("*", "agent IS NULL AS odd")

    def skip_delta_writes(writer, path=None, file_format=None, *args, **options):
        if file_format != "delta":
            original_save(writer, path, file_format, *args, **options)

    with patch.object(DataFrameWriter, "save", skip_delta_writes):
        table.append(logs_df, tally=WriteMetrics("totals", "odd", [10, 1]))
    assert table.notes["totals"] == [13, 3] and "odd" not in table.schema.names


def test_write_metrics_are_collected_after_shuffle_to_avoid_double_counting(
    spark, tmp_path
):
    table = open_table(spark, str(tmp_path), partition_by="agent")
    logs_df = make_logs_df(spark, [A, B, B]).selectExpr("*", "agent IS NULL AS odd")
    original_parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as mock_parquet:
        table.append(logs_df, tally=WriteMetrics("totals", "odd", [10, 1]))
    plan = (
        mock_parquet.call_args.args[0]
        ._df._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("CollectMetrics") < plan.index("Exchange")
    assert open_table(spark, str(tmp_path)).notes["totals"] == [13, 3]


def test_kafka_publish_sends_keyless_values_with_given_options():
    mock_df = Mock()
    open_topic("kafka://broker.example:9092", "web", {"kafka.acks": "all"}).publish(
        mock_df
    )
    options = {"topic": "web", "kafka.acks": "all"}
    options["kafka.bootstrap.servers"] = "broker.example:9092"
    mock_df.select.assert_called_once_with("value")
    expected_calls = call.format("kafka").options(**options).save()
    assert mock_df.select.return_value.write.mock_calls == expected_calls.call_list()


def test_existing_table_format_overrides_requested_format(spark, tmp_path):
    assert isinstance(open_table(spark, str(tmp_path), "delta"), DeltaTable)
    open_table(spark, str(tmp_path)).append(make_logs_df(spark, [A]))
    assert isinstance(open_table(spark, str(tmp_path), "delta"), ParquetTable)


def test_kafka_stream_starts_at_earliest_offset_and_uses_common_schema(spark, topic):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    mock_spark = Mock()
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = empty_dataframe(
        spark, connector_schema
    )
    kafka_topic = open_topic(
        "kafka://broker.example:9092", "web", {"minPartitions": "9"}
    )
    assert kafka_topic.stream(mock_spark).dtypes == topic.read(spark).dtypes
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "web",
        "startingOffsets": "earliest",
        "minPartitions": "9",
    }


def test_intermediate_results_are_written_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    with staged(make_logs_df(session, [B])) as staged_df:
        assert_rows(staged_df, [B])
    assert not list(tmp_path.iterdir())
    assert_rows(materialize(make_logs_df(session, [A])), [A])
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_create_scratch_folder_raises_on_cluster_without_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark, "test")

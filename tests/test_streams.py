"""Streaming tests with one run per batch on a shared checkpoint. Malformed records are synthetic."""

import shutil
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loglake.operators.records import encode_records, parse_records
from loglake.operators.upsert import AggregateTable
from loglake.sources.landing import LandingZone
from loglake.streaming import running_totals, views
from loglake.streaming.deduplication import start_clean_records
from loglake.streaming.ingest import (
    read_quarantine,
    start_ingest,
    start_validating_ingest,
)
from loglake.streaming.late_records import start_late_records
from loglake.streaming.new_addresses import start_new_addresses
from loglake.streaming.rankings import start_window_rankings
from loglake.streaming.runner import (
    STREAM_DEFAULTS,
    append_to_folder,
    await_all,
    count_dropped_late_rows,
)
from loglake.streaming.window_metrics import start_window_metrics
from tests.builders import deliver, with_task_failure, read_json_rows, make_logs_df
from tests.comparison import assert_rows


def line(time: str, ip: str = "a", agent: str = "A") -> str:
    return f"2024-03-01 {time},{ip},{agent}"


def make_datetime(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 3, 1, hour, minute)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_crashes(spark, topic, lake):
    """Run a stream once per batch, replay each run's last micro-batch and return the output path."""

    def run(start_stream, *batches: list) -> str:
        output = lake.live("under test")
        for payloads in batches:
            deliver(topic, payloads)
            await_all(start_stream(spark, topic, output))
            delete_last_commit(output.checkpoint)
            await_all(start_stream(spark, topic, output))
        return output.path

    return run


def test_windows_are_emitted_once_and_late_records_are_dropped(spark, topic, lake):
    def run_batch(*times: str) -> tuple[list[tuple], int]:
        deliver(topic, [*map(line, times), None])
        (query,) = start_window_metrics(spark, topic, lake, metrics={"ip": "ip"})
        await_all([query])
        output_rows = read_json_rows(f"{lake.metrics}/streaming/ip")
        assert all(list(row) == ["window", "ip", "count"] for row in output_rows)
        counts = [(row["window"]["start"][11:16], row["count"]) for row in output_rows]
        return counts, count_dropped_late_rows(query)

    assert run_batch("10:00:00", "10:09:59", "10:10:00") == ([], 0)
    assert run_batch("10:05:00", "10:20:00") == ([("10:00", 3)], 0)
    assert run_batch("10:01:00", "10:15:00") == ([("10:00", 3)], 1)
    assert run_batch("10:02:00", "10:40:00") == (
        [("10:00", 3), ("10:10", 2), ("10:20", 1)],
        1,
    )


@pytest.mark.parametrize("max_ahead, counted", [(None, 1), (3600, 2)])
def test_future_timestamp_closes_windows_unless_filtered(
    spark, topic, lake, max_ahead, counted
):
    for payloads in (
        [line("10:00:00"), "2099-01-01,b,B"],
        [line("10:01:00"), line("11:00:00")],
    ):
        deliver(topic, payloads)
        await_all(
            start_window_metrics(
                spark, topic, lake, None, {"ip": "ip"}, max_ahead=max_ahead
            )
        )
    assert [row["count"] for row in read_json_rows(f"{lake.metrics}/streaming/ip")] == [
        counted
    ]


def test_running_stream_ingests_records_as_they_arrive(spark, topic, lake):
    (query,) = start_ingest(spark, topic, lake, every=0)
    try:
        for count in (1, 2):
            topic.publish(encode_records(make_logs_df(spark, [("t", "a", "A")])))
            query.processAllAvailable()
            assert (
                LandingZone(spark, lake.landing(topic.name).path).read().count()
                == count
            )
    finally:
        query.stop()


def test_landing_rejects_reserved_topic_name(lake):
    with pytest.raises(ValueError, match="own folder"):
        lake.landing("table")


def test_query_failure_stops_other_queries_and_raises(spark, topic, lake):
    deliver(topic, [line("10:00:00")])
    (healthy_query,) = start_ingest(spark, topic, lake, every=1)
    failing_query = append_to_folder(
        with_task_failure(parse_records(topic.stream(spark))), lake.live("x"), "json"
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)


def test_ingest_is_exactly_once_after_crash(spark, topic, lake):
    row = ("2024-03-01 10:00:00", "a", 'é\t"/1')
    for _ in range(2):
        topic.publish(encode_records(make_logs_df(spark, [row, row])))
        await_all(start_ingest(spark, topic, lake))
    delete_last_commit(lake.landing(topic.name).checkpoint)
    await_all(start_ingest(spark, topic, lake))
    assert_rows(LandingZone(spark, lake.landing(topic.name).path).read(), [row] * 4)
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 4
    )


def test_console_shows_ten_untruncated_rows(spark, topic, lake, capsys):
    deliver(topic, [line("10:00:00", agent="x" * 300)] * 25)
    await_all(start_ingest(spark, topic, lake, console=True))
    assert capsys.readouterr().out.count("x" * 300) == 10


def test_records_are_ingested_or_quarantined_with_raw_payload(spark, topic, lake):
    for payloads in ([line("10:00:00"), b"\xff"], [None, line("10:00:01", "b")]):
        deliver(topic, payloads)
        await_all(start_validating_ingest(spark, topic, lake))
    delete_last_commit(lake.quarantine(topic.name).checkpoint)
    await_all(start_validating_ingest(spark, topic, lake))
    landed_df = LandingZone(spark, lake.landing(topic.name).path).read()
    quarantined_df = read_quarantine(spark, lake, topic.name).select(
        "msg_offset", "status", "value"
    )
    assert_rows(landed_df.select("ip"), [("a",), ("b",)])
    assert_rows(quarantined_df, [(1, "bad_encoding", b"\xff"), (2, "empty", None)])


def test_deduplication_state_survives_restarts_then_expires(
    spark, lake, tmp_path, run_with_crashes
):
    first_batch = [
        line("10:00:00"),
        line("10:00:00"),
        line("10:15:00"),
        "2024-03-01 23:00:00,short",
    ]
    second_batch = [
        line("10:15:00"),
        line("10:05:00"),
        line("10:05:01"),
        *[line("11:00:00")] * 3,
    ]
    path = run_with_crashes(start_clean_records, first_batch, second_batch)
    expected = [
        (f"2024-03-01 {time}",)
        for time in ("10:00:00", "10:05:01", "10:15:00", "11:00:00")
    ]
    assert_rows(spark.read.parquet(path).select("timestamp"), expected)
    # Spark's state reader cannot open a path with spaces in it.
    checkpoint = shutil.copytree(lake.live("under test").checkpoint, tmp_path / "copy")
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 1


def test_late_records_are_saved_once_with_the_watermark(spark, run_with_crashes):
    batches = [
        ["junk"],
        [line("10:20:00")],
        [line("10:09:59", "late"), line("10:10:00")],
    ]
    late_df = spark.read.parquet(run_with_crashes(start_late_records, *batches))
    assert_rows(late_df.select("ip", "watermark"), [("late", make_datetime(10, 10))])


def test_new_addresses_are_emitted_once(spark, run_with_crashes):
    history_df = make_logs_df(spark, [(None, "known", None)])
    start_stream = partial(start_new_addresses, history=history_df)
    first_batch = [
        line("10:00:00", "known"),
        "n/a,new",
        line("10:00:00", "new", "B"),
        None,
    ]
    path = run_with_crashes(
        start_stream, first_batch, [line("10:00:00", "new"), line("10:00:00", "")]
    )
    assert_rows(
        spark.read.parquet(path).select("ip", "agent"), [("new", None), ("", "A")]
    )


def test_known_addresses_are_not_reloaded_for_each_batch(spark, topic, lake):
    history_df = spark.range(5000).selectExpr("string(id) AS ip")
    for ip in ("17", "new"):
        deliver(topic, [line("10:00:00", ip), line("10:00:00", "4999")])
        (query,) = start_new_addresses(spark, topic, lake.live("new"), history_df)
        await_all([query])
    progress = query.lastProgress
    assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 2
    assert_rows(spark.read.parquet(lake.live("new").path).select("ip"), [("new",)])


def test_deduplication_keeps_epoch_and_pre_epoch_records_in_first_batch(
    spark, run_with_crashes
):
    times = ["1970-01-01 00:00:00", "1969-12-31 23:59:59", "2024-03-01 10:00:00"]
    path = run_with_crashes(start_clean_records, [f"{time},a,A" for time in times * 2])
    assert_rows(
        spark.read.parquet(path).select("timestamp"), [(time,) for time in times]
    )


def test_distinct_ip_estimates_are_within_tolerance_at_high_cardinality(
    spark, run_with_crashes
):
    first_batch = [line("10:00:00", str(n)) for n in range(12_000)]
    second_batch = [line("10:01:00", str(n)) for n in range(6000, 30_000)]
    second_batch += [
        *(line("10:10:00", str(n % 3000)) for n in range(9000)),
        line("11:00:00"),
    ]
    view = views.distinct_ip_estimates
    path = run_with_crashes(
        partial(views.start_view, view=view), first_batch, second_batch
    )
    windows = views.read_view(spark, path, view).orderBy("window_start").collect()
    assert [window["count"] for window in windows] == [36_000, 9000]
    assert [window.approx_ips for window in windows] == pytest.approx(
        [30_000, 3000], rel=0.05
    )


def test_window_ranking_includes_both_runs_and_is_emitted_once(spark, run_with_crashes):
    first_batch = [line("10:00:00", ip) for ip in "abcd"]
    path = run_with_crashes(
        start_window_rankings, first_batch, [line("10:01:00", "d"), line("10:30:00")]
    )
    ranking_df = spark.read.parquet(path).select("rank", "ip", "count", "window_total")
    assert_rows(ranking_df, [(1, "d", 2, 5), (2, "a", 1, 5), (3, "b", 1, 5)])


def test_replayed_batch_is_not_double_counted(spark, run_with_crashes):
    batches = [[line("12:00:00"), None], [line("01:00:00"), "n/a,b"]]
    path = run_with_crashes(running_totals.start_address_totals, *batches)
    totals = AggregateTable(spark, path)
    assert_rows(
        totals.read(), [("a", 2, make_datetime(12)), ("b", 1, None), (None, 1, None)]
    )


@pytest.mark.parametrize("deliveries", [1, 2])
@pytest.mark.parametrize(
    "start", [running_totals.start_address_totals, start_late_records]
)
def test_checkpoint_reset_raises_instead_of_losing_data(
    spark, topic, lake, start, deliveries
):
    output = lake.live("totals")
    for _ in range(deliveries):
        deliver(topic, [line("10:00:00")])
        await_all(start(spark, topic, output))
    reset_output = replace(output, checkpoint=lake.live("fresh").checkpoint)
    with pytest.raises(StreamingQueryException, match="checkpoint reset"):
        await_all(start(spark, topic, reset_output))


def test_file_sink_rejects_reset_checkpoint(spark, topic, lake):
    deliver(topic, [line("10:00:00")])
    await_all(start_ingest(spark, topic, lake))
    reset_output = replace(
        lake.landing(topic.name), checkpoint=lake.live("fresh").checkpoint
    )
    with pytest.raises(ValueError, match="checkpoint reset"):
        append_to_folder(parse_records(topic.stream(spark)), reset_output, "json")


def test_serving_view_switches_from_history_to_stream_at_cutoff(
    spark, run_with_crashes
):
    payloads = [line("09:59:59"), line("10:00:00")]
    history_df = make_logs_df(
        spark, [tuple(payload.split(",")) for payload in payloads]
    )
    start_stream = partial(running_totals.start_serving_view, history=history_df)
    path = run_with_crashes(
        partial(start_stream, cutoff=make_datetime(10)), payloads, payloads
    )
    assert_rows(
        running_totals.read_serving_view(spark, path), [("2024-03-01", "A", 1, 2, 3)]
    )
    with pytest.raises(ValueError, match="cutoff"):
        run_with_crashes(partial(start_stream, cutoff=make_datetime(11)), payloads)


@pytest.mark.parametrize(
    "view, expected",
    [
        (views.sessions, [("a", make_datetime(10), make_datetime(10, 30), 3)]),
        (
            views.hourly_agent_rollup,
            [(make_datetime(10), "A", 2, 1, 2), (make_datetime(10), "B", 1, 1, 1)],
        ),
        (
            views.distinct_ip_estimates,
            [(make_datetime(10), 2, 1), (make_datetime(10, 30), 1, 1)],
        ),
        (partial(views.rate_alerts, limit=2), [(make_datetime(10), "a", 2, 2)]),
        (
            partial(views.sliding_agent_counts, slide=600),
            [
                (make_datetime(10), make_datetime(10, 10), "A", 1),
                (make_datetime(10), make_datetime(10, 10), "B", 1),
                (make_datetime(10, 30), make_datetime(10, 40), "A", 1),
            ],
        ),
    ],
    ids=["sessions", "rollup", "estimates", "alerts", "sliding"],
)
def test_view_restores_open_window_state_after_restart(
    spark, run_with_crashes, view, expected
):
    second_batch = [
        line("10:00:59", agent="B"),
        line("10:30:00"),
        line("12:00:00", "z"),
    ]
    path = run_with_crashes(
        partial(views.start_view, view=view), [line("10:00:00")], second_batch
    )
    assert_rows(views.read_view(spark, path, view), expected)

"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import datetime, timedelta

from loglake.analytics import agents, delivery, sessions, traffic
from loglake.plans.metrics import window_metrics_late_correction
from tests.builders import TABLE_COLUMNS, NOON, make_df, make_logs_df, write_capture
from tests.comparison import assert_rows


def make_topic_records(*arrivals: tuple[float, str | None]) -> list[tuple]:
    """Build topic records from (seconds after noon, payload) pairs."""
    return [
        (
            0,
            offset,
            "logs",
            NOON + timedelta(seconds=second),
            1,
            None,
            payload and payload.encode(),
        )
        for offset, (second, payload) in enumerate(arrivals)
    ]


def test_mix_drift_measures_daily_change_in_agent_distribution(spark):
    agents_by_day = {
        "2024-03-01": "AAAB",
        "2024-03-02": "AC",
        "2024-03-03": "AACC",
        "2024-03-05": "A",
    }
    logs_df = make_logs_df(
        spark,
        [
            (day, "ip", agent)
            for day, day_agents in agents_by_day.items()
            for agent in day_agents
        ],
    )
    expected = [("2024-03-02", 2, 1, 1, 0.5), ("2024-03-03", 4, 0, 0, 0.0)]
    assert_rows(agents.mix_drift(logs_df), expected)


def test_upgrade_flows_use_highest_version_per_active_day(spark):
    rows = [
        ("2024-03-01", "a", "App/9.1"),
        ("2024-03-02", "a", "App/9.2"),
        ("2024-03-02", "a", "App/10.0"),
        ("2024-03-04", "a", "App/9.2"),
        ("2024-03-05", "a", "App/10.1"),
        ("2024-03-01", "b", "App/9"),
        ("2024-03-03", "b", "Other/1"),
        ("2024-03-09", "b", "App/10"),
    ]
    expected = [
        ("app", 9, 10, 3, 2, "2024-03-02", "2024-03-09"),
        ("app", 10, 9, 1, 1, "2024-03-04", "2024-03-04"),
    ]
    assert_rows(agents.upgrade_flows(make_logs_df(spark, rows)), expected)


def test_session_is_active_in_every_window_it_spans(spark):
    hits = [("10:05", "a"), ("10:25", "a"), ("11:00", "a"), ("10:12", "b")]
    logs_df = make_logs_df(
        spark, [(f"2024-03-01 {time}:00", ip, "A") for time, ip in hits]
    )
    counts_by_window = {
        (10, 0): (1, 1, 0),
        (10, 10): (2, 1, 1),
        (10, 20): (1, 0, 1),
        (11, 0): (1, 1, 1),
    }
    expected = [
        (datetime(2024, 3, 1, *start), *counts)
        for start, counts in counts_by_window.items()
    ]
    assert_rows(sessions.concurrent_sessions(logs_df), expected)


def test_spike_sources_reports_top_ip_and_agent(spark):
    baseline_rows = [(f"2024-03-0{day} 10:00:00", "regular", "A") for day in (1, 2, 3)]
    clients = [("robot", "B")] * 3 + [("robot", "A")] * 3 + [("x", None), (None, None)]
    logs_df = make_logs_df(
        spark, baseline_rows + [("2024-03-04 10:09:59", *client) for client in clients]
    )
    window_start = datetime(2024, 3, 4, 10)
    expected = [
        (window_start, 8, "ip", 2, "robot", 0.75),
        (window_start, 8, "agent", 2, "A", 0.375),
    ]
    assert_rows(traffic.spike_sources(logs_df), expected)


def test_clock_skew_closes_windows_only_above_allowed_lateness(spark):
    records = make_topic_records(
        (0, "2024-03-28 12:10:01,fast,A"),
        (60, "2024-03-28 12:11:00,fast,A"),
        (120, "2024-03-28 12:00:00,fast,A"),
        (0, "2024-03-28 12:00:00,punctual,A"),
    )
    result_df = delivery.fast_clocks(
        make_df(spark, records, **TABLE_COLUMNS["topic_records"])
    )
    assert_rows(result_df, [("fast", 3, 2, 1, 601.0, datetime(2024, 3, 28, 12, 1))])


def test_resend_delays_are_measured_from_first_arrival(spark):
    arrivals_by_payload = {
        "a": [0, 0, 1, 1.5, 10],
        "b": [5, 14, 90_000],
        "once": [0],
        None: [0, 1],
    }
    records = make_topic_records(
        *(
            (second, payload)
            for payload, seconds in arrivals_by_payload.items()
            for second in seconds
        )
    )
    result_df = delivery.resend_delays(
        make_df(spark, records, **TABLE_COLUMNS["topic_records"])
    )
    assert_rows(result_df, [(1, 2, 1), (10, 3, 2), (None, 1, 1)])


def test_rate_limit_rejects_excess_connections_per_calendar_minute(spark):
    hits = (
        [("10:00:59", "bot")] * 5
        + [("10:01:00", "bot")] * 3
        + [("10:00:00", "kim")] * 2
    )
    logs_df = make_logs_df(
        spark, [(f"2024-03-01 {time}", ip, "A") for time, ip in hits]
    )
    labels_df = make_df(
        spark, [("bot", True, NOON), ("kim", False, NOON)], **TABLE_COLUMNS["ip_labels"]
    )
    expected = [
        (1, "robot", 1, 1, 8, 6),
        (1, "person", 1, 1, 2, 1),
        (3, "robot", 1, 1, 8, 2),
        (3, "person", 1, 0, 2, 0),
    ]
    assert_rows(
        sessions.rate_limit_tradeoff(logs_df, labels_df, limits=[1, 3]), expected
    )


def test_late_records_are_added_to_their_closed_windows(spark, tmp_path):
    initial_arrivals = [
        (-1, f"2024-03-28 {time}:00,a,A")
        for time in ("10:00", "10:01", "10:15", "10:20")
    ]
    later_hits = [("10:02", "a"), ("09:00", "b"), ("10:16", "a"), ("11:00", "a")]
    records = make_topic_records(
        *initial_arrivals,
        *((1, f"2024-03-28 {time}:00,{ip},A") for time, ip in later_hits),
    )
    corrected_df = window_metrics_late_correction(
        spark, write_capture(tmp_path, topic_records=records)
    )
    counts_by_window = {
        (9, 0): ("b", 0, 1, 1),
        (10, 0): ("a", 2, 1, 3),
        (10, 10): ("a", 2, 0, 2),
        (10, 20): ("a", 1, 0, 1),
    }
    expected = [
        (datetime(2024, 3, 28, *start), *values)
        for start, values in counts_by_window.items()
    ]
    assert_rows(
        corrected_df.filter("metric = 'ip'").drop("metric", "window_end"), expected
    )

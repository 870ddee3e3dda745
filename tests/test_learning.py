"""Model tests on synthetic traffic with known ground truth, evaluated on held-out data."""

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from loglake.learning.anomalies import anomaly_scores
from loglake.learning.automation import (
    classify_addresses,
    score_addresses,
    split_labels,
)
from loglake.learning.clusters import behaviour_clusters
from loglake.learning.forecast import forecast_next_week
from loglake.learning.templates import agent_templates
from tests.builders import (
    TABLE_COLUMNS,
    NOON,
    format_timestamp,
    make_df,
    make_logs_df,
    make_edge_case_logs,
)
from tests.comparison import assert_rows, collect_rows

HOUR, DAY = 3600, 86_400
EARLY, LATE = NOON - timedelta(seconds=1), NOON


def make_labels_df(spark, labels: list[tuple]):
    return make_df(spark, labels, **TABLE_COLUMNS["ip_labels"])


@pytest.fixture(scope="module")
def mixed_traffic() -> list[tuple]:
    """Return logs of bots polling at fixed intervals and humans with a few short daytime visits."""
    rng = random.Random(0)
    rows = make_edge_case_logs()
    for index in range(60):
        period = rng.choice([600, HOUR, 5 * HOUR])
        rows += [
            (format_timestamp(s), f"robot {index}", "A/1")
            for s in range(0, 2 * DAY, period)
        ]
        for _ in range(rng.choice([1, 3, 12])):
            start = rng.randrange(7) * DAY + rng.randrange(8 * HOUR, 22 * HOUR)
            event_seconds = [
                start + rng.randrange(300) for _ in range(rng.randrange(1, 9))
            ]
            rows += [
                (format_timestamp(s), f"person {index}", rng.choice(["A/1", "B/2"]))
                for s in event_seconds
            ]
    return rows


def test_splits_labels_by_time_and_drops_conflicts(spark):
    labels = [
        *[("early", True, EARLY)] * 2,
        ("early", False, LATE),
        ("late", None, EARLY),
        ("late", False, LATE),
        *[("disputed", label, EARLY) for label in (True, False)],
        ("disputed", True, LATE),
        ("undecided", None, LATE),
    ]
    splits_df = split_labels(make_labels_df(spark, labels), NOON)
    assert_rows(splits_df, [("early", "train", 1.0), ("late", "test", 0.0)])


def test_classifier_ranks_held_out_bots_above_humans(spark, tmp_path, mixed_traffic):
    def classify(session, model_name: str, flip_test_labels: bool) -> list[tuple]:
        labels = [
            (
                f"{kind} {n}",
                (kind == "robot") != (flip_test_labels and n >= 30),
                EARLY if n < 30 else LATE,
            )
            for kind, n in product(("robot", "person"), range(60))
        ]
        logs_df = make_logs_df(session, mixed_traffic)
        labels_df = make_labels_df(session, labels)
        return sorted(
            collect_rows(
                classify_addresses(logs_df, labels_df, NOON, str(tmp_path / model_name))
            )
        )

    scored_rows = classify(spark, "model", flip_test_labels=False)
    assert [ip for ip, _, _ in scored_rows] == sorted(
        {ip for _, ip, _ in mixed_traffic} - {None}
    )
    bot_scores, human_scores = (
        [
            score
            for ip, split, score in scored_rows
            if split == "test" and ip.startswith(kind)
        ]
        for kind in ("robot", "person")
    )
    assert len(bot_scores) == len(human_scores) == 30
    assert (
        np.mean([bot > human for bot, human in product(bot_scores, human_scores)])
        > 0.95
    )
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert (
        classify(no_coalesce_session, "other model", flip_test_labels=True)
        == scored_rows
    )
    rescored_df = score_addresses(
        make_logs_df(spark, mixed_traffic), str(tmp_path / "model")
    )
    assert_rows(rescored_df, [(ip, score) for ip, _, score in scored_rows])


@pytest.mark.parametrize("verdict", [True, False])
def test_classifier_handles_single_class_labels(spark, tmp_path, verdict):
    labels_df = make_labels_df(spark, [("-", verdict, EARLY)])
    scored_df = classify_addresses(
        make_logs_df(spark, make_edge_case_logs()), labels_df, NOON, str(tmp_path / "m")
    )
    assert {score for _, _, score in collect_rows(scored_df)} == {float(verdict)}


def test_clusters_are_compact_and_features_are_exact(spark, mixed_traffic):
    agents = {0: "A", 599: None, 600: "", DAY: "A"}
    known_rows = [
        (format_timestamp(second), "known", agent) for second, agent in agents.items()
    ]
    clustered_rows = collect_rows(
        behaviour_clusters(make_logs_df(spark, mixed_traffic + known_rows))
    )
    assert ("known", 4, 2, 2, 2) in [row[:5] for row in clustered_rows]
    points = np.log1p([row[1:5] for row in clustered_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row[5] for row in clustered_rows])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert distances.min(axis=1).sum() < 0.25 * (points**2).sum()


@pytest.mark.parametrize("addresses", [1, 3])
def test_fewer_distinct_addresses_than_clusters(spark, addresses):
    logs_df = make_logs_df(
        spark, [(format_timestamp(0), str(index), None) for index in range(addresses)]
    )
    assert_rows(
        behaviour_clusters(logs_df), [(str(n), 1, 0, 1, 1, 0) for n in range(addresses)]
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark):
    rng = random.Random(0)
    monday = datetime(2024, 2, 5)
    counts = [
        (3 if hour // 24 % 7 > 4 else 8) * (1 + (8 <= hour % 24 < 20))
        + rng.randrange(6)
        for hour in range(28 * 24)
    ]
    counts[16 * 24 + 12], counts[17 * 24 + 9] = 200, 0
    rows = [
        (format_timestamp(h * HOUR, monday), None, None)
        for h, n in enumerate(counts)
        for _ in range(n)
    ]

    def forecast(log_rows: list[tuple]) -> list[tuple]:
        forecast_df = forecast_next_week(
            make_logs_df(spark, log_rows), monday.date(), date(2024, 2, 25)
        )
        return list(zip(*sorted(collect_rows(forecast_df))))

    hours, actual, previous_week, predicted = forecast(rows + make_edge_case_logs())
    assert hours == tuple(
        datetime(2024, 2, 26) + timedelta(hours=h) for h in range(168)
    )
    assert [*previous_week, *actual] == counts[-336:]
    naive_error = np.abs(np.subtract(previous_week, actual)).sum()
    assert np.abs(np.subtract(predicted, actual)).sum() < 0.7 * naive_error
    assert forecast([row for row in rows if row[0] < "2024-02-26"])[3] == pytest.approx(
        predicted
    )


def test_detects_anomalous_days_against_per_ip_baseline(spark):
    rng = random.Random(0)
    rows = make_edge_case_logs()
    for index, day in product(range(30), range(20)):
        baseline = 100 if index == 0 else 6
        count = 100 if (index, day) == (1, 9) else baseline + rng.randrange(3)
        start = day * DAY + 8 * HOUR
        rows += [
            (format_timestamp(start + 500 * n), f"ip {index}", "A")
            for n in range(count)
        ]
    anomalies_df = anomaly_scores(make_logs_df(spark, rows)).filter("is_anomaly")
    assert_rows(
        anomalies_df.select("ip", "day", "reason"),
        [("ip 1", "2024-03-10", "high connections")],
    )


def test_infrequent_recurring_pattern_is_not_an_anomaly(spark):
    nights = {"once": {9}, "every fifth day": {0, 5, 10, 15}}
    rows = [
        (
            format_timestamp(
                day * DAY + (0 if day in nights[ip] else 12 * HOUR) + 60 * n
            ),
            ip,
            "A",
        )
        for ip, day, n in product(nights, range(20), range(100))
    ]
    anomalies_df = anomaly_scores(make_logs_df(spark, rows)).filter("is_anomaly")
    assert_rows(
        anomalies_df.select("ip", "day", "reason"),
        [("once", "2024-03-10", "high night_count")],
    )


def test_templates_strip_only_rare_suffixes(spark):
    agents = {
        "Fern/1": ("fern/*", 300),
        "Fern/1 (tablet)": ("fern/* (tablet)", 100),
        "Fern/1 (tv)": ("fern/* (tv)", 4),
        "Fern/1 (tablet)\n2024-03-01 10:00:00": ("fern/* (tablet)", 1),
        "Fern/2 " + " ".join(f"addon{n}/1.0" for n in range(600)): ("fern/*", 1),
        "Fern/3\N{NO-BREAK SPACE}": ("fern/*", 1),
    }
    rows = [
        (None, None, agent)
        for agent, (_, count) in agents.items()
        for _ in range(count)
    ]
    templates_df = agent_templates(make_logs_df(spark, rows)).select(
        "agent", "template", "count"
    )
    assert_rows(
        templates_df, [(agent, *expected) for agent, expected in agents.items()]
    )


def test_templates_group_variants_and_distinguish_products(spark):
    agents_by_template = {
        "wanderapp/* (build *)": [
            *[f"Wanderapp/4.{n} (build {n * 7919:08x})" for n in range(50)],
            ' "WANDERAPP/3 (build 12)" ',
            "Wandreapp/4.1 (build 0a1b2c3d)",
        ],
        "wanderapp/*": ["Wanderapp/4.0"],
        "fernbot/* (+https://fern.example)": ["Fernbot/2.1 (+https://fern.example)"],
        "café/*": ["Café/1", "Café/2", "Café/1"],
        "kiosk/* (site *)": [
            f"Kiosk/1 (site {letter * 4})" for letter in "ghijklmnopqr"
        ],
        "": ["", " "],
    }
    rows = [
        (None, None, agent)
        for agents in agents_by_template.values()
        for agent in agents
    ] * 2
    expected = [
        (agent, template, 2, len(agents), 2 * len(agents))
        for template, agents in agents_by_template.items()
        for agent in agents
    ]
    assert_rows(
        agent_templates(make_logs_df(spark, [*rows, (None, None, None)])), expected
    )

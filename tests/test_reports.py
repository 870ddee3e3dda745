"""Test reports that have no SQL equivalent against brute-force results or error bounds."""

import ipaddress
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from statistics import mean

import pytest

from loglake.analytics import addresses, estimates, landing, links, networks, sessions
from loglake.cli.reports import TABLE_REPORTS
from loglake.jobs.lake_table import append_logs, open_lake_table
from loglake.sources.capture import read_captured
from tests.builders import (
    TABLE_COLUMNS,
    NOON,
    EDGE_CASE_IPS,
    write_edge_case_capture,
    format_timestamp,
    make_df,
    make_logs_df,
    make_edge_case_logs,
)
from tests.comparison import assert_rows, collect_rows

SECONDS_PER_DAY = 86_400
INCOMPLETE_ROWS = [
    ("n/a", "10.0.0.1", "A"),
    (None, None, None),
    (format_timestamp(0), None, "A"),
]


def brute_force_prefixes(ip_ints: list[int], one_in: int) -> list[tuple]:
    heavy_prefixes, remaining_ips = [], ip_ints
    for prefix_length in range(32, -1, -1):
        host_bits = 32 - prefix_length
        for prefix, residual_count in Counter(
            ip_int >> host_bits for ip_int in remaining_ips
        ).items():
            if residual_count * one_in >= len(ip_ints):
                total = sum(ip_int >> host_bits == prefix for ip_int in ip_ints)
                heavy_prefixes.append(
                    (
                        str(ipaddress.ip_address(prefix << host_bits)),
                        prefix_length,
                        residual_count,
                        total,
                    )
                )
                remaining_ips = [
                    ip_int for ip_int in remaining_ips if ip_int >> host_bits != prefix
                ]
    return heavy_prefixes


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_heavy_prefixes_match_brute_force(spark, one_in):
    rng = random.Random(one_in)
    ip_ints = [0, 2**32 - 1, *[0x0A000001] * 300]
    ip_ints += [
        0x0A000000 ^ rng.getrandbits(rng.choice([4, 12, 32])) for _ in range(698)
    ]
    rows = [(None, str(ipaddress.ip_address(ip_int)), None) for ip_int in ip_ints]
    logs_df = make_logs_df(
        spark, rows + [(None, ip, None) for ip in EDGE_CASE_IPS] * 20
    )
    assert_rows(
        networks.heavy_prefixes(logs_df, one_in), brute_force_prefixes(ip_ints, one_in)
    )


def test_score_propagation_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (None, f"ip {rng.randrange(30)}", f"agent {rng.randrange(12)}")
        for _ in range(70)
    ]
    rows += make_edge_case_logs()
    labels = [
        ("ip 1", True),
        ("ip 1", True),
        ("ip 2", False),
        ("ip 3", None),
        ("absent", True),
    ]
    labels += [("", True), ("", False)]
    edges = {(ip, agent) for _, ip, agent in rows if None not in (ip, agent)}
    seeds = {ip: float((ip, True) in labels) for ip, _ in edges}
    scores = seeds
    for _ in range(10):
        agent_scores = {
            agent: mean(scores[i] for i, a in edges if a == agent) for _, agent in edges
        }
        scores = {
            ip: 0.15 * seeds[ip]
            + 0.85 * mean(agent_scores[a] for i, a in edges if i == ip)
            for ip in seeds
        }
    labels_df = make_df(
        spark, [(*label, NOON) for label in labels], **TABLE_COLUMNS["ip_labels"]
    )
    actual = collect_rows(
        links.spread_automation_scores(make_logs_df(spark, rows), labels_df)
    )
    assert sorted((ip, is_seed) for ip, is_seed, _ in actual) == sorted(seeds.items())
    assert {ip: score for ip, _, score in actual} == pytest.approx(scores)


def test_synchronized_pairs_count_distinct_minute_buckets(spark):
    minutes_by_ip = {
        "": range(10),
        "b": range(10),
        "c": range(12),
        "too different": range(6, 16),
        "too few": range(9),
    }
    rows = [
        (format_timestamp(3660 * m + s), ip, None)
        for ip in minutes_by_ip
        for m in minutes_by_ip[ip]
        for s in (0, 59)
    ]
    pairs_df = links.synchronized_pairs(make_logs_df(spark, rows + INCOMPLETE_ROWS))
    similarity = round(10 / 12, 12)
    assert_rows(
        pairs_df,
        [("", "b", 10, 1.0), ("", "c", 10, similarity), ("b", "c", 10, similarity)],
    )


def test_distinct_estimates_from_daily_sketches(spark):
    rng = random.Random(0)
    visits = [
        (rng.randrange(12), f"ip {rng.randrange(9000)}") for _ in range(30_000)
    ] + [(20, "")]
    ips_by_period = defaultdict(list)
    for offset, ip in visits:
        day = date(2024, 3, 1) + timedelta(days=offset)
        week_start = day - timedelta(days=day.weekday())
        for period in (("day", str(day)), ("week", str(week_start)), ("all", None)):
            ips_by_period[period].append(ip)
    logs_df = make_logs_df(
        spark,
        [
            (format_timestamp(offset * SECONDS_PER_DAY), ip, None)
            for offset, ip in visits
        ]
        + INCOMPLETE_ROWS,
    )
    actual = collect_rows(
        estimates.distinct_ips_by_period(estimates.daily_sketches(logs_df))
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (*k, len(v)) for k, v in ips_by_period.items()
    )
    for period, start, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(ips_by_period[period, start])), rel=0.03
        )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    rng, one_in = random.Random(0), 50
    ips = [f"rare {n}" for n in range(12_000)] + ["gateway"] * 7000 + [None] * 900
    ips += [""] * 400 + ["borderline"] * 390 + ["light"] * 199
    rng.shuffle(ips)
    logs_df = make_logs_df(
        spark, [(None, ip, "A" if ip == "light" else None) for ip in ips]
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.heavy_hitters(logs_df, one_in))
    }
    exact_counts = Counter(("ip", ip) for ip in ips) + Counter({("agent", "A"): 199})
    assert set(actual) - {("ip", "borderline")} == {
        ("ip", "gateway"),
        ("ip", ""),
        ("agent", "A"),
    }
    assert all(
        0 <= count - exact_counts[key] < 400 / 3 for key, count in actual.items()
    )


def test_load_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(0)
    daily_loads = [
        sorted(int(rng.paretovariate(1.5)) for _ in range(size))
        for size in (1, 2, 3000)
    ]
    rows = [
        (format_timestamp(offset * SECONDS_PER_DAY), f"ip {ip_index}", None)
        for offset, loads in enumerate(daily_loads)
        for ip_index, load in enumerate(loads)
        for _ in range(load)
    ]
    actual = sorted(
        collect_rows(
            estimates.load_quantiles(make_logs_df(spark, rows + INCOMPLETE_ROWS))
        )
    )
    for (_, ip_count, *quantiles), loads in zip(actual, daily_loads, strict=True):
        assert ip_count == len(loads)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            acceptable_loads = [
                load
                for rank, load in enumerate(loads, 1)
                if abs(rank - probability * ip_count) <= 2
            ]
            assert quantile in acceptable_loads


def test_sampling_keeps_all_rows_per_ip_and_is_consistent_across_inputs(spark):
    rows = [
        (format_timestamp(n), f"ip {n}", None)
        for n in range(3000)
        for _ in range(1 + n % 3)
    ] + make_edge_case_logs()
    sampled_ips = {
        ip
        for _, ip, _ in collect_rows(
            addresses.sample_whole_ips(make_logs_df(spark, rows))
        )
    }
    assert None not in sampled_ips and 250 < len(sampled_ips) < 350
    for input_rows in (rows, rows[::-2]):
        sample_df = addresses.sample_whole_ips(make_logs_df(spark, input_rows))
        assert_rows(sample_df, [row for row in input_rows if row[1] in sampled_ips])


def test_spelling_variants_are_aggregated_by_canonical_ip(spark):
    logs_df = make_logs_df(
        spark, [(None, ip, None) for ip in [*EDGE_CASE_IPS * 2, "10.0.0.1", "0::01"]]
    )
    variants = (" 10.0.0.1", "010.0.0.1", "10.0.0.1:80", "10.0.0.1\n")
    expected = [(ip, "10.0.0.1", 2, 9) for ip in variants] + [("0::01", "::1", 1, 3)]
    assert_rows(addresses.spelling_variants(logs_df), expected)


def test_compaction_plan_bounds_group_count_and_exceeds_target_by_at_most_one_file(
    spark,
):
    rng, target_bytes = random.Random(0), 1000
    files = [
        (
            f"part-{n}",
            rng.choice([0, 1, 90, 400, target_bytes, 2500]),
            NOON + timedelta(minutes=7 * n),
        )
        for n in range(500)
    ]
    commits = [
        (name, 0, 1, NOON) for name in ["deleted", *(file[0] for file in files[50:])]
    ] * 2
    plan_df = landing.plan_compaction(
        make_df(spark, files, **TABLE_COLUMNS["landing_files"]),
        make_df(spark, commits, **TABLE_COLUMNS["landing_commits"]),
        target_bytes,
    )
    assert_rows(
        plan_df.drop("group_no"),
        [(name, f"{ts:%F}", size) for name, size, ts in files[50:]],
    )
    groups_by_day = defaultdict(lambda: defaultdict(list))
    for _, day, size, group_no in collect_rows(plan_df):
        groups_by_day[day][group_no].append(size)
    for groups in groups_by_day.values():
        assert all(sum(sizes) - max(sizes) < target_bytes for sizes in groups.values())
        assert len(groups) <= sum(map(sum, groups.values())) // target_bytes + 1


@pytest.mark.parametrize("max_pieces", [0, 60, 10_000])
def test_sessionization_is_consistent_for_regular_and_skewed_ips(spark, max_pieces):
    rng = random.Random(0)
    rows = list(INCOMPLETE_ROWS)
    expected = []
    for ip, num_sessions in {"gateway": 80, "": 8, "once": 1}.items():
        event_time = datetime(2024, 3, 1)
        for _ in range(num_sessions):
            session_start = event_time = event_time + timedelta(
                seconds=rng.choice([1800.001, 1801, SECONDS_PER_DAY])
            )
            agents = rng.choices([None, "", "A", "B"], k=rng.randrange(1, 9))
            for index, agent in enumerate(agents):
                event_time += timedelta(
                    seconds=rng.choice([0, 1, 900, 1800]) if index else 0
                )
                rows.append((event_time.isoformat(), ip, agent))
            expected.append(
                (ip, session_start, event_time, len(agents), len(set(agents) - {None}))
            )
    assert_rows(
        sessions.ip_sessions(make_logs_df(spark, rows), max_pieces=max_pieces), expected
    )


def test_reports_match_on_day_partitioned_and_unpartitioned_tables(
    spark, lake, tmp_path
):
    unpartitioned_df = read_captured(
        spark, write_edge_case_capture(tmp_path / "capture"), "lake_logs"
    )
    table = open_lake_table(spark, lake.table)
    append_logs(table, unpartitioned_df)

    def run_report(name: str, logs_df) -> Counter:
        rows = collect_rows(TABLE_REPORTS[name](logs_df))
        return Counter(
            tuple(round(v, 6) if type(v) is float else v for v in row) for row in rows
        )

    def assert_report_matches(name: str) -> None:
        assert run_report(name, table.read()) == run_report(
            name, unpartitioned_df
        ), name

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_report_matches, TABLE_REPORTS))

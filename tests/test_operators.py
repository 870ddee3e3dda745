"""Test shared operators against brute-force results, with blocks and buckets small enough to overflow."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import shiftright

from loglake.operators import upsert
from loglake.operators.cleaning import clean, drop_incomplete, deduplicate_logs
from loglake.operators.components import connected_components
from loglake.operators.membership import (
    prefilter_stored_rows,
    find_new_rows,
    probe_bloom_filter,
    write_bloom_filter,
)
from loglake.operators.ordering import (
    rows_after_gaps,
    with_sum_before,
    with_trailing_sum,
)
from loglake.operators.ranking import exact_percentiles, top_by_count
from loglake.operators.similarity import find_similar_sets
from loglake.operators.upsert import AggregateTable
from loglake.sources.outputs import IncrementId, RunFolder
from tests.builders import (
    LONG,
    TEXT,
    format_timestamp,
    list_data_files,
    make_df,
    make_logs_df,
    make_edge_case_logs,
)
from tests.comparison import assert_rows, collect_rows


def test_cleaning_keeps_empty_strings_and_is_idempotent(spark):
    rows = make_edge_case_logs() * 2
    complete_rows = [row for row in rows if None not in row]
    logs_df = make_logs_df(spark, rows)
    assert_rows(drop_incomplete(logs_df), complete_rows)
    assert_rows(deduplicate_logs(logs_df), list(set(rows)))
    assert_rows(clean(clean(logs_df)), list(set(complete_rows)))


@pytest.mark.parametrize("max_broadcast", [0, 1, 1000])
def test_find_new_rows_uses_null_safe_equality(spark, max_broadcast):
    stored_rows = [*make_edge_case_logs()[::2], ("a", None, None), ("b", "", None)]
    incoming_rows = [*make_edge_case_logs() * 2, (None, "a", None), ("b", None, None)]
    new_df = find_new_rows(
        make_logs_df(spark, incoming_rows),
        make_logs_df(spark, stored_rows),
        max_broadcast,
    )
    assert_rows(new_df, list(set(incoming_rows) - set(stored_rows)))


def test_ordering_operators_handle_block_boundaries(spark):
    positions = sorted(random.Random(0).sample(range(-150, 150), 90))
    events_df = make_df(
        spark, [("k", pos, pos % 7) for pos in positions], key=TEXT, at=LONG, value=LONG
    )
    block = shiftright("at", 3)

    gaps_df = rows_after_gaps(events_df, ["key"], block, "at", "at", wider_than=2)
    expected_gaps = [(a, b) for a, b in pairwise(positions) if b - a > 2]
    assert_rows(gaps_df.select("previous", "at"), expected_gaps)

    prefix_sums_df = with_sum_before(events_df, ["key"], block, ["at"], "value")
    expected_sums = accumulate((pos % 7 for pos in positions), initial=0)
    assert_rows(
        prefix_sums_df.select("at", "sum_before"), list(zip(positions, expected_sums))
    )

    trailing_sums_df = with_trailing_sum(
        events_df, ["key"], "at", "value", reach=6, block_size=8
    )
    expected = [
        (pos, sum(p % 7 for p in positions if pos - 6 < p <= pos)) for pos in positions
    ]
    assert_rows(trailing_sums_df.select("at", "trailing_sum"), expected)


def test_exact_percentiles_across_bins(spark):
    rng = random.Random(0)
    groups = {
        n: sorted(rng.randrange(-50, 50) for _ in range(n)) for n in (1, 2, 100, 333)
    }
    counts = [
        (g, *entry) for g, values in groups.items() for entry in Counter(values).items()
    ]
    histogram_df = make_df(spark, counts, group=LONG, value=LONG, count=LONG)
    percentiles = (1, 50, 99, 100)
    expected = [
        (n, *(groups[n][-(-p * n // 100) - 1] for p in percentiles)) for n in groups
    ]
    assert_rows(
        exact_percentiles(histogram_df, "group", "value", percentiles, bin_bits=2),
        expected,
    )


def test_top_by_count_breaks_ties_by_byte_order(spark):
    rows = [(1, "🦎", 5), (1, "Ｚ", 5), (1, "a", 5), (1, "b", 1), (None, "c", 2)]
    top_df = top_by_count(
        make_df(spark, rows, group=LONG, item=TEXT, count=LONG), "group", "item", 2
    )
    assert_rows(top_df, [(1, "a", 5, 1, 16), (1, "Ｚ", 5, 2, 16), (None, "c", 2, 1, 2)])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 150)]
    edges = [
        *pairwise(chain),
        *star,
        (201, 202),
        (202, 203),
        (203, 201),
        (203, 201),
        (300, 300),
    ]
    components = [range(100), range(100, 151), range(201, 204)]
    expected = [(node, component[0]) for component in components for node in component]
    assert_rows(connected_components(make_df(spark, edges, a=LONG, b=LONG)), expected)


@pytest.mark.parametrize("crowded", [3, 128])
def test_find_similar_sets_has_high_recall_and_no_false_positives(spark, crowded):
    rng = random.Random(0)
    sets = {"tiny": {1}, "tiny too": {1}}
    for cluster_id in range(8):
        base_items = set(rng.sample(range(-400, 400), 30))
        for member_id in range(8):
            extra_items = rng.sample(range(500, 900), rng.choice([0, 0, 1, 3, 8]))
            sets[f"{cluster_id}/{member_id}"] = base_items | set(extra_items)
    for outlier_id in range(40):
        sets[f"loner {outlier_id}"] = set(range(20)) | set(
            rng.sample(range(1000, 9000), 7)
        )
    rows = [(name, item) for name, items in sets.items() for item in items]
    expected = {
        (a, b, len(sets[a] & sets[b]), round(similarity, 12))
        for a, b in combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
        and len(sets[a]) > 1
    }
    actual = collect_rows(
        find_similar_sets(make_df(spark, rows * 2, id=TEXT, item=LONG), 0.8, 2, crowded)
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected) > 100


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    rows = [
        (format_timestamp(second), f"10.0.0.{second % 200}", "A/1")
        for second in range(10_000)
    ]
    stored_rows = rows[:5000] + make_edge_case_logs()
    unseen_rows = rows[5000:] + [("", None, None)]
    write_bloom_filter(make_logs_df(spark, stored_rows), str(tmp_path))
    probed_rows = collect_rows(
        probe_bloom_filter(
            make_logs_df(spark, stored_rows + unseen_rows), str(tmp_path)
        )
    )
    might_contain = {row[:3]: row[3] for row in probed_rows}
    assert len(probed_rows) == len(set(stored_rows + unseen_rows))
    assert all(might_contain[row] for row in stored_rows)
    assert sum(might_contain[row] for row in unseen_rows) < len(unseen_rows) / 50
    assert sum(
        file.stat().st_size for file in list_data_files(str(tmp_path))
    ) < 3 * len(stored_rows)


def test_prefilters_stored_rows_when_backlog_exceeds_broadcast_limit(spark):
    def make_range_df(start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            "'t' timestamp", "string(id) ip", "'A' agent"
        )

    candidates_df = prefilter_stored_rows(
        make_range_df(0, 50_000), make_range_df(49_000, 55_000), max_broadcast=100
    )
    candidate_ids = {int(ip) for _, ip, _ in collect_rows(candidates_df)}
    assert candidate_ids >= set(range(49_000, 50_000)) and len(candidate_ids) < 1600


def increment_counts(spark, path, num_keys: int, increment_name: str) -> bool:
    updates_df = spark.range(num_keys).selectExpr("nullif(id, 0) key", "1 n")
    table = AggregateTable(spark, str(path))
    return table.upsert(
        updates_df, ["key"], {"n": "sum(n)"}, IncrementId(increment_name)
    )


def test_upsert_writes_only_changed_keys_and_is_idempotent(spark, tmp_path):
    assert increment_counts(spark, tmp_path, 50_000, "first")
    existing_files = list_data_files(str(tmp_path))
    assert increment_counts(spark, tmp_path, 1000, "second") and not increment_counts(
        spark, tmp_path, 9, "second"
    )
    assert increment_counts(spark, tmp_path, 0, "nothing")
    new_files = list_data_files(str(tmp_path)) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 1000
    expected = [(key or None, 1 + (key < 1000)) for key in range(50_000)]
    assert_rows(AggregateTable(spark, str(tmp_path)).read(), expected)


def test_upsert_compacts_runs_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_UNFOLDED_RUNS", 3)
    for batch_id, num_keys in enumerate([5000, 1, 1, 1, 1]):
        increment_counts(spark, tmp_path, num_keys, str(batch_id))
    superseded_folders = RunFolder(spark, str(tmp_path)).superseded_folders()
    totals_df = AggregateTable(spark, str(tmp_path)).read()
    assert len(superseded_folders) == 3 and len(totals_df.inputFiles()) == 2
    assert_rows(totals_df, [(None, 5), *((key, 1) for key in range(1, 5000))])

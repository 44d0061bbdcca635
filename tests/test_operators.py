"""Tests that compare the generic operators with brute-force Python implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mendwatch.operators import neighbours, sequences
from mendwatch.operators.cooccurrence import build_cooccurrence_edges
from mendwatch.operators.dedupe import deduplicate_by_fingerprint
from mendwatch.operators.graphs import connected_components, trace_roots
from mendwatch.operators.merges import (
    select_non_null_keys,
    deduplicate_by_key,
    replace_groups,
    get_upsert_rows,
)
from mendwatch.operators.neighbours import nearest_neighbours
from mendwatch.operators.numbering import number_rows
from mendwatch.operators.quantiles import exact_quantiles
from mendwatch.operators.sequences import (
    OrderedGroups,
    max_before,
    min_after,
    join_next_event,
    sum_before,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plant import create_df


def find_connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_deduplicate_by_fingerprint_keeps_rows_that_differ_only_in_dropped_columns(
    spark,
):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "", "a"),
        (1, None, None),
        (1, None, None),
    ]
    assert (
        deduplicate_by_fingerprint(
            create_df(spark, "k int, a string, b string", rows), "k"
        ).count()
        == 5
    )


KEYED_ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 9)), max_size=8
)


@settings(max_examples=5, deadline=None, database=None)
@given(stored=KEYED_ROWS_STRATEGY, arriving=KEYED_ROWS_STRATEGY)
@example(
    stored=[(1, 0), (1, 1), (2, 2), (None, 3)],
    arriving=[(1, 9), (1, 8), (3, 7), (None, 6), (None, 5)],
)
def test_upsert_updates_matched_rows_and_inserts_unmatched_rows(
    spark, stored, arriving
):
    updates = {
        key: min(value for other_key, value in arriving if other_key == key)
        for key, _ in arriving
    }
    matched_keys = {key for key, _ in stored if key in updates and key is not None}
    expected = [
        (key, updates[key] if key in matched_keys else value) for key, value in stored
    ]
    expected += [row for row in updates.items() if row[0] not in matched_keys]

    target_df, source_df = (
        create_df(spark, "`No.` int, value int", rows) for rows in (stored, arriving)
    )
    upsert_df = get_upsert_rows(
        target_df, deduplicate_by_key(source_df, ["No."]), ["No."]
    )
    assert_same_rows(
        collect_sorted_rows(
            replace_groups(
                target_df, upsert_df, select_non_null_keys(source_df, ["No."])
            )
        ),
        expected,
    )


def test_row_numbers_are_gapless_and_duplicates_span_partitions(spark, as_if_huge):
    df = spark.range(900, numPartitions=9).selectExpr(
        "case when id % 10 = 0 then id when id > 20 then 450 end as v"
    )
    numbered = (
        number_rows(df, ["v"], "sno").select("*", F.spark_partition_id()).collect()
    )

    assert [sno for sno, _, _ in numbered] == list(range(1, 901))
    values = [-1 if value is None else value for _, value, _ in numbered]
    assert values == sorted(values)
    assert max(Counter(partition for _, _, partition in numbered).values()) < 450


@pytest.mark.parametrize("cuts_at_a_time", [127, 7])
def test_running_aggregates_span_slices_of_large_group(
    spark, as_if_huge, monkeypatch, cuts_at_a_time
):
    monkeypatch.setattr(sequences, "CUTS_AT_A_TIME", cuts_at_a_time)
    rng = random.Random(1)
    group_sizes = {"hot": 200, None: 60, "small": 2}
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(100)]))
        for key, size in group_sizes.items()
        for position in rng.sample(range(-500, 500), size)
    ]
    source_df = create_df(spark, "k string, position long, v long", rows)
    groups = OrderedGroups(source_df, ["k"], "position")
    aggregates = (
        max_before("high", F.col("v")),
        sum_before("total", F.col("v")),
        min_after("low", F.col("v")),
    )
    actual = groups.scan(source_df, *aggregates).collect()

    assert len(actual) == len(rows)
    assert max(Counter((row.k, row._slice) for row in actual).values()) < 30
    for row in actual:
        values = [
            (position, v) for key, position, v in rows if key == row.k and v is not None
        ]
        preceding = [v for position, v in values if position < row.position]
        following = [v for position, v in values if position > row.position]
        assert (row.high, row.low) == (
            max(preceding, default=None),
            min(following, default=None),
        )
        assert row.total == (sum(preceding) if preceding else None)


def test_next_event_is_strictly_later_with_many_tied_timestamps(spark, as_if_huge):
    rng = random.Random(2)
    times = [
        datetime(2022, 1, 1) + timedelta(microseconds=offset) for offset in range(30)
    ]
    left_rows = [
        ("a", number, times[10] if number % 2 else rng.choice(times))
        for number in range(120)
    ]
    left_rows += [("b", 0, times[0])] * 2 + [("a", 1, times[10])] * 60
    events = [("a", rng.choice(times), rng.randrange(9)) for _ in range(40)] + [
        ("a", times[10], 0)
    ]
    events += [("a", times[11], 1 + number % 3) for number in range(60)]

    result_df = join_next_event(
        create_df(spark, "k string, number int, at timestamp_ntz", left_rows),
        "at",
        create_df(spark, "k string, happened timestamp_ntz, tag int", events),
        "happened",
        ["k"],
    )
    expected = [
        (
            key,
            number,
            at,
            min(
                ((time, tag) for k, time, tag in events if k == key and time > at),
                default=None,
            ),
        )
        for key, number, at in set(left_rows)
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_quantiles_are_exact_across_bands(spark, as_if_huge):
    rng = random.Random(3)
    values = {
        "wide": [rng.randrange(-99, 999) for _ in range(70)],
        None: [5] * 30 + [6],
        "one": [7],
    }
    quantiles = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p100": Fraction(1)}
    df = create_df(
        spark,
        "k string, v long",
        [(key, value) for key in values for value in values[key]],
    )
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * q) - 1] for q in quantiles.values()),
        )
        for key, group in values.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_quantiles(df, ["k"], "v", quantiles, band_bits=3)),
        expected,
    )


def test_trace_roots_handles_long_chains_and_cycles(spark):
    chain = [("a", node, node - 1) for node in range(1, 71)]
    cycle = [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 4, 1)]
    roots_df = trace_roots(
        create_df(spark, "scope string, node int, parent int", chain + cycle), ["scope"]
    )
    assert_same_rows(
        collect_sorted_rows(roots_df),
        [(*edge, 0, edge[1]) for edge in chain]
        + [(*edge, None, None) for edge in cycle],
    )


def test_connected_components_of_path_star_and_pair_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = (
        list(zip(path, path[1:]))
        + [(100, leaf) for leaf in range(101, 130)]
        + [(200, 201), (201, 200), (200, 200)]
    )
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_df(spark, "node int, other int", edges), []
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_cooccurrence_edges_give_same_components_as_pairwise_comparison(spark):
    rng = random.Random(5)
    rows = [(f"m{rng.randrange(60)}", rng.randrange(40)) for _ in range(110)]
    rows += [(f"m{member}", 99) for member in range(0, 60, 3)] + [
        ("always", occasion) for occasion in range(0, 40, 4)
    ]
    rows += [(member, occasion) for member in "xyz" for occasion in (200, 201, 201)]
    occasions = defaultdict(set)
    for member, occasion in rows:
        occasions[member].add(occasion)
    pairs = [
        (a, b)
        for a, b in combinations(occasions, 2)
        if len(occasions[a] & occasions[b]) > 1
    ]

    edges = build_cooccurrence_edges(
        create_df(spark, "member string, occasion int", rows), []
    ).collect()
    assert find_connected_components(edges) == find_connected_components(pairs)


@pytest.mark.parametrize("slack", [0.0, 0.5])
def test_nearest_neighbours_are_within_approximation_bound(spark, monkeypatch, slack):
    monkeypatch.setattr(neighbours, "PROBES_PER_SEARCH", 4)
    monkeypatch.setattr(neighbours, "DISTANCES_PER_STEP", 30)
    rng = random.Random(6)

    def sample_point():
        return tuple(round(rng.lognormvariate(0, 0.7), 1) for _ in range(3))

    candidates = [("a", label, *sample_point()) for label in range(300)] + [
        ("a", 999, 1.0, 1.0, 1.0)
    ] * 100
    queries = [("a", *sample_point()) for _ in range(60)] + [
        ("a", 500.0, -3.0, 0.0),
        ("lonely", 1.0, 1.0, 1.0),
    ] * 2
    point_schema = "x double, y double, z double"
    actual = nearest_neighbours(
        create_df(spark, f"k string, {point_schema}", queries),
        create_df(spark, f"k string, label int, {point_schema}", candidates),
        ["k"],
        ["x", "y", "z"],
        "label",
        slack,
        cell_size=25,
    ).collect()

    assert sorted(row[:4] for row in actual) == sorted(set(queries))
    points_by_label = {label: point for _, label, *point in candidates}
    for key, *query, label, distance in actual:
        if key == "lonely":
            assert (label, distance) == (None, None)
        else:
            assert distance == pytest.approx(math.dist(query, points_by_label[label]))
            assert (
                distance
                <= (1 + slack)
                * min(math.dist(query, point) for point in points_by_label.values())
                + 1e-12
            )

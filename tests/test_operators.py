"""Tests for the generic operators, checked against brute-force results and on input with many partitions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import pytest

from lotline.operators.components import connected_components
from lotline.operators.keyed import self_join_pairs
from lotline.operators.linkage import FeatureSource, combine_sources
from lotline.operators.near_keys import nearest_keys
from lotline.operators.timeline import asof_join_forward, sessionize
from tests.support.compare import assert_same_rows


def flood_fill_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("node_type", [int, str])
def test_connected_components_of_chains_stars_and_self_loops(
    spark, many_tasks, node_type
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)),
        (5000, 5000),
    ]
    edges = [(node_type(a * 700), node_type(b * 700)) for a, b in edges]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, flood_fill_components(edges))
    )


def test_self_join_emits_each_pair_once_for_skewed_key(spark):
    rows = [(n % 7 if n % 3 else 0, n) for n in range(90)] + [
        (50, 100),
        (51, 101),
        (51, 102),
    ]
    expected = [(a[0], a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert_same_rows(
        self_join_pairs(
            spark.createDataFrame(rows, "key int, no int"), ["key"], "no", block_rows=8
        ),
        expected,
    )


def test_nearest_keys(spark):
    words = [
        "".join(chars) for length in range(6) for chars in product("aA𝒜", repeat=length)
    ]
    keys = [*random.Random(2).sample(words, 25), "b" * 300]
    texts = [*words, "b" * 299, "b" * 150 + "c" + "b" * 149, "junk" * 5000]
    expected = []
    for text in texts:
        distances = {
            key: edit_distance(text, key)
            for key in keys
            if abs(len(key) - len(text)) < 2
        }
        if (min_distance := min(distances.values(), default=2)) < 2:
            closest_keys = [
                key for key, distance in distances.items() if distance == min_distance
            ]
            expected.append((text, min_distance, len(closest_keys), min(closest_keys)))
    actual = nearest_keys(
        spark.createDataFrame(zip(texts), ["text"]),
        spark.createDataFrame(zip(keys), ["key"]),
    )
    assert_same_rows(actual, expected)


def make_keyed_timestamps(seed: int, count: int) -> list[tuple]:
    """Generate (key, timestamp) pairs before and after the Unix epoch, with many ties and exact ten-day gaps."""
    rng = random.Random(seed)
    start = datetime(1968, 1, 1)
    return [
        (
            rng.choice(["hot", "hot", "hot", "cold", f"rare {seed}"]),
            start + timedelta(5 * rng.randrange(300), 0, microseconds),
        )
        for microseconds in rng.choices([0, 0, 1], k=count)
    ]


def test_asof_join_forward(spark, many_tasks):
    probes = make_keyed_timestamps(1, 200)
    events = [
        (*event, event_id)
        for event_id, event in enumerate(make_keyed_timestamps(2, 80))
    ]
    expected = [
        (
            key,
            probe_time,
            *min(
                (e[1:] for e in events if e[0] == key and e[1] >= probe_time),
                default=(None, None),
            ),
        )
        for key, probe_time in probes
    ]
    actual = asof_join_forward(
        spark.createDataFrame(probes, "key string, asked timestamp_ntz"),
        spark.createDataFrame(events, "key string, happened timestamp_ntz, number int"),
        "key",
        "asked",
        "happened",
    )
    assert_same_rows(actual, expected)


def test_sessionize(spark, many_tasks):
    events = make_keyed_timestamps(3, 300)
    expected = []
    for key, event_time in sorted(events):
        last_session = expected[-1] if expected and expected[-1][0] == key else None
        if last_session and event_time - last_session[3] <= timedelta(10):
            last_session[3:] = event_time, last_session[4] + 1
        else:
            expected.append(
                [
                    key,
                    last_session[1] + 1 if last_session else 1,
                    event_time,
                    event_time,
                    1,
                ]
            )
    events_df = spark.createDataFrame(
        events, "key string, moment timestamp_ntz"
    ).selectExpr("*", "1 AS n")
    assert_same_rows(sessionize(events_df, "key", "moment", 10, n="sum(n)"), expected)


def test_combine_sources_rejects_duplicate_aggregate_names(spark):
    source = FeatureSource(spark.range(1), {"n": "count(id)"})
    with pytest.raises(ValueError, match="more than one source"):
        combine_sources([source, source])

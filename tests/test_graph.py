"""Test graph traversals against a reference breadth-first search in Python."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count

from docketlake.operators import frames, graph, pairing, reach
from docketlake.operators.frames import constant_table
from tests.support import to_multiset, pairs


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def make_chain_edges(length):
    return [(f"c{i:03}", f"c{i + 1:03}") for i in range(length)]


HUB_EDGES = [(f"n{i}", "hub") for i in range(0, 12)] + [
    ("hub", f"n{i}") for i in range(10, 22)
]
GRAPHS = {
    "empty": [],
    "odd": [
        *map(tuple, ["aa", "ab", "ab", "cd", "dc", "de", "fg"]),
        ("b", None),
        (None, "c"),
    ],
    "sparse": generate_random_edges(1, 40, 42),
    "dense": generate_random_edges(2, 30, 110),
    "acyclic": [
        (source, target)
        for source, target in generate_random_edges(4, 30, 140)
        if source < target
    ],
    "twins": [
        (f"{a}{i}", f"{b}{j}")
        for a, b in ["ab", "bc", "cb", "cd"]
        for i in range(4)
        for j in range(4)
    ],
    "hubs": [
        *generate_random_edges(3, 30, 22),
        *HUB_EDGES,
        ("hub", "second"),
        *[("second", f"n{i}") for i in range(20, 28)],
    ],
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return constant_table(spark, edges, "source string, target string")


def compute_shortest_distances(edges):
    edges = [edge for edge in edges if None not in edge]
    distances = {}
    for start in {source for source, _ in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            depth += 1
            visited |= frontier
            distances |= {(start, node): depth for node in frontier}
    return distances


def to_path_row_counts(distances):
    return Counter((*pair, depth) for pair, depth in distances.items())


def test_shortest_paths(spark, edges):
    assert to_multiset(
        graph.shortest_paths(make_edges_df(spark, edges))
    ) == to_path_row_counts(compute_shortest_distances(edges))


def test_paths_from_respects_per_source_max_depth(spark, edges):
    max_depths = {
        "a": None,
        "c": 1,
        "a0": 2,
        "n1": None,
        "n2": 2,
        "n3": 3,
        "n4": 0,
        "n11": None,
        "unknown": None,
    }
    expected = {
        (source, target): depth
        for (source, target), depth in compute_shortest_distances(edges).items()
        if source in max_depths
        and (max_depths[source] is None or depth <= max_depths[source])
    }
    sources_df = constant_table(
        spark, max_depths.items(), "source string, max_depth int"
    )
    assert to_multiset(
        graph.paths_from(make_edges_df(spark, edges), sources_df)
    ) == to_path_row_counts(expected)


def test_paths_from_matches_bfs_with_shuffle_joins_and_split_hubs(spark, monkeypatch):
    for module in (frames, graph):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(pairing, "PAIRS_PER_TASK", 50)
    edges_df = make_edges_df(spark, GRAPHS["hubs"])
    sources_df = edges_df.selectExpr("source", "int(NULL) AS max_depth").distinct()
    assert to_multiset(graph.paths_from(edges_df, sources_df)) == to_path_row_counts(
        compute_shortest_distances(GRAPHS["hubs"])
    )


def compute_expected_summary(edges):
    summary = {}
    for (source, target), depth in compute_shortest_distances(edges).items():
        summary.setdefault(target, [0, 0, 0])[0] += 1
        summary.setdefault(source, [0, 0, 0])[1] += 1
        summary[source][2] = max(summary[source][2], depth)
    return Counter((node, *counts) for node, counts in summary.items())


@pytest.mark.parametrize("hub_degree", [3, 9, 1000])
def test_reach_summary_is_independent_of_hub_threshold(spark, edges, hub_degree):
    assert to_multiset(
        reach.reach_summary(make_edges_df(spark, edges), hub_degree)
    ) == compute_expected_summary(edges)


def test_approx_reach_summary_is_exact_for_small_graphs(spark, edges):
    assert to_multiset(
        reach.approx_reach_summary(make_edges_df(spark, edges))
    ) == compute_expected_summary(edges)


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each DataFrame materialized during a traversal."""
    row_counts = []
    materialize_measured = graph.materialize_measured

    def materialize_spy(df, **metrics):
        materialized_df, observed = materialize_measured(df, **metrics, size=count("*"))
        row_counts.append(observed["size"])
        return materialized_df, observed

    for module in (graph, reach):
        monkeypatch.setattr(module, "materialize_measured", materialize_spy)
    return row_counts


def test_reach_summary_on_cyclic_graph_does_not_materialize_all_pairs(
    spark, stored_sizes
):
    edges = generate_random_edges(7, 1000, 3000)
    expected = compute_expected_summary(edges)
    assert to_multiset(reach.reach_summary(make_edges_df(spark, edges))) == expected
    directions, levels, bitmaps = 2, 3, 1000 * 16
    assert (
        max(stored_sizes)
        <= directions * levels * bitmaps
        < sum(downstream for _, _, downstream, _ in expected) / 8
    )
    estimated = pairs(
        reach.approx_reach_summary(make_edges_df(spark, edges)), "node", "downstream"
    )
    assert estimated == pytest.approx(
        {node: downstream for node, _, downstream, _ in expected}, rel=0.05
    )


def test_high_degree_hub_keeps_intermediate_row_counts_linear(spark, stored_sizes):
    edges = [
        edge
        for n in range(5000)
        for edge in [(f"raw{n}", f"in{n}"), (f"in{n}", "hub"), ("hub", f"out{n}")]
    ]
    summary_df = reach.reach_summary(make_edges_df(spark, edges)).drop("node")
    assert to_multiset(summary_df) == {
        (0, 5002, 3): 5000,
        (1, 5001, 2): 5000,
        (10_000, 5000, 1): 1,
        (10_001, 0, 0): 5000,
    }
    num_nodes, num_non_hub_edges = 15_001, 5000
    assert max(stored_sizes) <= 2 * (num_nodes + num_non_hub_edges)


def test_single_source_chain_traversal_has_bounded_iterations_and_row_counts(
    spark, stored_sizes
):
    sources_df = constant_table(spark, [("c000", None)], "source string, max_depth int")
    assert pairs(
        graph.paths_from(make_edges_df(spark, make_chain_edges(200)), sources_df),
        "target",
        "depth",
    ) == {f"c{depth:03}": depth for depth in range(1, 201)}
    assert len(stored_sizes) <= 20 and max(stored_sizes) <= 200


def test_min_label_propagates_downstream(spark, edges):
    rng = random.Random(5)
    distances = compute_shortest_distances(edges)
    labels = {
        node: rng.randrange(50)
        for node in ["alone", "a", "c", *[f"n{i}" for i in range(0, 40, 3)]]
    }
    expected = dict(labels)
    for source, target in distances:
        if source in labels:
            expected[target] = min(labels[source], expected.get(target, 99))
    propagated_df = graph.propagate_min_label(
        make_edges_df(spark, edges),
        constant_table(spark, labels.items(), "node string, label int"),
    )
    assert pairs(propagated_df, "node", "label") == expected


def test_connected_components(spark, edges):
    expected = {}
    for node, reachable_node in compute_shortest_distances(
        edges + [edge[::-1] for edge in edges]
    ):
        expected[node] = min(reachable_node, expected.get(node, node))
    assert (
        pairs(
            graph.connected_components(make_edges_df(spark, edges)), "node", "component"
        )
        == expected
    )


def test_dependency_levels(spark, edges):
    valid_edges = [edge for edge in edges if None not in edge]
    distances = compute_shortest_distances(edges)
    cycle_nodes = {
        source
        for source, target in valid_edges
        if source == target or (target, source) in distances
    }
    blocked_nodes = cycle_nodes | {
        target for source, target in distances if source in cycle_nodes
    }

    def compute_level(node):
        return max(
            (
                compute_level(source) + 1
                for source, target in valid_edges
                if target == node
            ),
            default=0,
        )

    expected = {
        node: None if node in blocked_nodes else compute_level(node)
        for _, node in valid_edges
    }
    assert (
        pairs(graph.dependency_levels(make_edges_df(spark, edges)), "node", "level")
        == expected
    )


def test_long_chains_converge_in_few_iterations(spark, monkeypatch):
    calls = []
    materialize_measured = graph.materialize_measured

    def materialize_spy(df, **metrics):
        calls.append(df)
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    edges_df = make_edges_df(spark, make_chain_edges(200))
    assert graph.shortest_paths(edges_df).count() == 200 * 201 // 2
    assert (
        graph.propagate_min_label(
            edges_df, constant_table(spark, [("c000", 1)], "node string, label int")
        ).count()
        == 201
    )
    assert len(calls) <= 20
    shared_source_edges_df = make_edges_df(
        spark,
        [
            *make_chain_edges(200),
            *[("table", target) for _, target in make_chain_edges(200)],
        ],
    )
    assert pairs(graph.dependency_levels(shared_source_edges_df), "node", "level") == {
        f"c{n:03}": n for n in range(1, 201)
    }
    assert len(calls) <= 30

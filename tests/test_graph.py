"""Test graph algorithms against a pure Python reference, including graphs too large for a single task."""

import random
from collections import defaultdict

import pytest

from leadflow.operators import graph
from leadflow.schemas import BIGINT, schema
from leadflow.sources.frames import from_records
from leadflow.workspace import checkpoint
from tests.support import keyed


def create_memberships_with_heads(spark, memberships):
    rows = [{"node": node, "group": group} for node, group in set(memberships)]
    memberships_df = graph.with_group_heads(
        from_records(spark, rows, schema(node=BIGINT, group=BIGINT)), "group"
    )
    return checkpoint(memberships_df.repartition(7))


def search(memberships, sources):
    """Map each reachable node to (distance, nearest source) using multi-source BFS, breaking ties by lowest source ID."""
    nodes_by_group = defaultdict(set)
    groups_by_node = defaultdict(set)
    for node, group in memberships:
        nodes_by_group[group].add(node)
        groups_by_node[node].add(group)
    nearest = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for node in queue:
        for neighbor in {
            neighbor
            for group in groups_by_node[node]
            for neighbor in nodes_by_group[group]
        } - nearest.keys():
            nearest[neighbor] = (nearest[node][0] + 1, nearest[node][1])
            queue.append(neighbor)
    return nearest


def generate_skewed_graph(seed, chain_length):
    """Generate small random groups, one large group with about a third of the nodes, and a chain of ascending IDs."""
    rng = random.Random(seed)
    small_groups = [(rng.randrange(-300, 300), rng.randrange(400)) for _ in range(600)]
    large_group = [(node, -1) for node in range(295, 800)]
    chain = [
        (1000 + edge + endpoint, 1000 + edge)
        for edge in range(chain_length)
        for endpoint in (0, 1)
    ]
    return small_groups + large_group + chain


@pytest.mark.parametrize("task_edges", [graph.MAX_EDGES_PER_TASK, 40])
def test_connected_components_use_min_node_id_as_label(spark, task_edges):
    memberships = generate_skewed_graph(seed=1, chain_length=600)
    expected = {}
    for node in sorted({node for node, _ in memberships}):
        if node not in expected:
            expected |= dict.fromkeys(search(memberships, [node]), node)
    memberships_df = create_memberships_with_heads(spark, memberships)

    components_df = graph.label_nodes(
        memberships_df.select("node").distinct(),
        graph.build_star_edges(memberships_df),
        task_edges,
    )
    assert keyed(components_df, "node", "component") == expected


@pytest.mark.parametrize("task_edges", [graph.MAX_EDGES_PER_TASK, 370])
def test_nearest_sources(spark, task_edges):
    memberships = generate_skewed_graph(seed=2, chain_length=200)
    sources = [*range(-300, 300, 17), 1010, 1020, 5000]
    sources_df = from_records(
        spark,
        [{"node": n, "source": n} for n in sources],
        schema(node=BIGINT, source=BIGINT),
    )

    nearest_df = graph.find_nearest_sources(
        create_memberships_with_heads(spark, memberships), sources_df, task_edges
    )
    assert keyed(nearest_df, "node", "hops", "source") == search(memberships, sources)

"""Connected components and shortest paths for graphs whose nodes are linked by shared values.

Nodes may be of any sortable type, including structs, and must not contain nulls. A value shared by many
nodes is never expanded into pairwise edges: it becomes a star, or stays a group traversed in one hop.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import kernels
from leadflow.operators.conform import union_by_name
from leadflow.operators.joins import Keys, as_key_list, lookup_join
from leadflow.schemas import BIGINT, INT, schema
from leadflow.session import get_shuffle_partitions
from leadflow.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of edges held in memory per task (tens of megabytes).
MAX_EDGES_PER_TASK = 1_000_000


def with_group_heads(memberships: DataFrame, keys: Keys) -> DataFrame:
    """Add each group's minimum node (``head``) and member count (``holders``) to distinct (``node``, group) rows."""
    heads = memberships.groupBy(*as_key_list(keys)).agg(
        F.expr("min(node) AS head"), F.expr("count(*) AS holders")
    )
    return lookup_join(memberships, heads, keys, "inner")


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) from each node to the ``head`` of each of its groups."""
    return memberships.filter("node != head").selectExpr("node AS a", "head AS b")


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by the component's minimum node.

    Each task first computes local components, which resolves most small ones; a node assigned to several
    roots produces edges between those roots. While more than ``max_task_edges`` edges remain, each node is
    contracted into a pseudo-random neighbour. The graph shrinks geometrically regardless of node numbering,
    so a chain takes a logarithmic number of iterations. A single task labels the remaining graph.
    """
    # A node has at most one root per chunk of edges, which bounds the window size.
    window_sql = "OVER (PARTITION BY node ORDER BY component ROWS UNBOUNDED PRECEDING)"
    roots, metrics = checkpoint_with_metrics(
        _label_local_components(edges, max_task_edges).selectExpr(
            "*",
            f"first(component) {window_sql} AS parent",
            f"row_number() {window_sql} AS place",
        ),
        edges=F.expr("count_if(component != parent)"),
    )
    edges = roots.filter("component != parent").selectExpr(
        "parent AS a", "component AS b"
    )

    contractions = []
    while metrics["edges"] > max_task_edges:
        contractions.append(
            checkpoint(_assign_random_parents(edges, seed=len(contractions)))
        )
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, contractions[-1]), edges=F.count("*")
        )

    labels = _label_local_components(edges.repartition(1), max_task_edges)
    for parents in reversed(contractions):
        labels = checkpoint(_propagate_labels(parents, labels))
    if contractions:
        labels = with_group_heads(labels, "component").selectExpr(
            "node", "head AS component"
        )
    return _propagate_labels(roots.filter("place = 1").select("node", "parent"), labels)


def label_nodes(
    nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add ``component`` to distinct ``node`` rows; an isolated node is its own component."""
    labelled = nodes.join(connected_components(edges, max_task_edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (lowest on ties) and the distance in ``hops``.

    Nodes that share a ``group`` are one hop apart. Components that fit in a task use a local breadth-first
    search (BFS), many per task, regardless of depth. Larger ones use a join-based BFS whose hop count doubles
    each iteration. Removing visited nodes eventually splits them into components that fit.

    Args:
        memberships: Rows of ``node``, ``group`` and ``head``; read twice.
        sources: Distinct ``node`` rows, each with an integer ``source`` ID.
    """
    results = [sources.withColumn("hops", F.lit(0))]
    distance = 0
    for iteration in count():
        reached, oversized = _run_local_bfs(memberships, sources, max_task_edges)
        results.append(
            reached.filter("hops > 0").withColumn("hops", F.col("hops") + distance)
        )
        if oversized is None:
            return union_by_name(*results)
        for _ in range(2**iteration):
            oversized, sources = _expand_frontier(oversized, sources)
            distance += 1
            results.append(sources.withColumn("hops", F.lit(distance)))
        memberships = checkpoint(with_group_heads(oversized, "group"))


def _label_local_components(edges: DataFrame, max_task_edges: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    label_partition = partial(kernels.label_components, chunk_edges=max_task_edges)
    endpoints = edges.select(
        *(F.col(endpoint).cast(node_type) for endpoint in ("a", "b"))
    )
    return endpoints.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )


def _assign_random_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``parent``: the node with the lowest hash among itself and its neighbours."""
    candidate_sql = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS candidate"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", candidate_sql)
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        renamed = parents.withColumnRenamed("node", endpoint)
        edges = (
            lookup_join(edges, renamed, endpoint, "inner")
            .withColumn(endpoint, F.col("parent"))
            .drop("parent")
        )
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_labels(parents: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate component labels from parents to children; a parent with no remaining edges is its own label."""
    joined = lookup_join(parents, labels.withColumnRenamed("node", "parent"), "parent")
    return joined.selectExpr("node", "coalesce(component, parent) AS component")


def _run_local_bfs(
    memberships: DataFrame, sources: DataFrame, max_task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the nodes reached in components that fit in a task, and the memberships of oversized ones (or None)."""
    nodes = connected_components(build_star_edges(memberships), max_task_edges).join(
        sources, "node", "left"
    )
    labelled, metrics = checkpoint_with_metrics(
        lookup_join(memberships.select("node", "group"), nodes, "node", "inner"),
        n=F.count("*"),
    )

    oversized = None
    if metrics["n"] > max_task_edges:
        sizes = labelled.groupBy("component").agg(
            F.expr("count(*) AS size"), F.expr("count(source) AS sources")
        )
        sizes, largest = checkpoint_with_metrics(
            sizes.filter("sources > 0"), size=F.expr("zeroifnull(max(size))")
        )
        with_sizes = lookup_join(labelled, sizes, "component", "inner")
        labelled = with_sizes.filter(f"size <= {max_task_edges}")
        if largest["size"] > max_task_edges:
            oversized = with_sizes.filter(f"size > {max_task_edges}").select(
                "node", "group"
            )

    num_buckets = max(
        math.ceil(metrics["n"] / max_task_edges),
        get_shuffle_partitions(memberships.sparkSession),
    )
    bucketed = labelled.select(
        "node",
        "group",
        "source",
        F.pmod(F.xxhash64("component"), F.lit(num_buckets)).alias("bundle"),
    )
    output_schema = schema(
        node=labelled.schema["node"].dataType, hops=INT, source=BIGINT
    )
    return (
        bucketed.groupBy("bundle").applyInArrow(
            kernels.spread_from_sources, output_schema
        ),
        oversized,
    )


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Advance the BFS by one hop, returning the memberships outside the current frontier and the next frontier."""
    marked = checkpoint(lookup_join(memberships, frontier, "node"))
    frontier_groups = (
        marked.filter("source IS NOT NULL")
        .groupBy("group")
        .agg(F.expr("min(source) AS source"))
    )
    unvisited = marked.filter("source IS NULL").drop("source")
    neighbours = (
        lookup_join(unvisited, frontier_groups, "group", "inner")
        .groupBy("node")
        .agg(F.expr("min(source) AS source"))
    )
    return unvisited, checkpoint(neighbours)

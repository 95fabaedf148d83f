"""Connected components by randomized contraction.

Each pass ranks the nodes randomly, merges every node into the lowest-ranked node it is known to be
connected to, and contracts the graph to those groups. A pass removes a constant fraction of the nodes
on average, so even long chains converge quickly (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Here each task first runs union-find on its own partition, so nodes merge
well beyond their direct neighbors and the first pass eliminates most of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, row_number

from lotline import storage
from lotline.operators.frames import named_columns
from lotline.operators.keyed import skew_safe_join
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RUN_BITS = 10
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``node`` and ``component`` for every node of an undirected graph with edge columns ``a`` and ``b``.

    Node ids must be non-null numbers or strings. A component is identified by an arbitrary one of its
    nodes. Each pass is checkpointed, so an executor failure recomputes at most the current pass.
    Pass ``n_edges``, if known, so the first pass can coalesce small partitions as later passes do.
    """
    mappings = []
    for seed in count():
        roots = storage.checkpoint(_contract_graph(edges, seed, n_edges))
        mappings.append(roots.where("is_lowest").select("node", "component"))
        # The next pass's edges are derived from these rows.
        if not (n_edges := roots.where("root <> component").count()):
            break
        edges = _contracted_edges(roots, mappings[-1])

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = skew_safe_join(
            mapping, labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def min_node_per_component(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node id in its component as ``lowest``."""
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(*named_columns(lowest="min(node)"))
    return skew_safe_join(components, min_nodes, "component").drop("component")


def _contract_graph(edges: DataFrame, seed: int, n_edges: int | None) -> DataFrame:
    """Return each node's local ``root`` per partition, with its lowest-ranked root overall as ``component``."""
    node_type = dict(edges.dtypes)["a"]
    # A node has at most one row per partition, regardless of its degree.
    rank_window = (
        Window.partitionBy("node")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Rebalancing co-locates a node's edges, but splits partitions that would be too large for one task.
    # Nodes with nearby numeric ids are often neighbors, so contiguous id ranges are co-located too.
    partition_key = "a" if node_type == "string" else f"a >> {_RUN_BITS}"
    rebalanced = edges.selectExpr("a", "b", f"{partition_key} AS locality").hint(
        "rebalance", "locality"
    )
    # Coalesce small partitions: the more edges per task, the fewer passes are needed.
    if n_edges is not None:
        rebalanced = rebalanced.coalesce(n_edges // _EDGES_PER_TASK + 1)
    return (
        rebalanced.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
        )
        .mapInArrow(
            _find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
        )
        .select(
            "node",
            "root",
            *named_columns(
                component=first("root").over(rank_window),
                is_lowest=row_number().over(rank_window) == 1,
            ),
        )
    )


def _contracted_edges(roots: DataFrame, components: DataFrame) -> DataFrame:
    """Build the contracted graph's edges by linking each node's component to the components of all its roots."""
    component_roots = roots.selectExpr("component AS own", "root AS node").distinct()
    return (
        skew_safe_join(component_roots, components, "node")
        .where("own <> component")
        .selectExpr("least(own, component) AS a", "greatest(own, component) AS b")
        .distinct()
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    roots = _union_find(*np.split(np.argsort(rank_order)[codes], 2), len(ranks))
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch(
        [nodes, nodes.take(roots), ranks[rank_order][roots]], ["node", "root", "rank"]
    )


def _union_find(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorized union-find: attach each root to its smallest neighbor, compress paths, and repeat."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a][is_unmerged]
        b = parent[b][is_unmerged]
    return parent

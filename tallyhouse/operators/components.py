"""Connected components by randomised contraction.

In each iteration every node merges into the lowest-hash node among itself and its neighbours. The
graph shrinks by a constant factor each time, so even long chains converge in a logarithmic number
of iterations and the total work is linear (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). The first iteration orders by node id instead, which immediately
resolves any component whose nodes are all adjacent to its minimum node.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(node, other)`` edge list.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = materialize(edges)
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_merge_targets(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), ["component"]
        )
        components = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = xxhash64(node_col, lit(seed)) if seed else lit(0)
        return struct(priority.alias("priority"), col(node_col).alias("id"))

    symmetric_edges = edges.union(edges.select("other", "node"))
    target = F.min(least(build_sort_key("node"), build_sort_key("other")))
    return symmetric_edges.groupBy("node").agg(target["id"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = lookup_join(edges, mapping.toDF("node", "a"), ["node"])
    remapped = lookup_join(
        remapped, mapping.toDF("other", "b"), ["other"], traffic=edges
    )
    cross_edges = remapped.filter("a != b")
    return (
        cross_edges.select(least("a", "b"), greatest("a", "b"))
        .toDF("node", "other")
        .distinct()
    )

"""Connected components of an edge list, as distributed DataFrame iterations.

Each round rewires the graph twice without changing its components. First
every node's larger neighbours are tied to the smallest node that it knows,
then its smaller neighbours and itself are. Paths shrink by a constant factor
each time, whatever the order of the nodes along them, until every component
is a star around its smallest node and a round changes nothing.

A round's edges are written to the shared checkpoint folder, so its plan never
grows with the number of rounds and a lost executor only repeats the current
round. The smallest neighbour of a node is an aggregate that combines on the
map side, and it is joined back on the node: a node with very many neighbours
(a shared payee account) makes one join key hot, which adaptive execution
splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

# Far above what any graph needs: rounds grow with the logarithm of the number of nodes.
SAFETY_ROUNDS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node of the component in the nodes' own
    ordering. Nodes must be comparable (strings or numbers); an edge with a
    null end is ignored, and a loop makes its node a component.
    """
    known = materialize(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL"), "cc-input")
    links = materialize(
        known.filter("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(),
        "cc-edges",
    )
    state = _state(links)
    for _ in range(SAFETY_ROUNDS):
        links = materialize(_tie_smaller(_tie_larger(links)), "cc-edges")
        before, state = state, _state(links)
        if state == before:
            break
    else:
        raise RuntimeError(f"components still change after {SAFETY_ROUNDS} rounds")
    nodes = known.select(F.col("src").alias("node")).union(known.select("dst")).distinct()
    return nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the edges: equal when a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(hash(u, v))")).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (
        links.join(least, "u")
        .filter("v != m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(least)
        .distinct()
    )


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Adds ``component_size``, the number of nodes in each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")

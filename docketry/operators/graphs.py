"""Tree rollups and connected components for graphs of any depth, in a logarithmic number of iterations."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when, zeroifnull

from docketry.operators.keyed import lookup_join
from docketry.runtime import IterationCheckpointer


def roll_up_tree(nodes: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth`` and the subtree ``total`` of ``own`` for nodes ``(id, parent, own)``.

    A node whose parent is null or unknown is a root. All three are null if the ancestor chain has a cycle.
    Uses pointer jumping: before each iteration, ``above`` is the ancestor ``stride`` levels up and ``total`` covers
    descendants fewer than ``stride`` levels down. The stride doubles each time, so ancestor pairs are never enumerated.
    """
    with_parents = lookup_join(
        nodes,
        nodes.select(col("id").alias("parent"), col("id").alias("above")),
        ["parent"],
    )
    is_resolved = col("above").isNull()
    state = with_parents.select(
        "id",
        "own",
        "above",
        when(is_resolved, col("id")).alias("root"),
        when(is_resolved, 0).alias("depth"),
        col("own").alias("total"),
    )
    checkpointer = IterationCheckpointer("tree")
    stride = 1
    prev_n_unresolved = None
    while True:
        state = checkpointer.replace(state)
        unresolved = state.filter(col("above").isNotNull())
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            return state.drop("above").withColumn(
                "total", when(col("root").isNotNull(), col("total"))
            )
        ancestors = state.select(
            col("id").alias("above"), struct("above", "root", "depth").alias("ancestor")
        )
        updated_nodes = lookup_join(unresolved, ancestors, ["above"]).select(
            "id",
            "own",
            "ancestor.above",
            "ancestor.root",
            (col("ancestor.depth") + stride).alias("depth"),
            "total",
        )
        descendant_totals = unresolved.groupBy(col("above").alias("id")).agg(
            F.sum("total").alias("below")
        )
        state = (
            state.filter(is_resolved)
            .unionByName(updated_nodes)
            .join(descendant_totals, "id", "left")
            .withColumn("total", col("total") + zeroifnull("below"))
            .drop("below")
        )
        stride = stride * 2
        prev_n_unresolved = n_unresolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(source, node, peer)`` to one edge from each node to the minimum node of its component.

    The minimum node itself gets no row. Uses the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), after a union-find contraction within each
    Arrow batch. High-degree nodes are only aggregated or looked up; their neighbours are never collected.
    """
    edges = edges.select("source", "node", "peer")
    # Sort on all columns so that a retried task gets the same batches and produces the same edges.
    edges = (
        edges.sortWithinPartitions("source", "peer", "node")
        .mapInArrow(_contract_batches, edges.schema)
        .distinct()
    )
    checkpointer = IterationCheckpointer("groups")
    while True:
        edges = checkpointer.replace(edges)
        symmetric_edges = edges.unionByName(
            edges.select("source", col("peer").alias("node"), col("node").alias("peer"))
        )
        neighbour_stats = symmetric_edges.groupBy("source", "node").agg(
            F.min("peer").alias("least"), count("*").alias("degree")
        )
        if neighbour_stats.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges
        edges = _small_star(checkpointer.replace(_large_star(edges, neighbour_stats)))


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = neighbour_stats.select(
        "source", col("node").alias("peer"), "least"
    )
    return lookup_join(edges, min_neighbours, ["source", "peer"]).select(
        "source", "node", least("peer", "least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("source", "node").agg(F.min("peer").alias("least"))
    new_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    star_edges = lookup_join(edges, min_neighbours, ["source", "node"]).select(
        "source", new_node.alias("node"), col("least").alias("peer")
    )
    return star_edges.distinct()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = {}
        for source, node, peer in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                (
                    _find_root(parents, (source, node)),
                    _find_root(parents, (source, peer)),
                )
            )
            if min_root != max_root:
                parents[max_root] = min_root
        star_edges = [
            {"source": key[0], "node": key[1], "peer": _find_root(parents, key)[1]}
            for key in parents
        ]
        yield pa.RecordBatch.from_pylist(star_edges, batch.schema)


def _find_root(parents: dict, key: tuple) -> tuple:
    while key in parents:
        parents[key] = parents.get(parents[key], parents[key])
        key = parents[key]
    return key

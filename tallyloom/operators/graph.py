"""Transitive closure without a depth limit. Both operators need a logarithmic number of iterations."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import materialize_and_measure

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Contract a task's edges to one edge from each ``node`` to the minimum node of its local ``component``."""
    nodes = (
        pa.chunked_array(edges[0].chunks + edges[1].chunks, edges[0].type)
        .unique()
        .sort()
    )
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "component": nodes.take(root[non_roots])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield contract_edges(pa.Table.from_batches(batches))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (contract_edges(pa.table(batch)) for batch in batches)


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given a two-column edge list.

    The minimum node itself and isolated nodes are omitted from the result. Edges with a null endpoint are ignored.

    The steps alternate as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Their
    small-star step is extended to merge all nodes connected within a task. Edges are only ever partitioned
    by their larger endpoint, so the hub of a giant component does not become a hot key.
    """
    src, dst = map(F.col, edges.columns)
    current_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    )
    schema = current_edges.schema.toNullable()
    current_edges, edge_count = materialize_and_measure(
        current_edges.mapInArrow(_contract_batches, schema), F.count("*")
    )
    while edge_count:
        num_partitions = math.ceil(edge_count / edges_per_task)
        partitioned = (
            current_edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else current_edges.coalesce(1)
        )
        stars, edge_count = materialize_and_measure(
            partitioned.mapInArrow(_contract_partition, schema), F.count("*")
        )
        if num_partitions == 1:
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "parent")
        )
        with_parents, relabel_count = materialize_and_measure(
            join_lookup(stars, parents, ["component"], "left"), F.count("parent")
        )
        if not relabel_count and stars.select("node").distinct().count() == edge_count:
            return stars
        current_edges = with_parents.select(
            "node", F.coalesce("parent", "component").alias("component")
        )
    return current_edges


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum node connected to each row's ``node_col``, which may be that node itself."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return df.join(labels, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def resolve_successors(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``successor`` chain to its terminal node, returning ``node``, ``end`` and ``hops``.

    ``edges`` has one row per node. A path that enters a cycle has a null end. Each iteration doubles the distance
    covered (pointer jumping); once an iteration resolves no paths, all remaining paths lead into cycles.
    """
    paths = edges.select(
        "node",
        F.coalesce("successor", "node").alias("end"),
        F.col("successor").isNotNull().cast("long").alias("hops"),
        F.col("successor").isNotNull().alias("open"),
    )
    paths, open_count = materialize_and_measure(paths, F.count_if("open"))
    resolved = paths.filter("not open")
    previous_open_count = None
    while open_count and open_count != previous_open_count:
        next_paths = (
            paths.filter("open")
            .union(resolved)
            .toDF("end", "next_end", "next_hops", "next_open")
        )
        extended_paths = join_lookup(
            paths.filter("open"), next_paths, ["end"], "left"
        ).select(
            "node",
            F.coalesce("next_end", "end").alias("end"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_open", F.lit(False)).alias("open"),
        )
        previous_open_count = open_count
        paths, open_count = materialize_and_measure(extended_paths, F.count_if("open"))
        resolved = resolved.union(paths.filter("not open"))
    return resolved.drop("open").unionByName(
        paths.filter("open").select("node"), allowMissingColumns=True
    )

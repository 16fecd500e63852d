"""Connected and strongly connected components of graphs given as ``src``, ``dst`` edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint, checkpoint_as_table
from rideshed.operators.lookups import join_lookup

EDGES_PER_TASK = 500_000
STEPS_PER_CHECKPOINT = 6


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``vertex`` with a ``label`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database Connected Component
    Analysis", ICDE 2020): every vertex merges into the minimum-hash vertex that it is known to be
    connected to. Each iteration removes a constant fraction of the vertices, regardless of graph diameter.
    Tasks first run a local union-find on a bounded batch of edges, which saves most of the iterations.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    graph = _simple_graph(
        edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    )
    merges = []
    while graph.rows:
        n_partitions = max(
            math.ceil(graph.rows / edges_per_task), 1 if merges else parallelism
        )
        hashed_edges = graph.frame.repartitionByRange(
            n_partitions, "src", "dst"
        ).selectExpr(
            "src",
            "dst",
            f"xxhash64(src, {len(merges)}) AS src_hash",
            f"xxhash64(dst, {len(merges)}) AS dst_hash",
        )
        candidate_labels = _label_batch_components(hashed_edges, edges_per_task)
        merge = candidate_labels.groupBy("vertex").agg(
            F.expr("min(struct(label_hash, label)).label AS label")
        )
        merges.append(checkpoint(merge))
        graph = _contract(graph, merges[-1])
    return _compose_merges(merges, graph)


def strong_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a strongly connected component ``label`` per ``vertex``. Omitted vertices are singleton components.

    Bidirectional edges are contracted first, which removes most of a transport network. While the
    remaining graph is too large for one task it is contracted again or, once contraction stops
    halving it, split by removing edges between components.
    """
    graph = _simple_graph(edges)
    merges = []
    should_contract = True
    while not merges or graph.rows > edges_per_task:
        if should_contract:
            bidirectional_edges = graph.frame.intersect(
                graph.frame.select("dst", "src")
            ).where("src < dst")
            merge = checkpoint(
                connected_components(bidirectional_edges, edges_per_task)
            )
            reduced_graph = _contract(graph, merge)
            should_contract = reduced_graph.rows < graph.rows / 2
        else:
            merge, reduced_graph = _split_strong_components(graph, seed=len(merges))
        merges.append(merge)
        graph = reduced_graph
    if graph.rows:
        merges.append(checkpoint(_local_strong_components(graph.frame)))
    return _compose_merges(merges, graph)


def assign_component_ids(
    members: DataFrame, key: str, labels: DataFrame, vertex: str | None = None
) -> DataFrame:
    """Add ``component_id`` (the component's smallest ``key``) and ``component_size`` (its row count in ``members``).

    ``vertex`` names the vertex column and defaults to ``key``.
    """
    vertex = vertex or key
    labelled = join_lookup(
        members, labels.withColumnRenamed("vertex", vertex), [vertex], "left"
    )
    labelled = checkpoint(
        labelled.withColumn("label", F.coalesce("label", vertex))
    ).frame
    components = labelled.groupBy("label").agg(
        F.min(key).alias("component_id"), F.count("*").alias("component_size")
    )
    return join_lookup(labelled, checkpoint(components), ["label"]).drop("label")


def _simple_graph(edges: DataFrame) -> Checkpoint:
    return checkpoint_as_table(
        edges.select("src", "dst").where("src != dst").distinct()
    )


def _relabel(df: DataFrame, column: str, merge: Checkpoint) -> DataFrame:
    joined_df = join_lookup(
        df, merge.reduced_to(merge.frame.toDF(column, "merged")), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("merged", column)).select(
        *df.columns
    )


def _contract(graph: Checkpoint, merge: Checkpoint) -> Checkpoint:
    return _simple_graph(_relabel(_relabel(graph.frame, "src", merge), "dst", merge))


def _compose_merges(merges: list[Checkpoint], graph: Checkpoint) -> DataFrame:
    """Compose the vertex-to-label mappings of all iterations, from the last (smallest) back to the first."""
    if not merges:
        return graph.frame.toDF("vertex", "label")
    labels = merges[-1]
    for merge in reversed(merges[:-1]):
        unmatched_df = labels.frame.join(merge.for_join(), "vertex", "left_anti")
        labels = checkpoint(
            _relabel(merge.frame, "label", labels).unionByName(unmatched_df)
        )
    return labels.frame


def _label_batch_components(edges: DataFrame, batch_size: int) -> DataFrame:
    """Within each batch of edges, label every vertex with the minimum-hash vertex of its local component."""

    def label_batch(batch: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([batch["src"], batch["dst"]])
        hashes = np.concatenate([batch["src_hash"], batch["dst_hash"]])
        hash_order = np.argsort(hashes, kind="stable")
        codes = np.empty(len(endpoints), dtype=np.int64)
        codes[hash_order], vertices = pd.factorize(endpoints[hash_order])
        vertex_hashes = np.empty(len(vertices), dtype=np.int64)
        vertex_hashes[codes] = hashes

        root, (left, right) = np.arange(len(vertices)), np.split(codes, 2)
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        return pd.DataFrame(
            {
                "vertex": vertices,
                "label": vertices[root],
                "label_hash": vertex_hashes[root],
            }
        )

    def label_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = pd.DataFrame()
        for frame in frames:
            buffer = pd.concat([buffer, frame])
            while len(buffer) > batch_size:
                yield label_batch(buffer.iloc[:batch_size])
                buffer = buffer.iloc[batch_size:]
        if len(buffer):
            yield label_batch(buffer)

    vertex_type = dict(edges.dtypes)["src"]
    return edges.mapInPandas(
        label_partition, f"vertex {vertex_type}, label {vertex_type}, label_hash long"
    )


def _split_strong_components(
    graph: Checkpoint, seed: int
) -> tuple[Checkpoint, Checkpoint]:
    """Resolve some strongly connected components, and keep only the edges that may lie within an unresolved one.

    All vertices of a component share the same minimum-hash ancestor and descendant. If the two
    are the same vertex, that vertex belongs to the component and becomes its label.
    """
    min_hashes = _propagate_min_hashes(graph, seed)
    resolved_df = min_hashes.where("ancestor = descendant").selectExpr(
        "vertex", "ancestor.vertex AS label"
    )
    unresolved_df = min_hashes.where("ancestor != descendant")
    remaining_edges = graph.frame.join(
        unresolved_df.withColumnRenamed("vertex", "src"), "src"
    ).join(
        unresolved_df.withColumnRenamed("vertex", "dst"),
        ["dst", "ancestor", "descendant"],
        "left_semi",
    )
    return checkpoint(resolved_df), _simple_graph(remaining_edges)


def _propagate_min_hashes(graph: Checkpoint, seed: int) -> DataFrame:
    """Return each vertex with its minimum-hash ``ancestor`` and ``descendant``, which may be the vertex itself."""
    edge_columns = [("src", "dst"), ("src", "src"), ("dst", "dst")]
    bidirectional_expr = f"stack(6, {', '.join(f'true, {src}, {dst}, false, {dst}, {src}' for src, dst in edge_columns)})"
    edges = checkpoint(
        graph.frame.selectExpr(
            f"{bidirectional_expr} AS (downstream, vertex, next)"
        ).distinct()
    )
    min_hashes = edges.frame.where("vertex = next").selectExpr(
        "downstream",
        "vertex",
        f"struct(xxhash64(vertex, {seed}) AS hash, vertex) AS mark",
    )
    n_changed = 1
    while n_changed:
        for _ in range(STEPS_PER_CHECKPOINT):
            min_hashes = (
                min_hashes.join(edges.for_join(), ["downstream", "vertex"])
                .groupBy("downstream", "next")
                .agg(
                    F.min("mark").alias("mark"),
                    F.expr("min(if(vertex = next, mark, NULL)) AS previous"),
                )
                .withColumnRenamed("next", "vertex")
            )
        checkpointed = checkpoint(min_hashes, n_changed="count_if(mark != previous)")
        min_hashes = checkpointed.frame
        n_changed = checkpointed.metrics["n_changed"]
    return min_hashes.groupBy("vertex").agg(
        F.expr("min(if(downstream, mark, NULL)) AS ancestor"),
        F.expr("min(if(downstream, NULL, mark)) AS descendant"),
    )


def _local_strong_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components with Kosaraju's algorithm. The graph must fit in a single task."""

    def dfs_postorder(start, neighbours: dict, seen: set) -> Iterator:
        stack = [] if start in seen else [(start, iter(neighbours.get(start, ())))]
        seen.add(start)
        while stack:
            next_vertex = next(
                (vertex for vertex in stack[-1][1] if vertex not in seen), None
            )
            if next_vertex is None:
                yield stack.pop()[0]
            else:
                seen.add(next_vertex)
                stack.append((next_vertex, iter(neighbours.get(next_vertex, ()))))

    def label_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forward = {}
        backward = {}
        visited = set()
        labelled = set()
        for frame in frames:
            for src, dst in zip(frame["src"], frame["dst"]):
                forward.setdefault(src, []).append(dst)
                backward.setdefault(dst, []).append(src)
        postorder = [
            vertex
            for start in forward
            for vertex in dfs_postorder(start, forward, visited)
        ]
        pairs = [
            (vertex, root)
            for root in reversed(postorder)
            for vertex in dfs_postorder(root, backward, labelled)
        ]
        yield pd.DataFrame(pairs, columns=["vertex", "label"])

    vertex_type = dict(edges.dtypes)["src"]
    return edges.coalesce(1).mapInPandas(
        label_partition, f"vertex {vertex_type}, label {vertex_type}"
    )

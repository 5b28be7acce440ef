"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.session import written

#: Nodes that a task holds before it passes their stars on, and edges that one task joins up.
HELD_NODES, FEW_EDGES = 1 << 18, 1 << 18


def as_stars(edges: DataFrame, held_nodes: int | None = HELD_NODES) -> DataFrame:
    """The same components from fewer edges: each task hangs its nodes from the smallest one that its own edges lead to."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node):
            while (higher := above.setdefault(node, node)) != node:
                above[node] = node = above[higher]
            return node

        def stars() -> pa.RecordBatch:
            pairs = [(node, top(node)) for node in list(above)]
            columns = zip(*[pair for pair in pairs if pair[0] != pair[1]])
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["a", "b"])

        for batch in batches:
            kinds = [column.type for column in batch.columns]
            for a, b in zip(*[column.to_pylist() for column in batch.columns]):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
            if held_nodes is not None and len(above) > held_nodes:
                yield stars()
                above.clear()
        if above:
            yield stars()

    return edges.select("a", "b").mapInArrow(joined, edges.select("a", "b").schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (columns a and b, of one sortable type); root is the component's smallest node.

    Where there are few edges, one task joins them up. Otherwise as few tasks as can hold them do so first: each hangs all nodes
    that it meets, so a densely linked group spread over many tasks would hardly shrink. Then large-star and small-star
    steps alternate: each joins the neighbours of a node to their smallest one, until every node hangs from its root, or
    few edges are left. Each round is written to the shared folder, so a lost executor repeats part of one round.
    """
    edges = written(edges.select("a", "b").where("a <> b"), "edges")
    left, state = edges.count(), None
    if left > FEW_EDGES:
        edges = written(as_stars(edges.coalesce(math.ceil(left / FEW_EDGES))), "edges")
        left = edges.count()
    while left > FEW_EDGES:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # Large star: neighbours above a node go to the smallest of its neighbourhood.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: a node and its neighbours below it go to the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        below = large.join(least, "a")
        small = below.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionAll(least.select("a", F.col("least").alias("b")))
        edges = written(as_stars(small.distinct()), "edges")
        now = edges.agg(F.count_distinct("a", "b"), F.sum_distinct(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            edges = edges.distinct()
            break
        left, state = now[0], now
    else:
        edges = written(as_stars(edges.coalesce(1), None), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())

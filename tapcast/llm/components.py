"""Distributed connected components for arbitrarily large graphs of document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.llm.frames import materialize
from tapcast.llm.shipping import ship_package
from tapcast.operators.skew import HotKeys, counted_input


def connected_components(
    pairs_df: DataFrame, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Given pairs of ids, return (doc_id, component_id) for every id except the smallest in each component.

    Each iteration contracts the edges within each partition, hooks every node's neighbours to its
    smallest neighbour, and applies pointer jumping (Liu and Tarjan, 2019). A node's adjacency list
    is never collected.
    """
    ship_package(pairs_df.sparkSession)
    edges_df = materialize(pairs_df.toDF("node", "label"))
    while True:
        num_edges = edges_df.count()
        edges_df = materialize(
            edges_df.repartition(num_edges // edges_per_partition + 1).mapInArrow(
                _contract_edges, "node long, label long"
            )
        )
        parents_df = materialize(
            edges_df.groupBy("node").agg(
                F.min("label").alias("parent"), F.max("label").alias("largest")
            )
        )
        conflicts_df = parents_df.filter("parent < largest")
        with counted_input(num_edges):
            hot_keys = HotKeys.of(parents_df, ["parent"])
        grandparents_df = hot_keys.look_up(
            parents_df,
            parents_df.select("node", "parent").toDF("parent", "grandparent"),
        )
        if grandparents_df.filter(
            "parent < largest OR grandparent IS NOT NULL"
        ).isEmpty():
            return parents_df.select("node", "parent").toDF("doc_id", "component_id")
        hooked_edges_df = (
            edges_df.join(conflicts_df, "node")
            .filter("label > parent")
            .select("label", "parent")
        )
        edges_df = materialize(
            grandparents_df.select(
                "node", F.coalesce("grandparent", "parent").alias("label")
            ).union(hooked_edges_df)
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each non-root node to the smallest node in its local component."""
    edges = np.concatenate(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["label"]] for batch in batches),
        ],
        axis=1,
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "label": nodes[roots[is_non_root]]}
    )

"""Connected components of a graph, by randomised contraction.

The algorithm is from Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). The number of iterations is logarithmic in the graph's size, regardless of its diameter.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from isotherm.sources.workspace import materialize

_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected edges between the nodes ``a`` and ``b``.

    Each iteration labels every node with the minimum-hash node among itself and its neighbours,
    then merges nodes with the same label, until no edges remain. Labelling uses map-side
    aggregation, so high-degree nodes do not cause skew. Each component is identified by
    one of its nodes.
    """
    labels_by_iteration = []
    edges = materialize(edges.select("a", "b"), "edges")
    for seed in itertools.count():
        # The graph shrinks quickly, so scale the number of tasks and files down with it.
        num_partitions = math.ceil(edges.count() / _EDGES_PER_TASK)
        if not num_partitions:
            break
        edges = edges.coalesce(num_partitions)
        labels = materialize(
            _min_neighbour_labels(edges, seed).coalesce(num_partitions), "labels"
        )
        labels_by_iteration.append(labels)
        edges = materialize(
            _contract_edges(edges, labels).coalesce(num_partitions), "edges"
        )

    components = edges.toDF("node", "component")
    for labels in reversed(labels_by_iteration):
        parents = components.withColumnRenamed("node", "label")
        # A label with no parent is a fully contracted component, so its ID cannot collide.
        components = labels.join(parents, "label", "left").select(
            "node", coalesce("component", "label").alias("component")
        )
    return components


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("label")
        )
        for endpoint in ("a", "b")
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("least")
    )
    return endpoints.groupBy("node").agg(F.min("least")["label"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .where(col("label_a") != col("label_b"))
        .select(least("label_a", "label_b"), greatest("label_a", "label_b"))
        .toDF("a", "b")
        .distinct()
    )

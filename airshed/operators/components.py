"""Connected components for graphs of any diameter."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from airshed.operators.joins import join_lookup
from airshed.storage.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in the (``node``, ``other``) edge list with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges a node into the
    lowest-hashed node among itself and its neighbours, then materialises the contracted graph. A new hash
    per iteration shrinks any graph, including long paths, by a constant factor, so the iteration count is
    logarithmic and no component is ever collected in a single task. Nodes may be of any orderable type.
    """
    contractions = []
    edges = materialise(edges.select("node", "other"))
    for seed in count():
        representatives = materialise(_select_representatives(edges, seed))
        contractions.append(representatives)
        edges = materialise(_contract_edges(edges, representatives))
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        relabelled = join_lookup(
            contraction, final_labels, ["component"], spread_by=["node"], how="left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node value, so a star graph centred on its smallest node contracts in one step.
    sort_keys = [
        struct(
            (xxhash64(lit(seed), endpoint) if seed else lit(0)).alias("hash"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("node", "other")
    ]
    return (
        edges.select(
            least(*sort_keys).alias("lowest"),
            explode(array("node", "other")).alias("end"),
        )
        .groupBy(col("end").alias("node"))
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    source_mapped = join_lookup(
        edges,
        representatives.selectExpr("node", "component AS first"),
        ["node"],
        spread_by=["other"],
    )
    return (
        join_lookup(
            source_mapped,
            representatives.selectExpr("node AS other", "component AS second"),
            ["other"],
            spread_by=["node"],
        )
        .filter("first != second")
        .selectExpr("least(first, second) AS node", "greatest(first, second) AS other")
        .distinct()
    )

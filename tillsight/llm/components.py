"""Connected components: in memory for small graphs, and distributed for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, posexplode

from tillsight.operators.joins import skew_aware_join
from tillsight.runtime import materialize_and_release


def compute_component_labels(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the minimum node ID in its component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum ID, given edges from ``node`` to a lower ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows,
    and the number of iterations is roughly logarithmic in the longest path. No component is ever
    collected into a single task. Each component's minimum node has no output row of its own.
    """
    edges_df = materialize_and_release(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        parent_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
        large_star_df = skew_aware_join(
            edges_df, parent_roots_df, ["root"], "left", spread_by="node"
        )
        large_star_df = large_star_df.select(
            "node", coalesce("lowest", "root").alias("root")
        )

        with_min_root_df = skew_aware_join(
            large_star_df, _get_min_roots(large_star_df), ["node"], spread_by="root"
        )
        small_star_df = with_min_root_df.select(
            explode(array("node", "root")), "lowest"
        ).toDF("node", "root")
        edges_df = materialize_and_release(
            small_star_df.filter("node != root").distinct()
        )
    return edges_df


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return materialize_and_release(
        edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "id")
    )
    is_unresolved = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    struct,
    when,
    xxhash64,
)

from tabselect.operators import joins
from tabselect.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to its ``root``, the smallest id in its component.

    The number of iterations is logarithmic in the component diameter. Every iteration is materialised, and joins
    are salted to spread the edges of high-degree nodes across all tasks.
    """
    pairs = edge_list.toDF("one", "other").where("one != other")
    edges = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        has_converged, hot_keys = _check_convergence_and_skew(edges)
        if has_converged:
            return edges
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, list[int]]:
    """Return whether every component is a star centred on its smallest id, and the hashes of the hot keys."""
    endpoints = edges.selectExpr(
        "inline(array(struct(id, 1 AS down), struct(root AS id, 0 AS down)))"
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.sum("down").alias("down")
    )
    n_unconverged, hot_nodes = degrees.agg(
        count_if((col("down") > 0) & (col("links") > 1)),
        collect_list(
            when(
                col("links") >= joins.HOT_ROWS,
                struct("links", xxhash64("id").alias("hash")),
            )
        ),
    ).first()
    return not n_unconverged, [
        node.hash for node in sorted(hot_nodes, reverse=True)[: joins.MAX_HOT_KEYS]
    ]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    joined = joins.salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("id", "root"),
        "root",
        "left",
        hot_keys,
    )
    return joined.selectExpr("id", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = joins.salted_join(edges, _min_neighbours(edges), "id", "inner", hot_keys)
    return joined.selectExpr(
        "if(root = lowest, id, root) AS id", "lowest AS root"
    ).distinct()

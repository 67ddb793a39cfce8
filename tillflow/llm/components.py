"""Connected components by iterative contraction, materializing each iteration to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.lookup import lookup_join
from tillflow.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` in ``pairs`` (left, right) with its component's smallest node as ``root``.

    Each iteration relabels a node with its smallest neighbour, which needs only a min aggregation
    and no adjacency list. With random node ids, such as hashes, the number of iterations is
    logarithmic even for a path graph.
    """
    edges = _materialize_edges(pairs)
    nodes = edges.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    while not edges.isEmpty():
        merges = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        merges = materialize(merges, "merges")
        n_merges = merges.count()
        roots = map_nodes_to_roots(roots, "root", merges, n_merges)
        edges = _materialize_edges(
            map_nodes_to_roots(
                map_nodes_to_roots(edges, "left", merges, n_merges),
                "right",
                merges,
                n_merges,
            )
        )
    return materialize(roots, "components")


def map_nodes_to_roots(
    df: DataFrame, column: str, roots: DataFrame, n_roots: int | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are unchanged."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined = lookup_join(df, root_lookup, [column], max_rows=n_roots)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(
        pairs.filter(F.col("left") != F.col("right")).select(*endpoints).distinct(),
        "edges",
    )

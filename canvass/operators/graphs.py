"""Root finding and connected components in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. All joins are between materialized DataFrames, so adaptive query
execution (AQE) can split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from canvass.operators.grouping import union_by_name
from canvass.session import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root from `(node, parent)` edges, with one edge per node.

    Returns `node`, `root` and `depth` for every node with a parent; `root` and `depth` are null if
    the path leads to a cycle. Uses pointer jumping, doubling the distance covered each iteration.
    """
    unresolved = materialize(
        parents.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
        )
    )
    resolved_dfs = []
    previous_count = None
    unresolved_count = unresolved.count()
    # On an acyclic path, each iteration resolves the unresolved node nearest the root. Once an
    # iteration makes no progress, all remaining nodes lead to cycles.
    while unresolved_count not in (0, previous_count):
        ancestors = union_by_name(unresolved, *resolved_dfs).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "arrived").alias("ahead"),
        )
        updated = materialize(
            unresolved.join(ancestors, "ancestor", "left").selectExpr(
                "node",
                "coalesce(ahead.ancestor, ancestor) AS ancestor",
                "depth + coalesce(ahead.depth, 0) AS depth",
                "coalesce(ahead.arrived, true) AS arrived",
            )
        )
        resolved_dfs.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return union_by_name(unresolved, *resolved_dfs).selectExpr(
        "node",
        "IF(arrived, ancestor, NULL) AS root",
        "IF(arrived, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph of `(a, b)` edges.

    Returns `node` and `component`, the component's smallest node, which itself gets no row. Each
    iteration attaches every node to its smallest neighbour and contracts the resulting trees to
    their roots, which at least halves the number of connected nodes every two iterations.
    """
    edges = _deduplicate_edges(edges)
    components = edges.selectExpr("b AS node", "a AS component").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        roots = find_roots(parents).selectExpr("node", "root AS component")
        components = union_by_name(_relabel(components, "component", roots), roots)
        edges = _deduplicate_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, putting the smaller node of each edge first."""
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)

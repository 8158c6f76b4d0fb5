"""Distributed union-find over an edge table, with the forest also stored as a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from gatemeter.llm.tables import checkpoint_lookup, save_with_metrics
from gatemeter.scaling.joins import Lookup


def find_roots(edges: DataFrame) -> Lookup:
    """Map each node to the smallest node in its connected component.

    Input and output have the columns ``node`` and ``parent``, with ``parent < node``; roots have no
    row. Each iteration attaches a node to its smallest neighbour, applies path halving, and rewires
    its other edges to the two parents, which merges their trees. The number of iterations is
    logarithmic in the component size, and no component is ever collected into a single task.
    """
    node = col("node")
    parent = col("parent")
    min_neighbour = col("lowest")
    ancestor = coalesce("grandparent", parent)
    edges, (num_changed,) = save_with_metrics(edges, count("*"))
    forest = Lookup(edges, is_small=not num_changed)
    while num_changed:
        forest = checkpoint_lookup(
            edges.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        joined_df = _rename_forest_columns(forest, "node", "lowest").join(
            edges, ["node"]
        )
        joined_df = _rename_forest_columns(forest, "parent", "grandparent").join(
            joined_df, ["parent"], "left"
        )
        source = when(parent == min_neighbour, node).otherwise(min_neighbour)
        rewired_edges = joined_df.filter(source != ancestor).select(
            greatest(source, ancestor).alias("node"),
            least(source, ancestor).alias("parent"),
            ((parent != min_neighbour) | (parent != ancestor)).alias("moved"),
        )
        edges, (num_changed,) = save_with_metrics(rewired_edges, count_if("moved"))
        edges = edges.drop("moved")
    return forest


def replace_with_roots(df: DataFrame, roots: Lookup, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root. An isolated node is its own root."""
    joined_df = _rename_forest_columns(roots, column, "_root").join(
        df, [column], "left"
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _rename_forest_columns(forest: Lookup, node_col: str, parent_col: str) -> Lookup:
    return Lookup(forest.table.toDF(node_col, parent_col), forest.is_small)

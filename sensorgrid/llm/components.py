"""Connected components using aggregations and joins, without collecting a node's neighbours in a single task.

Every step is checkpointed to shared storage, which keeps query plans short and limits recomputation after an
executor failure to one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.frames import stored


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root``. Nodes missing from ``roots`` are unchanged."""
    root_lookup = roots.select(
        F.col("node").alias(column), F.col("root").alias("new_label")
    )
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def forest_roots(parents: DataFrame) -> DataFrame:
    """Resolve a (``node``, ``parent``) forest to (``node``, ``root``). Each pointer-jumping pass halves every path."""
    roots = stored(parents.select("node", F.col("parent").alias("root")), "forest")
    while (
        not roots.select(F.col("root").alias("node"))
        .join(roots, "node", "semi")
        .isEmpty()
    ):
        roots = stored(relabel(roots, "root", roots), "forest")
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each iteration attaches nodes to their smallest neighbour, contracts the resulting
    trees, and passes the edges between trees to the next iteration. Any two iterations at least halve the number of
    trees in a component.
    """
    roots = None
    while True:
        edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = stored(edges.where(F.col("a") != F.col("b")), "links")
        if edges.isEmpty():
            return edges.toDF("node", "root") if roots is None else roots
        new_roots = forest_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        roots = (
            new_roots
            if roots is None
            else stored(
                relabel(roots, "root", new_roots).unionByName(new_roots), "roots"
            )
        )
        edges = relabel(relabel(edges, "a", new_roots), "b", new_roots)

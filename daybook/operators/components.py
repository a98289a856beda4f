"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``; the label is a node in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new pseudo-random order
    and merges every node into the lowest-ranked of itself and its neighbours. The graph shrinks by a constant factor
    regardless of its shape, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    edges_df = materialize(edges_df, "edges")
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize(
            _choose_representatives(edges_df, seed=len(mappings)), "leaders"
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
        ).filter(F.col("a") != F.col("b"))
        canonical_df = contracted_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df = materialize(canonical_df.distinct(), "edges")
        mappings.append(mapping_df)

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = _relabel_nodes(mapping_df, "leader", labels_df)
    return labels_df.withColumnRenamed("leader", "component")


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(node_col), F.col("leader").alias("_target")
    )
    return (
        lookup_join(df, lookup_df, [node_col])
        .withColumn(node_col, F.coalesce("_target", node_col))
        .drop("_target")
    )

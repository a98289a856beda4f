"""Identity resolution for users with duplicate registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.values import all_of
from daybook.operators.components import connected_components
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

MATCH_COLUMNS = ["name", "country", "city"]


def build_identity_edges(versions: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between business keys that share a name and location in any of their versions.

    Matching ignores case and surrounding spaces. Each key is linked only to the smallest key in its match
    group, which connects the group without generating every pair.
    """
    normalized = (
        versions.dropna(subset="user_bk")
        .select(
            "user_bk", *(F.lower(F.trim(name)).alias(name) for name in MATCH_COLUMNS)
        )
        .filter(all_of(F.col(name) != "" for name in MATCH_COLUMNS))
        .distinct()
    )
    match_groups = normalized.groupBy(*MATCH_COLUMNS).agg(
        F.min("user_bk").alias("a"), F.count("*").alias("n_keys")
    )
    matches = lookup_join(
        normalized, match_groups.filter(F.col("n_keys") > 1), MATCH_COLUMNS, "inner"
    )
    return matches.select("a", F.col("user_bk").alias("b")).filter(
        F.col("a") != F.col("b")
    )


def cluster_identities(versions: DataFrame) -> DataFrame:
    """Label each business key with the smallest key and the size of its connected component."""
    members = materialize(
        connected_components(build_identity_edges(versions)), "cluster-members"
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_bk"), F.count("*").alias("size")
    )
    cluster_assignments = lookup_join(
        members, clusters, ["component"]
    ).withColumnRenamed("node", "user_bk")
    business_keys = versions.select("user_bk").dropna().distinct()
    return business_keys.join(cluster_assignments, "user_bk", "left").select(
        "user_bk",
        F.coalesce("cluster_bk", "user_bk").alias("cluster_bk"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )

"""Partitioning helpers for work whose cost is not proportional to its input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster.

    Adaptive execution coalesces partitions that are small in bytes unless the partition count is explicit.
    That hurts parallelism when each key requires writing a file or computing a matrix.
    """
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def with_block_pairs(
    items: DataFrame, group_col: str, item_col: str, block_size: int
) -> DataFrame:
    """Assign block pairs so that each group's pairwise matrix can be computed in tiles of bounded size.

    Each group is hashed into blocks of about ``block_size`` items. Each item gets its own ``block`` and is
    replicated for every ``other_block`` of its group. A group that fits in one block is not replicated.
    """
    n_blocks = F.col("_n_blocks")
    block_counts = items.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_size).alias("_n_blocks")
    )
    return (
        lookup_join(items, block_counts, [group_col])
        .withColumn("block", F.pmod(F.xxhash64(item_col), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .drop("_n_blocks")
    )

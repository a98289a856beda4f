"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and each shard's virtual nodes are hashed to points on a ring. A row is assigned to the first node clockwise
whose shard has spare capacity. Rows at the same point probe the same nodes, so the plan needs only the row count
per point, and each row is then assigned by its rank within that point. Points are processed in a fixed
pseudo-random order, so few rows are reassigned when a shard or new rows are added.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.operators.ordered import OrderedRows
from daybook.sources.scratch import materialize

# These limit the data collected to the driver and broadcast: one row per point, plus one per shard.
RING_POINTS = 1 << 16
MAX_SHARDS = 1 << 12

VIRTUAL_NODES = 256


class ShardRange(NamedTuple):
    """Maps a point's rows with ranks in ``[first_rank, end_rank)`` to consecutive slots in a shard."""

    point: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def ring_point(key: Column | str) -> Column:
    """Hash a key to a point on the ring. Null is hashed like any other key."""
    return F.pmod(F.xxhash64(key), F.lit(RING_POINTS))


def ring_nodes(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return ``(point, shard)`` per virtual node in ring order. A shard's nodes are independent of other shards."""
    node_names = (
        (shard, f"{shard}/{node}")
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    hashed_nodes = sorted(
        (xxhash.xxh64_intdigest(name.encode()), shard) for shard, name in node_names
    )
    return [
        ((node_hash * RING_POINTS) >> 64, shard) for node_hash, shard in hashed_nodes
    ]


def turn_of(point: int) -> int:
    """Return a point's pseudo-random sort key. Points are assigned in ascending order of this key."""
    return xxhash.xxh64_intdigest(point.to_bytes(4, "little"))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``shard`` and ``slot`` (contiguous from 0 per shard).

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, shard sizes differ
    by at most one; more slack keeps more rows on their nearest node. The bound holds even if all rows share one
    key or are null: rows with duplicate keys get distinct slots, in an arbitrary but fixed order.
    """
    if not 1 <= n_shards <= MAX_SHARDS or slack < 0 or virtual_nodes < 1:
        raise SettingsError(
            f"need 1 to {MAX_SHARDS} shards, at least one node each, and no negative slack"
        )
    hashed_df = df.select(
        F.struct("*").alias("row"),
        ring_point(key).alias("point"),
        F.xxhash64(key).alias("key_hash"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    hashed_df = materialize(hashed_df, "ring-points")
    counts = dict(hashed_df.groupBy("point").count().collect())
    ranges = list(
        _walk_ring(
            counts,
            ring_nodes(n_shards, virtual_nodes),
            _capacities(sum(counts.values()), n_shards, slack),
        )
    )
    plan = pa.table(
        {
            name: pa.array([getattr(r, name) for r in ranges], pa.int64())
            for name in ShardRange._fields
        }
    )

    ranked_df = (
        OrderedRows.of(hashed_df, ["point"], ["key_hash", "arrival"])
        .with_row_number("number")
        .to_frame()
    )
    rank = F.col("number") - 1
    return (
        ranked_df.join(F.broadcast(df.sparkSession.createDataFrame(plan)), "point")
        .filter((F.col("first_rank") <= rank) & (rank < F.col("end_rank")))
        .select(
            "row",
            F.col("shard").cast("int"),
            (F.col("first_slot") + rank - F.col("first_rank")).alias("slot"),
        )
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, mode="errorifexists", partitionBy="shard")


def _capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * n_rows / n_shards)] * n_shards
    base_size, remainder = divmod(n_rows, n_shards)
    return [base_size + (shard < remainder) for shard in range(n_shards)]


def _walk_ring(
    counts: Mapping[int, int],
    nodes: Sequence[tuple[int, int]],
    capacities: Sequence[int],
) -> Iterator[ShardRange]:
    loads = [0] * len(capacities)
    for point in sorted(counts, key=turn_of):
        node_index = bisect_left(nodes, point, key=lambda node: node[0])
        n_assigned = 0
        while n_assigned < counts[point]:
            _, shard = nodes[node_index % len(nodes)]
            if range_size := min(
                counts[point] - n_assigned, capacities[shard] - loads[shard]
            ):
                yield ShardRange(
                    point, n_assigned, n_assigned + range_size, shard, loads[shard]
                )
                loads[shard] += range_size
            node_index = node_index + 1
            n_assigned = n_assigned + range_size
